WITH cells AS {{landed_cells}},
     totals AS (
         SELECT * EXCLUDE (node, sector), sector_key AS unit,
                max(week_no) OVER (PARTITION BY tech) - week_no AS age
         FROM {{sector_week_totals}} JOIN {{calendar}} USING (year_week)
     ),
     history AS (SELECT *, cell_rows AS weight FROM totals WHERE age BETWEEN 1 AND 8),
     compared AS (
         SELECT *, age = 0 AS judged
         FROM totals JOIN {{unit_baselines}} USING (tech, unit) WHERE history_weeks >= 4
     ),
     detail AS (FROM cells JOIN {{unit_alerts}} USING (tech, sector_key, year_week))
FROM {{worklist_of_detail}}

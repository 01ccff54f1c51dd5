WITH totals AS (SELECT *, struct_pack(sector_key, year_week) AS unit FROM {{sector_week_totals}}),
     history AS (
         SELECT past.* REPLACE (totals.unit AS unit), past.cell_rows AS weight
         FROM totals JOIN totals AS past USING (tech, sector_key)
         WHERE past.year_week < totals.year_week
     ),
     compared AS (SELECT *, true AS judged FROM totals LEFT JOIN {{unit_baselines}} USING (tech, unit))
SELECT * EXCLUDE (unit, judged) REPLACE (coalesce(history_weeks, 0) AS history_weeks)
FROM {{unit_alerts}}

WITH cells AS {{landed_cells}},
     unit_rows AS (SELECT *, node AS unit FROM cells WHERE node IS NOT NULL),
     low AS (
         SELECT *, lag(week_no) OVER (PARTITION BY tech, unit ORDER BY week_no)
                    IS DISTINCT FROM week_no - 1 AS starts
         FROM {{unit_totals}} JOIN {{calendar}} USING (year_week) JOIN {{latest_weeks}} USING (tech)
         WHERE availability_mean < 0.98
     )
SELECT tech, unit AS node, min(year_week) AS first_week, max(year_week) AS last_week, count(*) AS weeks,
       min(availability_mean) AS worst_availability, bool_or(year_week = latest_week) AS ongoing
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY tech, unit ORDER BY week_no) AS spell FROM low)
GROUP BY tech, unit, spell
HAVING count(*) >= 2

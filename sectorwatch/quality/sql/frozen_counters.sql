WITH cells AS {{newest_cells}},
     steps AS (
         SELECT *, lag((week_no + 1, volume, traffic)) OVER (PARTITION BY tech, node, cell ORDER BY week_no)
                   IS DISTINCT FROM (week_no, volume, traffic) AS starts
         FROM cells JOIN {{calendar}} USING (year_week) JOIN {{latest_weeks}} USING (tech)
         WHERE node IS NOT NULL AND cell IS NOT NULL
     )
SELECT tech, node, cell, min(year_week) AS first_week, max(year_week) AS last_week, count(*) AS weeks,
       volume, traffic, bool_or(year_week = latest_week) AS ongoing
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY tech, node, cell ORDER BY week_no) AS run FROM steps)
WHERE volume > 0
GROUP BY tech, node, cell, run, volume, traffic
HAVING count(*) >= 3

WITH cells AS {{landed_deltas}},
     weeks AS (
         SELECT *, max(week_no) OVER (PARTITION BY tech) - week_no AS age
         FROM cells JOIN {{calendar}} USING (year_week)
     ),
     sectors AS (FROM weeks QUALIFY age = min(age) OVER (PARTITION BY tech, sector_key))
SELECT tech, sector_key, year_week AS last_week, age AS weeks_silent, volume_sum AS last_volume_sum,
       volume_baseline, traffic_baseline,
       EXISTS (FROM cells WHERE cells.judged AND cells.tech = sectors.tech AND cells.node = sectors.node)
           AS node_reporting
FROM sectors
WHERE age > 0

WITH cells AS {{landed_cells}},
     unit_rows AS (SELECT *, region AS unit FROM cells),
     totals AS (FROM {{unit_totals}} JOIN {{calendar}} USING (year_week))
SELECT now.unit AS region, now.tech, now.year_week, now.cell_rows, now.volume_sum, now.traffic_sum,
       now.availability_mean,
       round_even((now.volume_sum / nullif(earlier.volume_sum, 0) - 1) * 100, 0) / 100 AS volume_change,
       round_even((now.traffic_sum / nullif(earlier.traffic_sum, 0) - 1) * 100, 0) / 100 AS traffic_change,
       now.volume_sum / nullif(sum(now.volume_sum::DECIMAL(30, 2))
           OVER (PARTITION BY now.unit, now.year_week), 0)
           AS volume_share
FROM totals AS now LEFT JOIN totals AS earlier
  ON earlier.unit IS NOT DISTINCT FROM now.unit AND earlier.tech = now.tech
 AND earlier.week_no = now.week_no - 1

WITH cells AS {{sector_week_totals}},
     weeks AS (
         SELECT *, week_no - max(week_no) OVER (PARTITION BY tech) AS x
         FROM cells JOIN {{calendar}} USING (year_week)
     )
SELECT tech, sector_key, count(*) AS history_weeks, regr_slope(volume_sum, x) AS slope,
       regr_intercept(volume_sum, x) AS latest_level,
       CASE WHEN min(volume_sum) < max(volume_sum) THEN regr_r2(volume_sum, x) END AS r_squared
FROM weeks
WHERE x < 0
GROUP BY tech, sector_key
HAVING count(*) >= 8

WITH cells AS {{sector_week_totals}},
     calendar AS {{calendar}},
     steps AS (
         SELECT *, lag(week_no) OVER in_order AS no_before, lag(volume_sum) OVER in_order AS volume_before
         FROM cells JOIN calendar USING (year_week)
         WINDOW in_order AS (PARTITION BY tech, sector_key ORDER BY week_no)
     )
SELECT tech, sector_key, min(missing.year_week) AS first_missing, max(missing.year_week) AS last_missing,
       count(*) AS missing_weeks, volume_before, volume_sum AS volume_after
FROM steps JOIN calendar AS missing ON missing.week_no > no_before AND missing.week_no < steps.week_no
GROUP BY tech, sector_key, steps.week_no, volume_before, volume_sum

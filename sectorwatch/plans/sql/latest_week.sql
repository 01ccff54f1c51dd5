WITH cells AS {{landed_rows}}
SELECT tech, latest_week, count(*) FILTER (year_week = latest_week) AS report_rows,
       count(DISTINCT year_week) - 1 AS history_weeks,
       max(max(week_no)) OVER () - max(week_no) AS weeks_behind
FROM cells JOIN {{latest_weeks}} USING (tech) JOIN {{calendar}} USING (year_week)
GROUP BY tech, latest_week

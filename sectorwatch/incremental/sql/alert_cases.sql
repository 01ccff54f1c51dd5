WITH weeks AS (
    SELECT *, min(year_week) FILTER (alert IS NULL)
                  OVER (PARTITION BY tech, sector_key ORDER BY year_week DESC) AS closed_week
    FROM {{alert_backtest}}
)
SELECT tech, sector_key, row_number() OVER (PARTITION BY tech, sector_key ORDER BY min(year_week)) AS case_no,
       min(year_week) AS opened_week, max(year_week) AS last_alert_week, closed_week, count(*) AS alert_weeks,
       first(alert ORDER BY year_week) AS first_alert,
       min(volume_delta) AS worst_volume_delta, min(traffic_delta) AS worst_traffic_delta
FROM weeks
WHERE alert IS NOT NULL
GROUP BY tech, sector_key, closed_week

WITH seen AS (FROM {{alert_backtest}} JOIN inspections USING (tech, node, sector, year_week) WHERE alert IS NOT NULL)
SELECT cases.tech, cases.sector_key, case_no, opened_week, closed_week, count(inspection_id) AS visits,
       min(visited_at)::DATE AS first_visit_day,
       min(visited_at)::DATE - strptime(opened_week || '7', '%GW%V%u')::DATE AS days_to_visit,
       first(seen.fault_found ORDER BY visited_at DESC NULLS LAST, inspection_id DESC)
           FILTER (seen.fault_found IS NOT NULL) AS fault_found,
       closed_week IS NULL AND count(inspection_id) = 0 AS waiting
FROM {{alert_cases}} AS cases
LEFT JOIN seen ON seen.tech = cases.tech AND seen.sector_key = cases.sector_key
              AND year_week BETWEEN opened_week AND last_alert_week
GROUP BY cases.tech, cases.sector_key, case_no, opened_week, closed_week

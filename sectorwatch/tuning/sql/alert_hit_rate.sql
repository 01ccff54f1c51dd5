SELECT visit.tech,
       count(*) FILTER (alert IS NOT NULL AND fault_found) AS confirmed,
       count(*) FILTER (alert IS NOT NULL AND NOT fault_found) AS false_alarms,
       count(sector_key) FILTER (alert IS NULL AND fault_found) AS missed,
       count(sector_key) FILTER (alert IS NULL AND NOT fault_found) AS cleared,
       count(*) - count(sector_key) AS unmatched,
       confirmed / nullif(confirmed + false_alarms, 0) AS alert_precision,
       confirmed / nullif(confirmed + missed, 0) AS alert_recall
FROM inspections AS visit LEFT JOIN {{alert_backtest}} USING (tech, node, sector, year_week)
WHERE fault_found IS NOT NULL
GROUP BY visit.tech

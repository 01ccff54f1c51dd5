WITH remaining AS (
    FROM cell_reports WHERE delivery_id IN (SELECT delivery_id FROM {{delivery_validation}} WHERE accepted)
)
SELECT tech, sector_key, year_week, earlier.node, earlier.sector, coalesce(later.cell_rows, 0) AS cell_rows,
       later.volume_sum, later.traffic_sum, later.availability_mean,
       earlier.cell_rows - coalesce(later.cell_rows, 0) AS withdrawn_rows,
       CASE WHEN later.cell_rows IS NULL THEN 'deleted' WHEN withdrawn_rows = 0 THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM {{sector_week_totals}} AS earlier
LEFT JOIN (WITH cell_reports AS (FROM remaining) FROM {{sector_week_totals}}) AS later
USING (tech, sector_key, year_week)

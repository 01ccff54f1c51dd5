WITH first_load AS (
    FROM cell_reports WHERE received_at < (SELECT date_trunc('week', max(received_at)) FROM cell_reports)
)
SELECT totals.*,
       CASE WHEN earlier.cell_rows IS NULL THEN 'inserted'
            WHEN earlier.cell_rows < totals.cell_rows THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM {{sector_week_totals}} AS totals
LEFT JOIN (WITH cell_reports AS (FROM first_load) FROM {{sector_week_totals}}) AS earlier
USING (tech, sector_key, year_week)

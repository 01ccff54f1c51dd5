SELECT tech, node, cell, sector, sector_key, node[-3] IS NOT DISTINCT FROM '_' AS partner,
       min(year_week) AS first_week, max(year_week) AS last_week, count(DISTINCT year_week) AS weeks
FROM {{landed_cells}}
GROUP BY ALL

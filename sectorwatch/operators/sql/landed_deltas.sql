-- Every landed sector-week with its findings; `judged` marks the latest week.
WITH cells AS {{landed_cells}}
FROM {{deltas_of_cells}}

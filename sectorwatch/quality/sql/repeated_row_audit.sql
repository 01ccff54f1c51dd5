FROM (
    SELECT tech, year_week, count(*) AS landed_rows, count(DISTINCT (delivery_id, line_no)) AS distinct_lines
    FROM {{landed_rows}}
    GROUP BY ALL
) JOIN (
    SELECT tech, year_week, count(*) AS distinct_texts, count(DISTINCT typed) AS distinct_values,
           count(DISTINCT (node, cell)) AS distinct_cells
    FROM {{cell_weeks}} AS typed
    GROUP BY ALL
) USING (tech, year_week)

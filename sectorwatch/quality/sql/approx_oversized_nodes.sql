SELECT tech, node, count(*) AS estimated_rows, (SELECT count(*) FROM cell_reports) AS total_rows
FROM {{landed_lines}}
GROUP BY tech, node
HAVING count(*) >= (SELECT count(*) FROM cell_reports) * 0.0015::DOUBLE

SELECT rank() OVER (ORDER BY tech, year_week, node NULLS LAST, cell NULLS LAST) AS position, *
FROM (SELECT DISTINCT * FROM {{sector_detail}})

WITH weeks AS (
         FROM {{newest_cells}}
         WHERE cell IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY tech, cell, year_week
                                    ORDER BY received_at DESC, delivery_id DESC, line_no DESC) = 1
     ),
     steps AS (
         SELECT *, lag([node, station_id, band, municipality_code])
                    OVER (PARTITION BY tech, cell ORDER BY year_week)
                   IS DISTINCT FROM [node, station_id, band, municipality_code] AS starts
         FROM weeks
     )
SELECT tech, cell, version, node, station_id, band, municipality_code, min(year_week) AS valid_from,
       lead(min(year_week)) OVER (PARTITION BY tech, cell ORDER BY version) AS valid_to, count(*) AS weeks
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY tech, cell ORDER BY year_week) AS version
      FROM steps)
GROUP BY tech, cell, version, node, station_id, band, municipality_code

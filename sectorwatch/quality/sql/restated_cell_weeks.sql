SELECT tech, node, cell, year_week, count(*) AS versions,
       min(volume) AS volume_min, max(volume) AS volume_max,
       min(traffic) AS traffic_min, max(traffic) AS traffic_max,
       count(DISTINCT (availability, volume, traffic)) > 1 AS measures_differ
FROM {{landed_cells}}
WHERE node IS NOT NULL AND cell IS NOT NULL
GROUP BY tech, node, cell, year_week
HAVING count(*) > 1

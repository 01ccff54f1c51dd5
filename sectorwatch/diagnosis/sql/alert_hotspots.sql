WITH patterns AS (
         SELECT tech, area_code, urban_class, band, count(DISTINCT sector) AS sectors,
                count(DISTINCT sector) FILTER (alert IS NOT NULL) AS alerted_sectors,
                4 - bit_count(grouping(tech, area_code, urban_class, band)) AS fixed
         FROM (SELECT *, (tech, sector_key) AS sector FROM {{latest_detail}})
         GROUP BY CUBE (tech, area_code, urban_class, band)
     ),
     network AS (SELECT sectors AS all_sectors, alerted_sectors AS all_alerted FROM patterns WHERE fixed = 0)
SELECT patterns.* EXCLUDE (fixed), (alerted_sectors / sectors) / (all_alerted / all_sectors) AS lift
FROM patterns JOIN network ON alerted_sectors * all_sectors >= 2 * sectors * all_alerted
WHERE fixed > 0 AND fixed = list_count([tech, area_code, urban_class, band]) AND alerted_sectors >= 3

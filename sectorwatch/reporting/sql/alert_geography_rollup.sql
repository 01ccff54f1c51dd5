SELECT CASE grouping(region, area_code, municipality_code)
           WHEN 0 THEN 'municipality' WHEN 1 THEN 'area' WHEN 3 THEN 'region' ELSE 'network' END AS level,
       region, area_code, municipality_code, count(DISTINCT (tech, sector_key)) AS sectors,
       count(DISTINCT (tech, sector_key)) FILTER (alert IS NOT NULL) AS alerted_sectors,
       count(DISTINCT (tech, sector_key)) FILTER (
           alert IS NOT NULL AND tech <> '2G' AND node[-3] IS DISTINCT FROM '_' AND NOT excluded)
               AS listed_sectors,
       alerted_sectors / sectors AS alert_rate
FROM {{latest_detail}}
GROUP BY ROLLUP (region, area_code, municipality_code)
HAVING count(*) > 0

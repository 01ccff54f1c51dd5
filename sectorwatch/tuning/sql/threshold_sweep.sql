WITH trials AS (
    SELECT *, round(availability_mean * 100) >= availability_percent
              AND round(least(volume_delta, traffic_delta) * 100) <= -drop_percent AS alerts
    FROM (SELECT *, unnest([90, 95, 98, 100]) AS availability_percent
          FROM (SELECT *, unnest([30, 40, 50, 60, 70, 80, 90]) AS drop_percent FROM {{latest_detail}}))
)
SELECT tech, drop_percent, availability_percent,
       count(DISTINCT sector_key) FILTER (alerts) AS alerted_sectors,
       count(DISTINCT sector_key)
           FILTER (alerts AND tech <> '2G' AND node[-3] IS DISTINCT FROM '_' AND NOT excluded)
               AS listed_sectors
FROM trials
GROUP BY ALL

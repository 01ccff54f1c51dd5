WITH listed AS (
    SELECT DISTINCT station_id, tech, sector_key,
           CASE WHEN contains(alert, 'VOLUME') THEN round_even((volume_baseline - volume_sum) * 100, 0)
                ELSE 0 END AS loss
    FROM {{alert_worklist}}
    WHERE station_id IS NOT NULL
)
SELECT rank() OVER (ORDER BY sum(loss) DESC, count(*) DESC) AS position, station_id,
       count(*) AS sectors, sum(loss) / 100 AS lost_volume,
       count(*) FILTER (tech = '3G') AS sectors_3g, sum(loss * (tech = '3G')::INT) / 100 AS lost_volume_3g,
       count(*) FILTER (tech = '4G') AS sectors_4g, sum(loss * (tech = '4G')::INT) / 100 AS lost_volume_4g,
       count(*) FILTER (tech = '5G') AS sectors_5g, sum(loss * (tech = '5G')::INT) / 100 AS lost_volume_5g
FROM listed
GROUP BY station_id

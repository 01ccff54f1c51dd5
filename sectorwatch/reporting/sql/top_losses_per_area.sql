SELECT area_code, tech, sector_key,
       rank() OVER (PARTITION BY area_code ORDER BY lost_volume DESC) AS area_rank,
       lost_volume, alert, count(*) OVER (PARTITION BY area_code) AS area_sectors
FROM (
    SELECT DISTINCT area_code, tech, sector_key, alert,
           round_even((volume_baseline - volume_sum) * 100, 0) / 100 AS lost_volume
    FROM {{alert_worklist}}
    WHERE contains(alert, 'VOLUME')
)
QUALIFY area_rank <= 5

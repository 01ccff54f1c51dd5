WITH usual AS (SELECT *, sector_key AS unit FROM {{landed_deltas}}),
     history AS (SELECT *, 1 AS weight FROM usual WHERE NOT judged),
     compared AS (
         SELECT tech, sector_key, year_week, judged, volume_sum, traffic_sum, availability_mean,
                plain.volume_baseline, plain.traffic_baseline,
                usual.volume_baseline AS usual_volume_baseline, alert AS usual_alert
         FROM usual JOIN {{unit_baselines}} AS plain USING (tech, unit)
     )
SELECT tech, sector_key, year_week, volume_baseline, traffic_baseline, volume_delta, traffic_delta, alert,
       usual_volume_baseline, usual_alert
FROM {{unit_alerts}}
WHERE alert IS NOT NULL OR usual_alert IS NOT NULL

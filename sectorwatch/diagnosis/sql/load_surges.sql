SELECT tech, sector_key, year_week, rank() OVER (ORDER BY volume_sum DESC) AS position,
       volume_sum, traffic_sum, availability_mean, volume_baseline, traffic_baseline, availability_baseline,
       volume_delta, traffic_delta,
       concat_ws('|', CASE WHEN volume_delta >= 0.6 THEN 'VOLUME' END,
                      CASE WHEN traffic_delta >= 0.6 THEN 'TRAFEGO' END) AS surge
FROM {{landed_deltas}}
WHERE judged AND availability_mean >= 0.98 AND (volume_delta >= 0.6 OR traffic_delta >= 0.6)

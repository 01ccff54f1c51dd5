SELECT tech, sector_key, year_week, availability_mean, volume_delta, traffic_delta,
       round_even((volume_baseline - volume_sum) * 100, 0) / 100 AS lost_volume,
       round_even((volume_baseline * availability_mean - volume_sum) * 100, 0) / 100 AS unexplained_volume
FROM {{landed_deltas}}
WHERE judged AND availability_mean < 0.98 AND (volume_delta <= -0.6 OR traffic_delta <= -0.6)

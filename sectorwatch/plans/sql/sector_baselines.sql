SELECT DISTINCT tech, sector_key, latest_week, history_weeks,
       volume_baseline, traffic_baseline, availability_baseline
FROM {{landed_deltas}}
WHERE history_weeks > 0

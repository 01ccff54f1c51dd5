SELECT tech, sector_key, year_week, node, sector, cell_rows, volume_sum, traffic_sum, availability_mean,
       volume_baseline, traffic_baseline, availability_baseline, volume_delta, traffic_delta, alert
FROM {{landed_deltas}}

SELECT tech, sector_key, year_week, usual.alert, usual.volume_delta, usual.traffic_delta,
       newest.alert AS newest_alert, newest.volume_delta AS newest_volume_delta,
       newest.traffic_delta AS newest_traffic_delta
FROM {{landed_deltas}} AS usual
JOIN (WITH cells AS {{newest_cells}} FROM {{deltas_of_cells}}) AS newest USING (tech, sector_key, year_week)
WHERE usual.alert IS DISTINCT FROM newest.alert

-- The relation `cells` with the findings of each row's sector and week.
SELECT tech, region, area_code, municipality, municipality_code, urban_class, year_week, station_id,
       cells.node, band, cell, extras, availability, volume, traffic, excluded, sector_key,
       volume_sum, traffic_sum, availability_mean, volume_baseline, traffic_baseline,
       availability_baseline, volume_delta, traffic_delta, alert
FROM cells JOIN {{deltas_of_cells}} USING (tech, sector_key, year_week)

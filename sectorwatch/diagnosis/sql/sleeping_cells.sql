WITH cells AS {{landed_cells}},
     unit_rows AS (SELECT *, struct_pack(node, cell, sector_key) AS unit FROM cells WHERE cell IS NOT NULL)
SELECT tech, node, cell, sector_key, year_week, volume_sum, traffic_sum, availability_mean,
       volume_baseline, traffic_baseline, availability_baseline, volume_delta, traffic_delta, alert,
       sector_volume_delta
FROM (SELECT unit.*, * FROM {{unit_deltas}} WHERE alert IS NOT NULL)
JOIN (SELECT tech, sector_key, year_week, volume_delta AS sector_volume_delta
      FROM {{landed_deltas}} WHERE alert IS NULL)
USING (tech, sector_key, year_week)

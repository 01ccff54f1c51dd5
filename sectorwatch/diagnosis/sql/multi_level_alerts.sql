WITH cells AS {{landed_cells}},
     unit_rows AS (
         SELECT *, struct_pack(level, name) AS unit
         FROM cells UNPIVOT (name FOR level IN (node, station_id, municipality_code, area_code))
     )
SELECT unit.level, tech, unit.name AS unit, year_week, cell_rows, volume_sum, traffic_sum, availability_mean,
       volume_baseline, traffic_baseline, availability_baseline, volume_delta, traffic_delta, alert
FROM {{unit_deltas}}
WHERE alert IS NOT NULL

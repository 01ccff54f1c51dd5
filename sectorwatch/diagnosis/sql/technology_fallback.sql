WITH cells AS {{landed_cells}},
     unit_rows AS (
         SELECT *, struct_pack(station_id, sector) AS unit
         FROM cells WHERE station_id IS NOT NULL AND sector IS NOT NULL
     ),
     layers AS (
         SELECT *, round_even((volume_sum - volume_baseline) * 100, 0) / 100 AS gain
         FROM {{unit_deltas}} WHERE volume_baseline IS NOT NULL
     )
SELECT own.tech, own.unit.station_id, own.unit.sector, own.year_week, -own.gain AS lost_volume,
       count(other.tech) AS companions,
       round_even(coalesce(sum(other.gain), 0) * 100, 0) / 100 AS companion_gain,
       first(other.tech ORDER BY other.gain DESC, other.tech) FILTER (other.gain > 0) AS main_taker
FROM layers AS own LEFT JOIN layers AS other
  ON other.unit = own.unit AND other.year_week = own.year_week AND other.tech <> own.tech
WHERE contains(own.alert, 'VOLUME')
GROUP BY ALL

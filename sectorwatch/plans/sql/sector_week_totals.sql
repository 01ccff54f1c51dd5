WITH unit_rows AS (SELECT *, struct_pack(sector_key, node, sector) AS unit FROM {{landed_cells}})
SELECT tech, unit.sector_key, year_week, unit.node, unit.sector,
       cell_rows, volume_sum, traffic_sum, availability_mean
FROM {{unit_totals}}

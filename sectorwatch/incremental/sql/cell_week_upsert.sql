SELECT tech, region, area_code, municipality, municipality_code, urban_class, year_week, station_id,
       node, band, cell, extras, availability, volume, traffic, excluded, delivery_id, line_no
FROM {{newest_cells}}

WITH cells AS {{landed_cells}}
FROM {{detail_of_cells}}

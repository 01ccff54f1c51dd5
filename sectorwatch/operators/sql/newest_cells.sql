-- The version of each cell-week that arrived last.
FROM {{landed_rows}}
QUALIFY row_number() OVER (PARTITION BY tech, node, cell, year_week
                           ORDER BY received_at DESC, delivery_id DESC, line_no DESC) = 1

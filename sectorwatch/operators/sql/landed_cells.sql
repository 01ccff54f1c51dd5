-- One typed cell row per distinct landed text.
WITH texts AS (SELECT DISTINCT * EXCLUDE (delivery_id, line_no, received_at) FROM {{landed_lines}})
FROM {{typed_texts}}

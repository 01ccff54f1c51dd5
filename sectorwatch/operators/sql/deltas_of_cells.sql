-- The alert rule over the sectors of the relation `cells`.
WITH unit_rows AS (SELECT *, struct_pack(sector_key, node, sector) AS unit FROM cells)
SELECT unit.*, * EXCLUDE (unit) FROM {{unit_deltas}}

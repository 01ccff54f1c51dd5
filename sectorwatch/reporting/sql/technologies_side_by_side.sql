WITH unit_rows AS (SELECT *, station_id AS unit FROM {{landed_cells}} WHERE station_id IS NOT NULL),
     totals AS (SELECT unit, year_week, volume_sum, traffic_sum, availability_mean, tech FROM {{unit_totals}})
FROM (SELECT * EXCLUDE (tech) FROM totals WHERE tech = '2G')
    AS g2 (station_id, year_week, volume_2g, traffic_2g, availability_2g)
FULL JOIN (SELECT * EXCLUDE (tech) FROM totals WHERE tech = '3G')
    AS g3 (station_id, year_week, volume_3g, traffic_3g, availability_3g) USING (station_id, year_week)
FULL JOIN (SELECT * EXCLUDE (tech) FROM totals WHERE tech = '4G')
    AS g4 (station_id, year_week, volume_4g, traffic_4g, availability_4g) USING (station_id, year_week)
FULL JOIN (SELECT * EXCLUDE (tech) FROM totals WHERE tech = '5G')
    AS g5 (station_id, year_week, volume_5g, traffic_5g, availability_5g) USING (station_id, year_week)

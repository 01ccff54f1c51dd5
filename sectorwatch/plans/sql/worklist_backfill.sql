-- Every run is given its own copy of the cell rows that it knew, as if it were a technology of its own.
WITH runs AS (SELECT DISTINCT date_trunc('week', received_at) + INTERVAL 7 DAY AS monday FROM cell_reports),
     texts AS (
         SELECT * EXCLUDE (delivery_id, line_no, received_at), min(received_at) AS first_received
         FROM {{landed_lines}} GROUP BY ALL
     ),
     cells AS (
         SELECT * REPLACE (strftime(monday, '%Y%m%d') || tech AS tech)
         FROM {{typed_texts}} JOIN runs ON first_received < monday
     )
SELECT run_date,
       rank() OVER (PARTITION BY run_date ORDER BY volume_baseline DESC, traffic_baseline DESC) AS position,
       * EXCLUDE (run_date)
FROM (
    SELECT DISTINCT tech[:8] AS run_date, region, area_code, municipality, municipality_code, urban_class,
           year_week, station_id, node, tech[9:] AS tech, sector_key, volume_sum, traffic_sum, availability_mean,
           volume_baseline, traffic_baseline, availability_baseline, volume_delta, traffic_delta, alert
    FROM {{detail_of_cells}}
    WHERE alert IS NOT NULL AND NOT excluded AND tech[9:] <> '2G' AND node[-3] IS DISTINCT FROM '_'
)

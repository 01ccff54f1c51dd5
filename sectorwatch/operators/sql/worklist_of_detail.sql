-- The ranked sectors to inspect in the relation `detail`.
SELECT rank() OVER (ORDER BY volume_baseline DESC, traffic_baseline DESC) AS position, *
FROM (
    SELECT DISTINCT region, area_code, municipality, municipality_code, urban_class, year_week,
           station_id, node, tech, sector_key, volume_sum, traffic_sum, availability_mean,
           volume_baseline, traffic_baseline, availability_baseline, volume_delta, traffic_delta, alert
    FROM detail
    WHERE alert IS NOT NULL AND NOT excluded AND tech <> '2G' AND node[-3] IS DISTINCT FROM '_'
)

WITH counts AS (
    SELECT tech, sector_key, field, value, count(*) AS holders
    FROM {{latest_detail}} UNPIVOT INCLUDE NULLS (
        value FOR field IN (region, area_code, municipality, municipality_code, urban_class, station_id))
    GROUP BY ALL
)
SELECT tech, sector_key, field, count(*) AS variants,
       first(value ORDER BY value IS NULL, holders DESC, value) AS common_value,
       (sum(holders) - max(holders) FILTER (value IS NOT NULL))::BIGINT AS other_rows
FROM counts
GROUP BY tech, sector_key, field
HAVING count(*) > 1

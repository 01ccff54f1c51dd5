WITH texts AS (FROM {{landed_lines}} WHERE tech IN ('2G', '3G', '4G', '5G')),
     measures AS (
         SELECT tech, unnest(['availability', 'volume', 'traffic']) AS field,
                unnest([availability, volume, traffic]) AS value,
                unnest([availability_number, volume_number, traffic_number]) AS number
         FROM {{parsed_texts}}
     )
SELECT tech, field, regexp_replace(value, '\d+', '9', 'g') AS shape, count(*) AS landed_values,
       count(*) - count(number) AS unreadable,
       count(*) FILTER (regexp_matches(value, '\.(\d{0,2}(\D|$)|\d{4})')) AS misgrouped
FROM measures
WHERE value IS NOT NULL
GROUP BY ALL

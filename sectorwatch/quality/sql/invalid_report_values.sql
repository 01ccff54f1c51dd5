WITH texts AS (SELECT DISTINCT * FROM {{landed_lines}}),
     lines AS (FROM {{parsed_texts}}),
     measures AS (
         SELECT delivery_id, line_no, tech, unnest(['availability', 'volume', 'traffic']) AS field,
                unnest([availability, volume, traffic]) AS raw_value,
                unnest([availability_number, volume_number, traffic_number]) AS number
         FROM lines
     )
SELECT delivery_id, line_no, field, tech,
       CASE WHEN number IS NULL THEN 'not_a_number' WHEN number < 0 THEN 'negative'
           ELSE 'over_100' END AS problem,
       raw_value
FROM measures
WHERE raw_value IS NOT NULL AND (number IS NULL OR number < 0 OR field = 'availability' AND number > 100)
UNION
SELECT delivery_id, line_no, 'week_label', lines.tech, 'bad_week', cell_reports.week_label
FROM lines JOIN cell_reports USING (delivery_id, line_no)
WHERE year_week IS NULL

WITH texts AS (SELECT DISTINCT * FROM {{landed_lines}}),
     delays AS (
         SELECT *, received_at::DATE - strptime(year_week || '7', '%GW%V%u')::DATE AS delay
         FROM {{parsed_texts}}
     )
SELECT tech, received_at::DATE AS arrival_day, count(*) AS line_count,
       count(*) - count(year_week) AS bad_week_lines, count(*) FILTER (delay > 7) AS late_lines,
       max(delay) AS max_delay_days, max(year_week) AS newest_week
FROM delays
GROUP BY ALL

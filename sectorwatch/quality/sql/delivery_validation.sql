SELECT delivery_id, count(DISTINCT line_no) AS line_count,
       count(DISTINCT line_no) FILTER (problem = 'bad_week') AS bad_week_lines,
       count(DISTINCT line_no) FILTER (problem = 'not_a_number') AS bad_number_lines,
       bad_week_lines + bad_number_lines = 0 AS accepted,
       CASE WHEN accepted THEN line_count ELSE 0 END AS published_lines
FROM cell_reports LEFT JOIN {{invalid_report_values}} USING (delivery_id, line_no)
GROUP BY delivery_id

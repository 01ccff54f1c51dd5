-- Every ISO week of the years in the relation `cells`, numbered in time order.
SELECT printf('%04dW%02d', isoyear(day), weekofyear(day)) AS year_week,
       row_number() OVER (ORDER BY day) AS week_no
FROM (
    SELECT unnest(generate_series(make_date(min(year_week)[:4]::INT, 1, 1),
                                  make_date(max(year_week)[:4]::INT + 1, 1, 7), INTERVAL 7 DAY)) AS day
    FROM cells
)

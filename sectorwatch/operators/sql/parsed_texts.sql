-- The relation `texts` with its week and its three numbers read; each is null where it cannot be.
SELECT * EXCLUDE (week_text, numbers),
       CASE WHEN regexp_full_match(week_text, '[0-9]{4}W[0-9]{2}') AND week_text >= '0001' THEN
           CASE WHEN try_cast(week_text[6:] AS INT) BETWEEN 1
                 AND weekofyear(make_date(try_cast(week_text[:4] AS INT), 12, 28)) THEN week_text END
       END AS year_week,
       numbers[1] AS availability_number, numbers[2] AS volume_number, numbers[3] AS traffic_number
FROM (
    SELECT *, week_label[-4:] || week_label[:3] AS week_text,
           [trim(availability, '()%'), volume, traffic]
               .list_transform(lambda text: replace(replace(text, '.', ''), ',', '.'))
               .list_transform(lambda text: CASE
                   WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END) AS numbers
    FROM texts
)

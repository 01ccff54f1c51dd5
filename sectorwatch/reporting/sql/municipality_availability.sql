WITH unit_rows AS (SELECT *, municipality_code AS unit
                   FROM {{landed_cells}} WHERE municipality_code IS NOT NULL),
     spellings AS (
         SELECT unit, first(municipality ORDER BY holders DESC, municipality) AS municipality
         FROM (SELECT unit, municipality, count(municipality) AS holders FROM unit_rows GROUP BY ALL)
         GROUP BY unit
     )
SELECT unit AS municipality_code, tech, municipality, count(availability_mean) AS measured_weeks,
       count(*) FILTER (availability_mean < 0.98) AS weeks_below,
       first(year_week ORDER BY availability_mean, year_week) FILTER (availability_mean IS NOT NULL)
           AS worst_week,
       min(availability_mean) AS worst_availability
FROM {{unit_totals}} JOIN spellings USING (unit)
GROUP BY ALL

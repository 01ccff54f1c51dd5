-- The alert rule over the relation `unit_rows`, with the latest weeks of the relation `cells`.
WITH totals AS (FROM {{unit_totals}} JOIN {{latest_weeks}} USING (tech)),
     history AS (SELECT *, cell_rows AS weight FROM totals WHERE year_week < latest_week),
     compared AS (
         SELECT *, year_week = latest_week AS judged
         FROM totals LEFT JOIN {{unit_baselines}} USING (tech, unit)
     )
FROM {{unit_alerts}}

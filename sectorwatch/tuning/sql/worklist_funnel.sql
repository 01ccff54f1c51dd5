WITH sectors AS (
         FROM {{landed_deltas}} QUALIFY year_week = max(year_week) OVER (PARTITION BY tech, sector_key)
     ),
     marks AS (SELECT tech, sector_key, bool_and(excluded) AS excluded FROM {{latest_detail}} GROUP BY ALL),
     outcomes AS (
         SELECT tech,
                CASE WHEN NOT judged THEN 'absent'
                     WHEN history_weeks IS NULL THEN 'no_history'
                     WHEN (volume_delta <= -0.6 OR traffic_delta <= -0.6) IS NOT TRUE THEN 'no_drop'
                     WHEN (availability_mean >= 0.98) IS NOT TRUE THEN 'unavailable'
                     WHEN tech = '2G' THEN 'legacy'
                     WHEN node[-3] = '_' THEN 'partner'
                     WHEN excluded THEN 'excluded'
                     ELSE 'listed' END AS outcome
         FROM sectors LEFT JOIN marks USING (tech, sector_key)
     )
SELECT tech, outcome, count(*) AS sectors, count(*) / sum(count(*)) OVER (PARTITION BY tech) AS share
FROM outcomes
GROUP BY tech, outcome

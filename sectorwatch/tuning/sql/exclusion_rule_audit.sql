WITH cells AS {{sector_detail}},
     rules AS (
         SELECT *, min(rule_id)
                    OVER (PARTITION BY tech, area_code, band, first_week, last_week) AS original_id
         FROM exclusion_rules
     )
SELECT rule_id,
       CASE WHEN last_week < first_week THEN 'reversed'
            WHEN original_id < rule_id THEN 'repeated'
            WHEN count(year_week) = 0 THEN 'unmatched'
            WHEN NOT bool_or(year_week = latest_week) THEN 'lapsed'
            ELSE 'active' END AS status,
       max(year_week) AS last_matched_week,
       count(DISTINCT (met.tech, sector_key)) FILTER (alert IS NOT NULL) AS alerted_sectors
FROM rules LEFT JOIN (FROM cells JOIN {{latest_weeks}} USING (tech)) AS met
  ON (rules.tech IS NULL OR rules.tech = met.tech)
 AND (rules.area_code IS NULL OR rules.area_code = met.area_code)
 AND (rules.band IS NULL OR rules.band = met.band)
 AND year_week BETWEEN coalesce(first_week, year_week) AND coalesce(last_week, year_week)
GROUP BY rule_id, first_week, last_week, original_id

WITH detail AS (
    SELECT * REPLACE (EXISTS (
        FROM exclusion_rules AS rule
        WHERE (rule.tech IS NULL OR rule.tech = alerted.tech)
          AND (rule.area_code IS NULL OR rule.area_code = alerted.area_code)
          AND (rule.band IS NULL OR rule.band = alerted.band)
          AND (rule.first_week IS NULL OR rule.first_week <= alerted.year_week)
          AND (rule.last_week IS NULL OR rule.last_week >= alerted.year_week)
    ) AS excluded)
    FROM (FROM {{sector_detail}} WHERE alert IS NOT NULL) AS alerted
)
FROM {{worklist_of_detail}}

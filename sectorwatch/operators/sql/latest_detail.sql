-- The landed cell rows of each technology's latest week, with their findings.
FROM {{sector_detail}} QUALIFY year_week = max(year_week) OVER (PARTITION BY tech)

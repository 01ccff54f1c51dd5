-- Each technology's greatest week in the relation `cells`.
SELECT tech, max(year_week) AS latest_week FROM cells GROUP BY tech

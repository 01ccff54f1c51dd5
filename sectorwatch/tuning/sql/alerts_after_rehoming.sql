WITH reported AS {{landed_cells}},
     homes AS (
         SELECT tech, cell, first(node ORDER BY year_week DESC, node) AS home
         FROM reported WHERE node IS NOT NULL GROUP BY ALL
     ),
     cells AS (
         SELECT reported.* REPLACE (coalesce(home, node) AS node,
                                    coalesce(home, node, 'nan') || coalesce(sector, 'nan') AS sector_key)
         FROM reported LEFT JOIN homes USING (tech, cell)
     )
SELECT tech, sector_key, volume_baseline, traffic_baseline, volume_delta, traffic_delta, alert, usual_alert
FROM (FROM {{deltas_of_cells}} WHERE judged)
FULL JOIN (SELECT tech, sector_key, alert AS usual_alert FROM {{landed_deltas}} WHERE judged)
  USING (tech, sector_key)
WHERE alert IS NOT NULL OR usual_alert IS NOT NULL

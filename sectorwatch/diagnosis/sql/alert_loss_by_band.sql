WITH cells AS {{sector_detail}},
     unit_rows AS (
         SELECT *, struct_pack(sector_key, band) AS unit
         FROM cells QUALIFY bool_or(contains(alert, 'VOLUME')) OVER (PARTITION BY tech, sector_key)
     ),
     totals AS (FROM {{unit_totals}} JOIN {{latest_weeks}} USING (tech)),
     history AS (SELECT *, 1 AS weight FROM totals WHERE year_week < latest_week),
     bands AS (SELECT tech, unit, max(volume_sum) FILTER (year_week = latest_week) AS now
               FROM totals GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY tech, sector_key ORDER BY lost_volume DESC) AS loss_rank
FROM (
    SELECT tech, unit.sector_key, unit.band, now IS NOT NULL AS reporting, coalesce(now, 0) AS band_volume,
           coalesce(volume_baseline, 0) AS band_baseline,
           round_even((band_baseline - band_volume) * 100, 0) / 100 AS lost_volume
    FROM bands LEFT JOIN {{unit_baselines}} USING (tech, unit)
)

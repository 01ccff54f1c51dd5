WITH sectors AS (
         SELECT tech, sector_key, volume_delta, alert,
                first(area_code ORDER BY area_code IS NULL, holders DESC, area_code) AS area_code
         FROM (SELECT tech, sector_key, volume_delta, alert, area_code, count(*) AS holders
               FROM {{latest_detail}} GROUP BY ALL)
         GROUP BY tech, sector_key, volume_delta, alert
     ),
     areas AS (
         SELECT tech, area_code, count(volume_delta) AS peers,
                round_even((quantile_disc(volume_delta, 0.5) - quantile_disc(-volume_delta, 0.5))
                           / 2 * 100, 0) / 100 AS peer_delta
         FROM sectors GROUP BY ALL
     )
SELECT tech, sector_key, area_code, volume_delta, coalesce(peers, 0) AS peers, peer_delta,
       CASE WHEN peers >= 5 AND peer_delta > -1
            THEN round_even(((1 + volume_delta) / (1 + peer_delta) - 1) * 100, 0) / 100 END AS adjusted_delta,
       adjusted_delta <= -0.6 AS is_local
FROM sectors LEFT JOIN areas USING (tech, area_code)
WHERE contains(alert, 'VOLUME')

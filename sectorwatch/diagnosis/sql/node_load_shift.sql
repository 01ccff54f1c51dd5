WITH sectors AS (FROM {{landed_deltas}} WHERE judged AND volume_baseline IS NOT NULL)
SELECT *, CASE WHEN siblings > 0 THEN sibling_gain / nullif(lost_volume, 0) END AS absorbed_share
FROM (
    SELECT own.tech, own.sector_key, own.node,
           round_even((own.volume_baseline - own.volume_sum) * 100, 0) / 100 AS lost_volume,
           count(sibling.tech) AS siblings, count(sibling.alert) AS alerted_siblings,
           coalesce(sum(sibling.volume_sum::DECIMAL(30, 2) - sibling.volume_baseline::DECIMAL(30, 2)),
               0)::DOUBLE
               AS sibling_gain
    FROM sectors AS own LEFT JOIN sectors AS sibling
      ON sibling.tech = own.tech AND sibling.node = own.node AND sibling.sector_key <> own.sector_key
    WHERE contains(own.alert, 'VOLUME')
    GROUP BY ALL
)

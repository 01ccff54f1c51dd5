WITH centred AS (
         SELECT *, (quantile_disc(volume_sum, 0.5) OVER own - quantile_disc(-volume_sum, 0.5) OVER own) / 2
                    AS volume_median
         FROM {{sector_week_totals}}
         WINDOW own AS (PARTITION BY tech, sector_key)
         QUALIFY count(*) OVER own >= 8
     ),
     spread AS (
         SELECT *, (quantile_disc(gap, 0.5) OVER own - quantile_disc(-gap, 0.5) OVER own) / 2 AS volume_spread
         FROM (SELECT *, abs(volume_sum - volume_median) AS gap FROM centred)
         WINDOW own AS (PARTITION BY tech, sector_key)
     )
SELECT tech, sector_key, year_week, volume_sum, availability_mean, volume_median, volume_spread,
       0.6745 * (volume_sum - volume_median) / volume_spread AS score
FROM spread
WHERE volume_spread > 0 AND abs(score) > 3.5

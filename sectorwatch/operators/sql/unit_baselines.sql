-- The medians of the relation `history`: weekly totals, each of which counts `weight` times.
-- The discrete median is the lower middle value, and that of the negated values gives the upper.
SELECT tech, unit, count(DISTINCT year_week) AS history_weeks,
       round_even((quantile_disc(volume_sum, 0.5) - quantile_disc(-volume_sum, 0.5))
                  / 2 * 100, 0) / 100 + 0 AS volume_baseline,
       round_even((quantile_disc(traffic_sum, 0.5) - quantile_disc(-traffic_sum, 0.5))
                  / 2 * 100, 0) / 100 + 0 AS traffic_baseline,
       round_even((quantile_disc(availability_mean, 0.5) - quantile_disc(-availability_mean, 0.5))
                  / 2 * 100, 0) / 100 + 0 AS availability_baseline
FROM (SELECT *, unnest(range(weight)) AS copy FROM history)
GROUP BY tech, unit

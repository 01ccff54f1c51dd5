-- The relation `compared`, which has totals and baselines, with its deltas and, where `judged`, alert.
SELECT *,
       CASE WHEN judged AND availability_mean >= 0.98 THEN
           nullif(concat_ws('|', CASE WHEN volume_delta <= -0.6 THEN 'VOLUME' END,
                                 CASE WHEN traffic_delta <= -0.6 THEN 'TRAFEGO' END), '')
       END AS alert
FROM (
    SELECT *,
           round_even((volume_sum / nullif(volume_baseline, 0) - 1) * 100, 0) / 100 + 0 AS volume_delta,
           round_even((traffic_sum / nullif(traffic_baseline, 0) - 1) * 100, 0) / 100 + 0 AS traffic_delta
    FROM compared
)

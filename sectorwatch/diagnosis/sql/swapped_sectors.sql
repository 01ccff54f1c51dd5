WITH sectors AS (FROM {{landed_deltas}} WHERE judged AND sector IS NOT NULL AND volume_baseline > 0)
SELECT tech, node, busy.sector AS busy_sector, quiet.sector AS quiet_sector,
       busy.volume_baseline AS busy_baseline, quiet.volume_baseline AS quiet_baseline,
       busy.volume_sum AS busy_volume, quiet.volume_sum AS quiet_volume
FROM sectors AS busy JOIN sectors AS quiet USING (tech, node)
WHERE busy.volume_baseline >= 2 * quiet.volume_baseline
  AND round_even((busy.volume_sum / quiet.volume_baseline - 1) * 100, 0) BETWEEN -30 AND 30
  AND round_even((quiet.volume_sum / busy.volume_baseline - 1) * 100, 0) BETWEEN -30 AND 30

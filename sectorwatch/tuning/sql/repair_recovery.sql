WITH cells AS {{alert_backtest}},
     weeks AS (FROM cells JOIN {{calendar}} USING (year_week)),
     faults AS (
         FROM inspections JOIN weeks USING (tech, node, sector, year_week)
         WHERE fault_found AND volume_baseline > 0
     )
SELECT inspection_id, faults.tech, faults.sector_key, faults.year_week, faults.volume_baseline,
       min(later.year_week) AS recovered_week, min(later.week_no - faults.week_no) AS weeks_to_recover
FROM faults LEFT JOIN weeks AS later
  ON later.tech = faults.tech AND later.sector_key = faults.sector_key AND later.week_no > faults.week_no
 AND round_even(later.volume_sum / faults.volume_baseline * 100, 0) >= 80
GROUP BY ALL

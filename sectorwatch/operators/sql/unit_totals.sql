-- The weekly totals of the relation `unit_rows`: typed cell rows, each with the `unit` it counts in.
SELECT tech, unit, year_week, count(*) AS cell_rows,
       round_even(coalesce(sum(volume::VARCHAR::DECIMAL(38, 2)), 0)::VARCHAR::DOUBLE * 100, 0) / 100 + 0
           AS volume_sum,
       round_even(coalesce(sum(traffic::VARCHAR::DECIMAL(38, 14)), 0)::VARCHAR::DOUBLE * 100, 0) / 100 + 0
           AS traffic_sum,
       round_even(sum((availability * 100)::HUGEINT) / count(availability), 0) / 100 + 0 AS availability_mean
FROM unit_rows
GROUP BY tech, unit, year_week

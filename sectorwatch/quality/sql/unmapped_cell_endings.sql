SELECT tech, cell[-1] AS ending, count(*) AS cell_rows,
       count(DISTINCT cell) AS cells, count(DISTINCT node) AS nodes,
       coalesce(sum(volume::VARCHAR::DECIMAL(38, 2)), 0)::VARCHAR::DOUBLE AS volume_sum,
       round_even(coalesce(sum(traffic::VARCHAR::DECIMAL(38, 14)), 0)::VARCHAR::DOUBLE * 100, 0) / 100
           AS traffic_sum
FROM {{landed_cells}}
WHERE sector IS NULL
GROUP BY ALL

WITH cells AS {{landed_cells}},
     calendar AS {{calendar}},
     seen AS (SELECT DISTINCT tech, struct_pack(node, cell) AS unit, week_no
              FROM cells JOIN calendar USING (year_week)),
     spans AS (SELECT tech, min(week_no) AS first_no, max(week_no) AS last_no FROM seen GROUP BY tech),
     changes AS (
         SELECT tech, week_no, count(now) AS cells,
                count(*) FILTER (earlier IS NULL) AS appeared, count(*) FILTER (now IS NULL) AS vanished,
                count(now) / nullif(count(earlier), 0) AS coverage
         FROM (SELECT *, true AS now FROM seen)
         FULL JOIN (SELECT tech, unit, week_no + 1 AS week_no, true AS earlier FROM seen)
           USING (tech, unit, week_no)
         GROUP BY ALL
     )
SELECT tech, year_week, coalesce(cells, 0) AS cells, coalesce(appeared, 0) AS appeared,
       coalesce(vanished, 0) AS vanished, coverage, week_no = last_no AS is_latest
FROM spans JOIN calendar ON week_no BETWEEN first_no AND last_no
LEFT JOIN changes USING (tech, week_no)

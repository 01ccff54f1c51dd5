WITH RECURSIVE
    homes AS (SELECT DISTINCT tech, node, cell FROM {{landed_cells}} WHERE node IS NOT NULL),
    links AS (SELECT DISTINCT tech, one.node, two.node AS other
              FROM homes AS one JOIN homes AS two USING (tech, cell)),
    reach AS (
        SELECT tech, node, node AS reached FROM homes
        UNION
        SELECT reach.tech, reach.node, other
        FROM reach JOIN links ON links.tech = reach.tech AND links.node = reached
    ),
    members AS (SELECT tech, node, min(reached) AS group_node FROM reach GROUP BY ALL)
FROM members JOIN (
    SELECT tech, group_node, count(DISTINCT node) AS group_nodes, count(DISTINCT cell) AS group_cells
    FROM members JOIN homes USING (tech, node)
    GROUP BY ALL
) USING (tech, group_node)

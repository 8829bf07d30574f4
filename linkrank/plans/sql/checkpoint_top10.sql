WITH links AS (
    SELECT src_id, link_pos, any_value(dst_id) AS dst_id, any_value(seen_at) AS seen_at
    FROM link_edges WHERE dst_id IS NOT NULL GROUP BY src_id, link_pos
), edges AS (
    SELECT src_id AS src, dst_id AS dst FROM links
), nodes AS (
    SELECT node_id AS node FROM web_nodes WHERE node_id IS NOT NULL
    UNION SELECT src_id FROM link_edges UNION SELECT dst FROM edges
), vertices AS (
    SELECT n.node, CAST(coalesce(d.c, 0) AS BIGINT) AS out_degree
    FROM nodes n LEFT JOIN (SELECT src, count(*) AS c FROM edges GROUP BY src) d ON n.node = d.src
), ck AS (
    SELECT DISTINCT iteration, node_id, rank FROM rank_checkpoints
), complete AS (
    SELECT iteration FROM ck WHERE node_id IN (SELECT node FROM vertices)
    GROUP BY iteration HAVING count(*) = (SELECT count(*) FROM vertices)
), last_complete AS (
    SELECT max(iteration) AS c FROM complete
)
SELECT CAST(row_number() OVER (ORDER BY CAST(printf('%.9e', rank) AS DOUBLE) DESC, node_id) AS INTEGER) AS position,
       node_id, rank, CAST((SELECT c FROM last_complete) AS INTEGER) AS iteration
FROM ck
WHERE iteration = (SELECT c FROM last_complete) AND node_id IN (SELECT node FROM vertices)
ORDER BY position
LIMIT 10

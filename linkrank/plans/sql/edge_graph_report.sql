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
), summary AS (
SELECT
    CAST((SELECT count(*) FROM vertices) AS BIGINT) AS num_nodes,
    CAST(coalesce((SELECT sum(out_degree) FROM vertices), 0) AS BIGINT) AS num_edges,
    (SELECT min(node) FROM vertices WHERE out_degree = (SELECT min(out_degree) FROM vertices)) AS min_node,
    (SELECT min(out_degree) FROM vertices) AS min_out_degree,
    (SELECT min(node) FROM vertices WHERE out_degree = (SELECT max(out_degree) FROM vertices)) AS max_node,
    (SELECT max(out_degree) FROM vertices) AS max_out_degree,
    CASE WHEN (SELECT count(*) FROM vertices) = 0 THEN 0.0
         ELSE (SELECT sum(out_degree) FROM vertices)::DOUBLE / (SELECT count(*) FROM vertices) END AS avg_out_degree
)
SELECT * FROM summary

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
    SELECT iteration, node_id, count(*) AS n FROM rank_checkpoints GROUP BY iteration, node_id
), flagged AS (
    SELECT iteration, n, node_id IN (SELECT node FROM vertices) AS in_graph FROM ck
)
SELECT CAST(iteration AS INTEGER) AS iteration,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE in_graph) AS BIGINT) AS nodes,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM vertices) - count(*) FILTER (WHERE in_graph) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE NOT in_graph) AS BIGINT) AS stray,
       (SELECT count(*) FROM vertices) = count(*) FILTER (WHERE in_graph) AS complete
FROM flagged
GROUP BY iteration

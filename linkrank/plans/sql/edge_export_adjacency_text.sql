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
), rendered AS (
    SELECT src_id, CAST(src_id AS VARCHAR) || ' ' || string_agg(CAST(dst_id AS VARCHAR), ' ' ORDER BY link_pos) AS line
    FROM links GROUP BY src_id
)
SELECT v.node AS node_id, coalesce(r.line, CAST(v.node AS VARCHAR)) AS line
FROM vertices v LEFT JOIN rendered r ON v.node = r.src_id

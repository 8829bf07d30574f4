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
), nn AS (SELECT count(*)::DOUBLE AS n FROM vertices)
, deg AS (SELECT node, out_degree FROM vertices WHERE out_degree > 0)
, r0 AS MATERIALIZED (SELECT node, 1.0::DOUBLE AS rank FROM vertices)
, r1 AS MATERIALIZED (
    SELECT v.node, 0.15::DOUBLE / (SELECT n FROM nn) + 0.85::DOUBLE * coalesce(s.inflow, 0.0) AS rank
    FROM vertices v LEFT JOIN (
        SELECT e.dst, sum(p.rank / d.out_degree) AS inflow
        FROM edges e JOIN r0 p ON e.src = p.node JOIN deg d ON d.node = e.src
        GROUP BY e.dst
    ) s ON v.node = s.dst
)
, h1 AS (
    SELECT 1 AS iteration, CAST(coalesce(sum(floor(abs(c.rank - p.rank) / 0.001)), 0) AS BIGINT) AS delta,
           coalesce(sum(c.rank), 0.0) AS rank_sum
    FROM r1 c JOIN r0 p USING (node)
)
, hist AS (
    SELECT * FROM h1
)
SELECT node AS node_id, rank FROM r1

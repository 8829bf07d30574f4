WITH toks AS (
    SELECT regexp_extract_all(line, '[^ \t\r\n\x0B\f]+') AS t, source_file FROM adjacency_lines
), adj AS (
    SELECT t[1] AS node, t[2:] AS out_links, source_file FROM toks WHERE len(t) > 0
), edges AS (
    SELECT node AS src, unnest(out_links) AS dst FROM adj
), vertices AS (
    SELECT node, CAST(sum(out_n) AS BIGINT) AS out_degree, CAST(sum(lines) AS BIGINT) AS line_count
    FROM (SELECT node, len(out_links) AS out_n, 1 AS lines FROM adj
          UNION ALL SELECT dst, 0, 0 FROM edges)
    GROUP BY node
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
SELECT node AS node, rank FROM r1

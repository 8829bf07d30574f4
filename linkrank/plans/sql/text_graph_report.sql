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

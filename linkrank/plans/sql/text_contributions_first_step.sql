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
)
SELECT e.src, e.dst, 1.0::DOUBLE / v.out_degree AS contribution
FROM edges e JOIN vertices v ON v.node = e.src

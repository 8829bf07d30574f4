SELECT 'null_dst' AS issue, CAST(count(*) AS BIGINT) AS rows FROM link_edges WHERE dst_id IS NULL
UNION ALL
SELECT 'repeated_delivery', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM link_edges GROUP BY src_id, link_pos)
UNION ALL
SELECT 'null_seen_at', CAST(count(*) AS BIGINT) FROM link_edges WHERE seen_at IS NULL
UNION ALL
SELECT 'undeclared_target', CAST(count(DISTINCT dst_id) AS BIGINT) FROM link_edges
WHERE dst_id IS NOT NULL AND dst_id NOT IN (SELECT node_id FROM web_nodes WHERE node_id IS NOT NULL)
UNION ALL
SELECT 'repeated_node_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM web_nodes GROUP BY node_id)

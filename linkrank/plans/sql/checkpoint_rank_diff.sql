WITH ck AS (
    SELECT DISTINCT iteration, node_id, rank FROM rank_checkpoints
), a AS (
    SELECT node_id, rank FROM ck WHERE iteration = 2
), b AS (
    SELECT node_id, rank FROM ck WHERE iteration = 3
)
SELECT coalesce(a.node_id, b.node_id) AS node_id,
       abs(coalesce(b.rank, 0.0) - coalesce(a.rank, 0.0)) AS diff
FROM a FULL OUTER JOIN b ON a.node_id = b.node_id

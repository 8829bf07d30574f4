WITH ck AS (
    SELECT DISTINCT iteration, node_id, rank FROM rank_checkpoints
), its AS (
    SELECT DISTINCT iteration FROM ck
), pairs AS (
    SELECT coalesce(c.iteration, p.iteration + 1) AS k, c.rank AS cur, p.rank AS prev
    FROM ck c FULL OUTER JOIN ck p ON c.iteration = p.iteration + 1 AND c.node_id = p.node_id
)
SELECT CAST(k AS INTEGER) AS iteration,
       CAST(sum(floor(abs(coalesce(cur, 0.0) - coalesce(prev, 0.0)) / 0.001)) AS BIGINT) AS delta,
       count(*) AS nodes
FROM pairs
WHERE k IN (SELECT iteration FROM its) AND k - 1 IN (SELECT iteration FROM its)
GROUP BY k

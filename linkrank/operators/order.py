"""Orderings of ranked nodes: full ranking with positions, and top-k.

Every ranking sorts by rank descending, compared at 10 significant digits,
then by node id ascending, so equal ranks always come out in one order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.columns import rank_order


def ranked(ranks: DataFrame, node: str = "node", rank: str = "rank") -> DataFrame:
    """All nodes, best first (a range-partitioned global sort)."""
    return ranks.select(node, rank).orderBy(*rank_order(rank, node))


def top_k(ranks: DataFrame, k: int = 10, node: str = "node", rank: str = "rank") -> DataFrame:
    """The first ``min(k, N)`` rows with ``position`` from 1; ties are not extended.

    Planned as a take-ordered (each task keeps its own best ``k``), never a
    full sort; the position is numbered over those ``k`` rows only.
    """
    best = ranks.orderBy(*rank_order(rank, node)).limit(k)
    w = Window.orderBy(*rank_order(rank, node))
    return best.select(F.row_number().over(w).cast("int").alias("position"), *ranks.columns)


def with_position(
    df: DataFrame, order: list[Column], name: str = "position", offset: int = 0
) -> DataFrame:
    """Number all rows in ``order`` (1, 2, ...) without a single-task window.

    The rows are range-sorted across tasks and checkpointed once; each task
    then counts its rows, the per-task counts (one row per task) are turned
    into running offsets, and every row gets ``offset + rows before it``.
    The result stays in sorted order, partition by partition, so it can be
    written as ordered part files.
    """
    cols = df.columns
    ordered = (
        df.orderBy(*order)
        .select(
            *cols,
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .select(*cols, (F.lit(offset + 1) + F.col("_off") + index).cast("long").alias(name))
        .sortWithinPartitions(name)
    )

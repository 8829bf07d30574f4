"""Gapless positions within groups of any size, without a task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.batches import store


def number_within(df: DataFrame, group: str, position: str) -> DataFrame:
    """``df`` with ``position`` (long): 0, 1, 2, ... within each value of ``group``.

    The rows are written once with the partition they came from.  Rows are
    numbered inside each (group, partition), and every such part starts where
    the parts before it end, so one group may hold any share of all rows.
    Null is a group of its own.  ``df`` must not have columns ``_part``,
    ``_row`` or ``_before``.
    """
    rows = store(
        df.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}),
        "numbered",
    )
    key = F.col(group)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            key.alias("_group"),
            F.col("_part").alias("_of"),
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        )
    )
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_row")) - 1
    return (
        rows.withColumn(position, inside)
        .join(starts, key.eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(position, F.col(position) + F.col("_before"))
        .drop("_part", "_row", "_group", "_of", "_before")
    )

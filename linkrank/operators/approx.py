"""Approximate graph statistics with bounded error and bounded shuffles.

* Distinct node counts use HyperLogLog++ (``approx_count_distinct``): each
  task keeps a fixed-size sketch, so only sketches are shuffled.
* Out-degree quantiles use ``percentile_approx`` over the exact degrees.
* Heavy targets use mergeable Misra-Gries summaries: every task reduces its
  targets to at most ``counters`` counters that undercount by no more than
  ``rows_in_task / (counters + 1)``, and the summaries (bounded by tasks x
  counters rows) are summed.  The total undercount is at most
  ``E / (counters + 1)``, which decides the reporting threshold.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(values: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row ``approx_nodes``: estimated distinct values of ``col``."""
    return values.agg(F.approx_count_distinct(col, rsd).cast("double").alias("approx_nodes"))


def degree_quantiles(
    vertices: DataFrame, percentiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """``(percentile, out_degree)`` rows; rank error at most ``N / accuracy``."""
    q = vertices.agg(
        F.percentile_approx("out_degree", list(percentiles), accuracy).alias("q")
    )
    return q.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(p)) for p in percentiles]).alias("percentile"), F.col("q").alias("out_degree"))
        ).alias("z")
    ).select(
        F.col("z.percentile").alias("percentile"), F.col("z.out_degree").cast("long").alias("out_degree")
    )


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType(), True),
        T.StructField("count", T.LongType(), False),
        T.StructField("task_rows", T.LongType(), False),
    ]
)


def heavy_hitter_summaries(values: DataFrame, col: str, counters: int) -> DataFrame:
    """Per-task Misra-Gries summaries ``(key, count, task_rows)``.

    Each task emits its counters plus one row (``key`` null) carrying the
    number of rows it read, so the total comes out of the same pass.
    """

    def trim(counts: pd.Series, k: int) -> pd.Series:
        # Misra-Gries reduction: subtract the (k+1)-th largest count from
        # every counter and keep the positive ones (at most k remain).
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        return counts[counts > cut] - cut

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Defined inside the job so it travels to the workers by value.
        counts = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            keys = pdf[col]
            rows += len(keys)
            counts = counts.add(keys.value_counts(), fill_value=0)
            if len(counts) > 4 * counters:
                counts = trim(counts, counters)
        counts = trim(counts, counters).astype("int64")
        out = pd.DataFrame({"key": counts.index.astype("int64"), "count": counts.values, "task_rows": 0})
        total = pd.DataFrame({"key": [None], "count": [0], "task_rows": [rows]})
        yield pd.concat([out, total], ignore_index=True).astype(
            {"key": "Int64", "count": "int64", "task_rows": "int64"}
        )

    return values.select(col).mapInPandas(summarize, SUMMARY_SCHEMA)


def heavy_hitters(values: DataFrame, col: str, fraction: float = 0.01, counters: int = 2000) -> DataFrame:
    """Keys holding at least ``fraction`` of the rows: ``(key, approx_count)``.

    Every key at or above ``fraction * E`` is reported (estimates undercount
    by at most ``E / (counters + 1)``, so the threshold is lowered by that
    much), and no reported key is below ``(fraction - 1/(counters+1)) * E``.
    """
    summaries = heavy_hitter_summaries(values, col, counters).checkpoint(eager=True)
    total = summaries.agg(F.coalesce(F.sum("task_rows"), F.lit(0)).alias("e")).first().e
    slack = total / (counters + 1)
    merged = summaries.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("count").alias("c"))
    return merged.where(F.col("c") >= F.lit(fraction * total - slack)).select(
        "key", F.col("c").cast("double").alias("approx_count")
    )

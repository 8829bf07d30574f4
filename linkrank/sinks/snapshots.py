"""Rank snapshots: one table partition per step, plus a per-step history.

Layout under the snapshot folder::

    identity/part-*.parquet                (name, value): the graph and settings of the steps
    ranks/iteration=<k>/part-*.parquet     (node, rank) after step k
    history/iteration=<k>/part-*.parquet   (delta, rank_sum, elapsed_s) of step k

A step's history row is written only after its ranks partition has been
committed, so a history row marks a complete snapshot; a ranks partition
without one was left by an interrupted run and is ignored (and overwritten
when that step runs again).  Earlier partitions are never touched.

A folder belongs to one graph and one set of settings, recorded before its
first step.  A run of anything else is refused, as its steps would continue
ranks that mean something different.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.rank import HISTORY_SCHEMA, StepStats
from linkrank.session import is_missing_path


IDENTITY_SCHEMA = "name string, value string"


class SnapshotMismatch(ValueError):
    """Raised when a snapshot folder holds steps of another graph or other settings."""


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ranks_path = f"{self.path}/ranks"
        self.history_path = f"{self.path}/history"
        self.identity_path = f"{self.path}/identity"

    def _read(self, path: str, schema) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return None

    def claim(self, identity: dict[str, str]) -> None:
        """Record what the steps belong to, or fail if the folder's steps belong to something else."""
        rows = self._read(self.identity_path, IDENTITY_SCHEMA)
        found = dict(rows.collect()) if rows is not None else {}
        if not found:
            if self.completed_steps(None):
                raise SnapshotMismatch(f"{self.path} doesn't say which graph its steps belong to")
            table = self.spark.createDataFrame(list(identity.items()), IDENTITY_SCHEMA)
            table.coalesce(1).write.mode("overwrite").parquet(self.identity_path)
            return
        differ = sorted(k for k in found.keys() | identity.keys() if found.get(k) != identity.get(k))
        if differ:
            raise SnapshotMismatch(
                f"{self.path} holds steps of another run, with other {', '.join(differ)}; choose another folder"
            )

    def write(self, iteration: int, ranks: DataFrame, stats: StepStats) -> None:
        """Store step ``iteration``: its ranks first, then its history row."""
        ranks.write.mode("overwrite").parquet(f"{self.ranks_path}/iteration={iteration}")
        row = self.spark.createDataFrame(
            [(iteration, int(stats.delta), float(stats.rank_sum), float(stats.elapsed_s))],
            HISTORY_SCHEMA,
        ).drop("iteration")
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.history_path}/iteration={iteration}")

    def hook(self):
        """A callback for :func:`linkrank.operators.rank.iterate`."""
        return lambda k, ranks, stats: self.write(k, ranks, stats)

    def history(self) -> DataFrame | None:
        rows = self._read(self.history_path, HISTORY_SCHEMA)
        return rows if rows is None else rows.select(HISTORY_SCHEMA.names)

    def completed_steps(self, after: int | None = 0) -> list[StepStats]:
        """Recorded steps ``after + 1``..c without gaps, or all if None (one row per step, few rows)."""
        hist = self.history()
        rows = sorted(hist.collect(), key=lambda r: r.iteration) if hist is not None else []
        if after is None:
            return [StepStats(*r) for r in rows]
        rows = [r for r in rows if r.iteration > after]
        return [StepStats(*r) for i, r in enumerate(rows, after + 1) if r.iteration == i]

    def ranks(self, iteration: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.ranks_path}/iteration={iteration}")

    def table(self, last: int | None = None) -> DataFrame:
        """All complete snapshots, or those up to step ``last``, as ``(iteration, node, rank)``."""
        done = self.history()
        ranks = self.spark.read.parquet(self.ranks_path)
        if done is None:
            return ranks.limit(0).select("iteration", "node", "rank")
        if last is not None:
            done = done.where(F.col("iteration") <= last)
        return ranks.join(done.select("iteration"), "iteration", "left_semi").select(
            F.col("iteration").cast("int").alias("iteration"), "node", "rank"
        )

"""Damped rank propagation over a :class:`~linkrank.graph.Graph`.

The rule, with damping ``d``, ``N`` nodes and start value ``r_0 = initial``::

    r_k(v) = (1 - d) / N + d * SUM over edges u->v of r_{k-1}(u) / outdeg(u)
    delta_k = SUM over v of floor(|r_k(v) - r_{k-1}(v)| / tolerance)

Rank held by nodes without links is lost and nothing is normalised, so the
total decays from ``N * initial``.  A fixed run does exactly ``K`` steps; a
converging run stops at the first step whose delta is 0 and fails when
``max_iterations`` steps pass without that.

How it runs on a cluster
------------------------
* The edge bag is collapsed once into counted edges ``(src, dst, m)``.  For the
  loop they become arrays that stay where their source is, see
  :mod:`linkrank.operators.spread`: a step shuffles one number per target and
  part, without ids, and neither links nor ranks.
* A source with more than ``chunk_size`` links is split over several parts, and
  what a part sends to a target is added up first, so neither a node with a huge
  link list nor one that everything links to fills one task.
* Every few steps the ranks are written as a reliable checkpoint, which cuts the lineage.
  With ``spark.cleaner.referenceTracking.cleanCheckpoints=true`` (a cluster
  setting) Spark deletes a step's files once the loop has dropped it, so a
  long run keeps about two steps on disk instead of all of them.
* Searches and other walks send values that aren't numbers to add up.  They use
  :func:`deliver`, for which each source's links are cut into blocks
  ``(src, chunk)`` that are partitioned once; a node's value goes to each of
  its blocks.  Such steps are planned statically (see :func:`static_plans`).
"""

from __future__ import annotations

import logging
import math
import time
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from decimal import Decimal
from functools import cached_property
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.graph import Graph
from linkrank.operators.spread import SpreadRanks
from linkrank.session import shuffle_partitions

log = logging.getLogger(__name__)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("delta", T.LongType(), False),
        T.StructField("rank_sum", T.DoubleType(), False),
        T.StructField("elapsed_s", T.DoubleType(), False),
    ]
)


class ConvergenceError(RuntimeError):
    """Raised when a converging run reaches its step limit with a non-zero delta."""


@dataclass(frozen=True)
class RankParams:
    """Parameters of a run; the defaults are the classic settings."""

    damping: float = 0.85
    initial: float = 1.0
    tolerance: float = 1e-3
    max_iterations: int = 200
    chunk_size: int = 65536
    hub_broadcast_rows: int = 500_000
    rows_per_task: int = 4_000_000

    def teleport(self) -> float:
        """``1 - damping`` computed in decimal, so 0.85 gives exactly 0.15."""
        return float(Decimal(1) - Decimal(repr(self.damping)))


@dataclass
class StepStats:
    iteration: int
    delta: int
    rank_sum: float
    elapsed_s: float


@dataclass
class Run:
    """Result of a run: final ranks ``(node, rank)`` plus one record per step."""

    ranks: DataFrame
    steps: list[StepStats] = field(default_factory=list)
    num_nodes: int = 0
    previous: DataFrame | None = None  # ranks before the last step, if this run made it

    @property
    def iterations(self) -> int:
        return self.steps[-1].iteration if self.steps else 0

    @property
    def loop_seconds(self) -> float:
        return float(sum(s.elapsed_s for s in self.steps))

    @property
    def first10_seconds(self) -> float:
        """Time of steps 1-10, or 0 when fewer than 10 steps ran."""
        done = [s for s in self.steps if s.iteration <= 10]
        if len(done) < 10:
            return 0.0
        return float(sum(s.elapsed_s for s in done))

    def history(self) -> DataFrame:
        """``(iteration, delta, rank_sum, elapsed_s)``, one row per step run."""
        spark = self.ranks.sparkSession
        rows = [(s.iteration, int(s.delta), float(s.rank_sum), float(s.elapsed_s)) for s in self.steps]
        return spark.createDataFrame(rows, HISTORY_SCHEMA)


@dataclass
class PreparedGraph:
    """Vertex state and links, ready for repeated steps."""

    vertices: DataFrame  # node, out_degree, nchunks
    edges: DataFrame  # src, dst, m
    num_nodes: int
    partitions: int
    params: RankParams
    _identity: dict[str, str] | None = None

    @cached_property
    def blocks(self) -> DataFrame:
        """``src, chunk, dst, m``: the links in blocks, persisted where :func:`deliver` needs them.

        They are written after their shuffle, so an executor lost later costs a read, not a shuffle.
        """
        with static_plans(self.vertices.sparkSession, self.partitions):
            blocks = (
                _assign_chunks(self.edges, self.vertices, self.params)
                .repartition(self.partitions, "src", "chunk")
                .sortWithinPartitions("src", "chunk")
                .checkpoint()
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            blocks.count()
        return blocks

    def identity(self) -> dict[str, str]:
        """What tells this graph from others: its sizes and hashes that ignore the order of rows."""
        if self._identity is None:
            nodes = self.vertices.agg(F.bit_xor(F.xxhash64("node", "out_degree"))).first()[0]
            m = F.col("m").cast("double")
            links, edges = self.edges.agg(F.sum(m), F.bit_xor(F.xxhash64("src", "dst", m))).first()
            self._identity = {
                "nodes": str(self.num_nodes),
                "edges": str(int(links or 0)),
                "hash of nodes": str(nodes),
                "hash of edges": str(edges),
            }
        return self._identity

    def release(self) -> None:
        if "blocks" in self.__dict__:
            self.blocks.unpersist()


def prepare(g: Graph, params: RankParams = RankParams(), partitions: int | None = None) -> PreparedGraph:
    """Write the tables of ``g`` and settle how many tasks the steps have.

    That count follows the data: about ``rows_per_task`` link rows per task, and
    at least the cluster's default parallelism, unless ``partitions`` is given.
    """
    g = g.keep()
    blocks_of = F.ceil(F.col("out_degree") / F.lit(int(params.chunk_size))).cast("long")
    vertices = g.vertices.select(
        "node", F.col("out_degree").cast("long").alias("out_degree"), blocks_of.alias("nchunks")
    )
    n, links = vertices.agg(F.count("*"), F.coalesce(F.sum("out_degree"), F.lit(0))).first()
    parallel = vertices.sparkSession.sparkContext.defaultParallelism
    parts = partitions or max(parallel, -(-int(links) // int(params.rows_per_task)))
    return PreparedGraph(vertices, g.edges, int(n), parts, params)


def _assign_chunks(weighted: DataFrame, vertices: DataFrame, params: RankParams) -> DataFrame:
    """Give every weighted edge its block number ``chunk`` within its source.

    Only sources with more than ``chunk_size`` links have more than one
    block, and there are at most ``E / chunk_size`` of them.  They are
    counted first; when their table is provably small (``hub_broadcast_rows``
    rows of two longs) it is broadcast and the edges never move, otherwise
    the edges are joined to it by a shuffle, where the adaptive skew split
    handles the hub sources.
    """
    hubs = vertices.where(F.col("nchunks") > 1).select(F.col("node").alias("src"), "nchunks")
    n_hubs = hubs.count()
    if n_hubs <= params.hub_broadcast_rows:
        hubs = F.broadcast(hubs)
    joined = weighted.join(hubs, "src", "left")
    return joined.select(
        "src",
        F.coalesce(F.pmod(F.xxhash64("dst"), F.col("nchunks")), F.lit(0).cast("long")).alias("chunk"),
        "dst",
        F.col("m").cast("double").alias("m"),
    )


def initial_state(prepared: PreparedGraph, params: RankParams, ranks: DataFrame | None = None) -> DataFrame:
    """State ``(node, out_degree, nchunks, rank)`` to start from.

    With ``ranks`` (a ``(node, rank)`` table such as a saved snapshot) the
    run continues from those values; nodes missing there start at
    ``params.initial``.
    """
    v = prepared.vertices
    if ranks is None:
        state = v.withColumn("rank", F.lit(float(params.initial)))
    else:
        state = v.join(ranks.select("node", F.col("rank").alias("_r")), "node", "left").select(
            "node",
            "out_degree",
            "nchunks",
            F.coalesce("_r", F.lit(float(params.initial))).alias("rank"),
        )
    return state.checkpoint(eager=True)


def deliver(senders: DataFrame, prepared: PreparedGraph, *results: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """What arrives at each ``node`` if ``senders`` send their values along all their links.

    ``senders`` has ``node``, ``nchunks`` and the values; ``results`` aggregate
    these, and the number of links ``m``, per receiving node, and per value of the
    columns in ``by``.  Nodes that get nothing are absent.
    """
    values = [c for c in senders.columns if c not in ("node", "nchunks")]
    chunks = F.sequence(F.lit(0).cast("long"), F.col("nchunks") - 1)
    sent = senders.where("nchunks > 0").select(F.col("node").alias("src"), F.explode(chunks).alias("chunk"), *values)
    return sent.join(prepared.blocks, ["src", "chunk"]).groupBy(F.col("dst").alias("node"), *by).agg(*results)


def step(state: DataFrame, prepared: PreparedGraph, params: RankParams, *kept: str) -> DataFrame:
    """One synchronous step: new state with ``rank`` and ``prev_rank``, and the ``kept`` columns as they are."""
    n = prepared.num_nodes
    base = params.teleport() / n if n else 0.0
    shares = state.select("node", "nchunks", (F.col("rank") / F.col("out_degree")).alias("share"))
    inflow = deliver(shares, prepared, F.sum(F.col("share") * F.col("m")).alias("inflow"))
    return state.join(inflow, "node", "left").select(
        "node",
        "out_degree",
        "nchunks",
        (F.lit(base) + F.lit(float(params.damping)) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
        F.col("rank").alias("prev_rank"),
        *kept,
    )


SnapshotHook = Callable[[int, DataFrame, StepStats], None]


@contextmanager
def static_plans(spark, partitions: int | None = None):
    """Plan the loop's steps statically, restoring the session setting after.

    The steps need no runtime re-planning: hub sources are already split
    into blocks and hub targets collapse in the partial aggregation, so no
    join key is skewed.  Static plans let each step's checkpoint keep its
    hash partitioning on ``node``, so the next step joins the state without
    shuffling it again, and they skip per-stage re-optimisation.  Joins in
    the step are sort-merge joins; the link blocks are stored sorted, so
    only the share rows are sorted.
    """
    settings = {
        "spark.sql.adaptive.enabled": "false",
        # every shuffle of a step lands on the blocks' partitioning
        "spark.sql.shuffle.partitions": str(partitions or shuffle_partitions(spark)),
        # nothing inside a step is broadcast on a size guess: the state and
        # the shares grow with the graph
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def iterate(
    prepared: PreparedGraph,
    params: RankParams = RankParams(),
    iterations: int = 0,
    start: DataFrame | None = None,
    start_iteration: int = 0,
    on_step: SnapshotHook | None = None,
    previous_steps: list[StepStats] | None = None,
) -> Run:
    """Run the loop on a prepared graph (with static plans, see :func:`static_plans`).

    ``iterations > 0`` runs up to that step number exactly; otherwise the run
    stops at the first step with delta 0.  ``start``/``start_iteration``
    continue an earlier run; ``on_step`` is called after every step with the
    step's ``(node, rank)`` table, e.g. to write a snapshot.
    """
    with static_plans(prepared.vertices.sparkSession, prepared.partitions or None):
        return _loop(prepared, params, iterations, start, start_iteration, on_step, previous_steps)


def _loop(prepared, params, iterations, start, start_iteration, on_step, previous_steps) -> Run:
    state = initial_state(prepared, params, start)
    steps = list(previous_steps or [])
    k = start_iteration
    if iterations > 0 and k >= iterations:
        return Run(state.select("node", "rank"), steps, prepared.num_nodes)
    base = params.teleport() / max(1, prepared.num_nodes)
    ranks = SpreadRanks(state, prepared.edges, prepared.partitions, params.hub_broadcast_rows)
    try:
        while True:
            k += 1
            began = time.perf_counter()
            delta, rank_sum = ranks.step(base, float(params.damping), float(params.tolerance))
            stats = StepStats(k, delta, rank_sum, time.perf_counter() - began)
            if on_step is not None:
                on_step(k, ranks.table().select("node", "rank"), stats)
            log.info(
                "step %d: delta %d, rank total %.9g, %.3f s",
                k, stats.delta, stats.rank_sum, stats.elapsed_s,
            )
            steps.append(stats)
            if k >= iterations > 0 or (iterations <= 0 and delta == 0):
                break
            if iterations <= 0 and k >= params.max_iterations:
                raise ConvergenceError(f"no convergence after {k} steps (last delta {delta})")
        last = ranks.table().checkpoint()
    finally:
        ranks.release()
    previous = last.select("node", F.col("prev_rank").alias("rank"))
    return Run(last.select("node", "rank"), steps, prepared.num_nodes, previous)


def settled_ranks(
    prepared: PreparedGraph, params: RankParams = RankParams(), precision: float = 1e-13
) -> DataFrame:
    """``(node, rank)`` that endless steps lead to, whatever the starting ranks.

    A step shrinks the summed distance to those ranks by the damping factor at
    least, so the last step's movement bounds what is left.  Steps end when that
    bound is below ``precision`` of the rank total.  They start at the floor
    rank, which is nearer to the end than 1.0 in a large graph.  Without rounding
    errors the bound is reached within the steps counted here; if twice as many
    don't reach it, ``precision`` is too small for sums of this size.

    Late steps mostly repeat the movement before them, only smaller.  From the last
    two follows where that leads, and the next step starts there.  A start that turns
    out worse is followed by plain steps until these have made up for it.
    """
    floor = params.teleport() / max(1, prepared.num_nodes)
    most = 2 * math.ceil(math.log(precision * (1 - params.damping)) / math.log(params.damping))
    moved_by, change = F.col("rank") - F.col("prev_rank"), F.col("rank") - F.col("prev_rank") - F.col("last_move")
    with static_plans(prepared.vertices.sparkSession, prepared.partitions or None):
        state = initial_state(prepared, replace(params, initial=floor))
        state = state.withColumns({"last_rank": F.col("rank"), "last_move": F.lit(0.0)})
        least = math.inf
        for _ in range(most):
            state = step(state, prepared, params, "last_rank", "last_move").checkpoint(eager=True)
            moved, total, along, square = state.agg(
                *(F.coalesce(F.sum(c), F.lit(0.0)) for c in (F.abs(moved_by), F.col("rank"), moved_by * change, change * change))
            ).first()
            left = moved * params.damping / (1 - params.damping)
            if left <= precision * total:
                return state.select("node", "rank")
            ahead = along / square if left <= 1e-3 * total and moved < least and square > 0 else 0.0
            least = min(least, moved)
            state = state.select(
                "node",
                "out_degree",
                "nchunks",
                (F.col("rank") - F.lit(ahead) * (F.col("rank") - F.col("last_rank"))).alias("rank"),
                F.col("rank").alias("last_rank"),
                moved_by.alias("last_move"),
            )
    raise ConvergenceError(f"ranks still move by {moved:g} of {total:g} after {most} steps")


def rank(
    g: Graph,
    iterations: int = 0,
    params: RankParams = RankParams(),
    on_step: SnapshotHook | None = None,
) -> Run:
    """Rank every node of ``g``: ``iterations`` steps, or until convergence when 0."""
    prepared = prepare(g, params)
    try:
        return iterate(prepared, params, iterations=iterations, on_step=on_step)
    finally:
        prepared.release()


def rank_fixed(g: Graph, iterations: int, params: RankParams = RankParams()) -> Run:
    """Exactly ``iterations`` steps; deltas are recorded but never stop the run."""
    if iterations <= 0:
        raise ValueError("rank_fixed needs a positive number of steps")
    return rank(g, iterations, params)


def rank_converged(g: Graph, params: RankParams = RankParams()) -> Run:
    """Step until no node moves by ``tolerance`` (delta 0), at least once."""
    return rank(g, 0, params)


def rank_diff(before: DataFrame, after: DataFrame, key: str = "node") -> DataFrame:
    """``(key, diff)``: absolute change per node; a missing side counts as 0.0."""
    b = before.select(key, F.col("rank").alias("_b"))
    a = after.select(key, F.col("rank").alias("_a"))
    return b.join(a, key, "full").select(
        key, F.abs(F.coalesce("_a", F.lit(0.0)) - F.coalesce("_b", F.lit(0.0))).alias("diff")
    )


def convergence_delta(diffs: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """``(delta, nodes)``: per-node changes truncated to whole tolerances, summed."""
    return diffs.agg(
        F.coalesce(F.sum(F.floor(F.col("diff") / F.lit(float(tolerance)))), F.lit(0))
        .cast("long")
        .alias("delta"),
        F.count("*").alias("nodes"),
    )


def init_ranks(g: Graph, initial: float = 1.0) -> DataFrame:
    """``(node, rank)`` with every node at the same starting rank."""
    return g.vertices.select("node", F.lit(float(initial)).alias("rank"))


def rank_step(g: Graph, ranks: DataFrame, params: RankParams = RankParams()) -> DataFrame:
    """One step on plain tables: ``(node, rank)`` in, ``(node, rank)`` out.

    Incoming contributions are summed per target (map-side partial sums
    first) and every node survives, at ``(1 - d)/N`` when nothing links to
    it.  The ranking loop uses the blocked, persisted form of this step; this
    one suits single steps and inspection.
    """
    from linkrank.operators.profile import contributions

    n = g.vertices.count()
    base = params.teleport() / n if n else 0.0
    inflow = contributions(g, ranks).groupBy(F.col("dst").alias("node")).agg(
        F.sum("contribution").alias("inflow")
    )
    return g.vertices.select("node").join(inflow, "node", "left").select(
        "node",
        (F.lit(base) + F.lit(float(params.damping)) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
    )

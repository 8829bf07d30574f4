"""Generic jobs over any :class:`~linkrank.graph.Graph`.

``graph_report`` profiles a graph and writes the graph-property report;
``ranking`` ranks it (fixed steps or to convergence) and writes the full
ranking and the run statistics; ``analyze`` does all three in the order a
complete run needs.  Outputs land under ``out``:

* ``Graph_property/`` - summary block, then one out-degree line per node;
* ``results_ranked/`` - ``node<TAB>rank`` lines, best first;
* ``statistics/`` - step count, loop timings and the top 10;
* ``history/`` - one row per step (delta, rank total, seconds).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.graph import Graph
from linkrank.operators.order import top_k
from linkrank.operators.profile import graph_summary
from linkrank.operators.rank import PreparedGraph, RankParams, Run, StepStats, iterate, prepare
from linkrank.sinks.reports import (
    graph_report_lines,
    statistics_lines,
    write_lines,
    write_ranked,
)
from linkrank.session import path_exists, refuse_existing
from linkrank.sinks.snapshots import SnapshotTable


@dataclass
class Ranking:
    run: Run
    top: DataFrame


@dataclass
class Analysis:
    summary: DataFrame
    ranking: Ranking
    vertices: DataFrame


def summarize(vertices: DataFrame, node: str = "node") -> DataFrame:
    """The one-row graph summary, computed once and kept as a one-row frame."""
    summary = graph_summary(vertices, node)
    row = summary.first()
    return vertices.sparkSession.createDataFrame([row], summary.schema)


def graph_report(
    g: Graph, out: str | None, node: str = "node", mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Profile ``g``; write ``Graph_property/`` under ``out`` when given.

    Returns ``(summary, report_lines)``.
    """
    vertices = g.vertices.select(node, "out_degree")
    if not g.kept:
        vertices = vertices.checkpoint()
    summary = summarize(vertices, node)
    lines = graph_report_lines(summary, vertices, node).checkpoint()
    if out is not None:
        write_lines(lines, f"{out}/Graph_property", mode)
    return summary, lines


def ranking(
    g: Graph,
    out: str | None,
    iterations: int = 0,
    params: RankParams = RankParams(),
    k: int = 10,
    mode: str = "errorifexists",
    snapshots: SnapshotTable | None = None,
    start: DataFrame | None = None,
    start_iteration: int = 0,
    prepared: PreparedGraph | None = None,
) -> Ranking:
    """Rank ``g`` and, when ``out`` is given, write the ranking and statistics.

    With ``snapshots`` every step is stored before the next one starts, and
    a run finds the newest complete snapshot and continues from it, so a
    stopped run resumes with the same final result.  Snapshots of another graph
    or of other settings are refused.  ``start`` and ``start_iteration`` continue
    from ranks saved elsewhere.
    """
    spark = g.vertices.sparkSession
    if out is not None and mode == "errorifexists":
        refuse_existing(spark, *(f"{out}/{part}" for part in ("results_ranked", "statistics", "history")))
    own = prepared is None
    prepared = prepared or prepare(g, params)
    try:
        done = []
        if snapshots is not None:
            snapshots.claim(run_identity(prepared, params, start, start_iteration))
            done = needed_steps(snapshots.completed_steps(start_iteration), iterations)
        if done:
            start, start_iteration = snapshots.ranks(done[-1].iteration), done[-1].iteration
        if done and iterations <= 0 and done[-1].delta == 0:
            run = Run(start.select("node", "rank"), done, prepared.num_nodes)
        else:
            run = iterate(
                prepared,
                params,
                iterations=iterations,
                start=start,
                start_iteration=start_iteration,
                on_step=snapshots and snapshots.hook(),
                previous_steps=done,
            )
        return _finish(spark, run, out, k, mode)
    finally:
        if own:
            prepared.release()


def run_identity(
    prepared: PreparedGraph, params: RankParams, start: DataFrame | None = None, start_iteration: int = 0
) -> dict[str, str]:
    """What a run's steps depend on: the graph, the settings and where the run starts."""
    begin = "initial rank"
    if start is not None:
        begin = str(start.agg(F.bit_xor(F.xxhash64("node", "rank"))).first()[0])
    return prepared.identity() | {
        "damping": repr(float(params.damping)),
        "initial rank": repr(float(params.initial)),
        "tolerance": repr(float(params.tolerance)),
        "start": f"{start_iteration}, {begin}",
    }


def needed_steps(done: list[StepStats], iterations: int) -> list[StepStats]:
    """The stored steps that a run would make itself: a longer run may have left more."""
    if iterations > 0:
        return [s for s in done if s.iteration <= iterations]
    settled = next((i for i, s in enumerate(done, 1) if s.delta == 0), len(done))
    return done[:settled]


def _finish(spark, run: Run, out: str | None, k: int, mode: str) -> Ranking:
    top = top_k(run.ranks, k)
    if out is not None:
        write_ranked(run.ranks, f"{out}/results_ranked", mode=mode)
        write_lines(statistics_lines(spark, run, top), f"{out}/statistics", mode)
        run.history().coalesce(1).write.mode(mode).parquet(f"{out}/history")
    return Ranking(run, top)


def analyze_text(
    spark,
    path: str,
    out: str,
    iterations: int = 0,
    params: RankParams = RankParams(),
    strict: bool = False,
    mode: str = "errorifexists",
    snapshots: SnapshotTable | None = None,
) -> Analysis:
    """The complete run over an adjacency-text file or folder.

    ``strict=True`` fails before any work when a target has no line of its
    own or a node starts several lines; otherwise those become a dangling
    node and one merged link list.
    """
    from linkrank.sources.text import check_strict, read_adjacency, strict_violations, text_graph

    lines = read_adjacency(spark, path)
    if strict:
        check_strict(strict_violations(lines))
    return analyze(text_graph(lines), out, iterations, params, mode=mode, snapshots=snapshots)


def analyze(
    g: Graph,
    out: str | None,
    iterations: int = 0,
    params: RankParams = RankParams(),
    k: int = 10,
    mode: str = "errorifexists",
    snapshots: SnapshotTable | None = None,
) -> Analysis:
    """Profile, rank and report: the complete run, in the order it needs.

    The graph's tables are written once and shared by the profile and the
    ranking.  With ``snapshots`` every step's ranks are kept, and a run that
    was stopped continues after its last complete step and keeps the graph
    report that it finds.
    """
    spark = g.vertices.sparkSession
    resumed = snapshots is not None and bool(snapshots.completed_steps())
    reported = resumed and out is not None and path_exists(spark, f"{out}/Graph_property/_SUCCESS")
    if out is not None and mode == "errorifexists":
        parts = ["results_ranked", "statistics", "history"] + ([] if reported else ["Graph_property"])
        refuse_existing(spark, *(f"{out}/{part}" for part in parts))
    g = g.keep()
    prepared = prepare(g, params)
    try:
        if snapshots is not None:
            snapshots.claim(run_identity(prepared, params))
        summary, _ = graph_report(g, None if reported else out, "node", mode)
        ranks = ranking(g, out, iterations, params, k, mode, snapshots=snapshots, prepared=prepared)
    finally:
        prepared.release()
    return Analysis(summary, ranks, g.vertices)

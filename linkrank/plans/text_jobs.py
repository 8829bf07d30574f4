"""Jobs over the adjacency text, read from the ``adjacency_lines`` table.

``adjacency_lines(line, source_file)`` holds the raw lines of the text
folder exactly as a text read returns them (see
:func:`linkrank.sources.text.read_adjacency` for reading the folder itself).
Every job takes ``(spark, tables_dir)`` and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.graph import Graph
from linkrank.operators import profile
from linkrank.operators.rank import RankParams
from linkrank.plans import runs
from linkrank.session import lasting_path, read_table, scratch_path
from linkrank.sinks.reports import ranked_lines, write_lines
from linkrank.sinks.snapshots import SnapshotTable
from linkrank.sources.text import (
    check_strict,
    edge_list,
    parse_adjacency,
    strict_violations,
    text_graph,
    text_vertices,
)


def lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "adjacency_lines")


def load_graph(spark: SparkSession, tables_dir: str) -> Graph:
    return text_graph(lines_table(spark, tables_dir))


def text_parse_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed adjacency records ``(node, out_links, source_file)``."""
    return parse_adjacency(lines_table(spark, tables_dir).select("line", "source_file"))


def text_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge ``(src, dst)``, repeats and self-loops kept."""
    return edge_list(parse_adjacency(lines_table(spark, tables_dir).select("line")))


def text_out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(node, out_degree)`` for every node, undeclared targets at 0."""
    return profile.out_degrees(load_graph(spark, tables_dir))


def text_out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many nodes have each out-degree."""
    return profile.out_degree_histogram(load_graph(spark, tables_dir).vertices)


def text_dangling_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes without out-links, with whether they start a line of their own."""
    v = load_graph(spark, tables_dir).vertices
    return profile.dangling_nodes(v).select("node", "declared")


def text_no_inlink_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes nothing links to; their rank is the floor ``0.15/N`` after any step."""
    return profile.no_inlink_nodes(load_graph(spark, tables_dir))


def text_link_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Self-loops and repeated links per node - the links that act as weights."""
    return profile.link_anomalies(load_graph(spark, tables_dir).edges)


def text_strict_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared targets and repeated node lines, which strict runs reject."""
    return strict_violations(lines_table(spark, tables_dir).select("line"))


def text_to_edge_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the text once into an edge table and a vertex table.

    Writes ``edges`` (src, dst) and ``vertices`` (node, out_degree,
    declared, line_count) as Parquet, ids kept as strings, and returns the
    vertex table as read back.
    """
    out = scratch_path(spark, "text_tables")
    adjacency = parse_adjacency(lines_table(spark, tables_dir).select("line"))
    edge_list(adjacency).write.parquet(f"{out}/edges")
    text_vertices(adjacency).write.parquet(f"{out}/vertices")
    return spark.read.parquet(f"{out}/vertices")


def text_graph_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the graph and write the graph-property report."""
    summary, _ = runs.graph_report(load_graph(spark, tables_dir), scratch_path(spark, "text_report"))
    return summary


def text_graph_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph-property report, line by line, exactly as written."""
    _, lines = runs.graph_report(load_graph(spark, tables_dir), scratch_path(spark, "text_report"))
    return lines


def text_contributions_first_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's starting rank 1.0 split evenly over its links."""
    g = load_graph(spark, tables_dir)
    start = g.vertices.select("node", F.lit(1.0).alias("rank"))
    return profile.contributions(g, start)


def text_rank_first_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after one damped step from 1.0."""
    r = runs.ranking(load_graph(spark, tables_dir), None, iterations=1)
    return r.run.ranks


def text_rank_fixed_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after exactly 10 steps; ranking, statistics and history are written."""
    r = runs.ranking(load_graph(spark, tables_dir), scratch_path(spark, "text_fixed"), iterations=10)
    return r.run.ranks


def text_top10_fixed_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best nodes after exactly 10 steps."""
    r = runs.ranking(load_graph(spark, tables_dir), None, iterations=10)
    return r.top.select("position", "node", "rank")


def text_rank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks at convergence; ranking, statistics and history are written."""
    r = runs.ranking(load_graph(spark, tables_dir), scratch_path(spark, "text_converged"))
    return r.run.ranks


def text_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delta, rank total and seconds of every step of a converging run."""
    out = scratch_path(spark, "text_converged")
    r = runs.ranking(load_graph(spark, tables_dir), out)
    hist = r.run.history()
    return hist.select(
        "iteration", "delta", "rank_sum", "elapsed_s"
    )


def text_ranked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written ranking file of a converged run, with positions."""
    out = scratch_path(spark, "text_ranked")
    r = runs.ranking(load_graph(spark, tables_dir), None)
    lines = ranked_lines(r.run.ranks).checkpoint(eager=True)
    write_lines(lines.select(F.col("position").alias("line_no"), "line"), f"{out}/results_ranked")
    return lines


def text_analyze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile, rank to convergence and report; the top 10 with the step count."""
    a = runs.analyze(load_graph(spark, tables_dir), scratch_path(spark, "text_analyze"))
    steps = a.ranking.run.iterations
    return a.ranking.top.select(
        "position", "node", "rank", F.lit(steps).cast("int").alias("steps")
    )


def text_rank_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three steps, each stored as its own partition of a snapshot table."""
    store = SnapshotTable(spark, scratch_path(spark, "text_snapshots"))
    runs.ranking(load_graph(spark, tables_dir), None, iterations=3, snapshots=store)
    return store.table()


def text_rank_restartable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A converging run that snapshots every step and resumes from the newest one."""
    return rank_restartable(load_graph(spark, tables_dir), lasting_path(spark, "text_restartable", tables_dir))


def text_rank_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of the curated text graph; fails if a target has no line or a node has several."""
    lines = read_table(spark, tables_dir, "curated_lines").select("line")
    return rank_strict(lines, scratch_path(spark, "text_strict"))


def rank_strict(lines: DataFrame, out: str) -> DataFrame:
    """Rank the graph of adjacency ``lines`` to convergence, after the strict check passes."""
    check_strict(strict_violations(lines))
    return runs.ranking(text_graph(lines), out).run.ranks


def rank_restartable(g: Graph, folder: str, params: RankParams = RankParams()) -> DataFrame:
    """Rank ``g`` to convergence, keeping snapshots in ``folder``.

    Starting again with the same folder continues from the newest complete
    snapshot, giving the same rows, step count and deltas as a run that was
    never stopped.
    """
    store = SnapshotTable(g.vertices.sparkSession, f"{folder}/snapshots")
    r = runs.ranking(g, f"{folder}/report", params=params, snapshots=store, mode="overwrite")
    return r.run.ranks

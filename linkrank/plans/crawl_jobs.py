"""Jobs over the crawl tables ``link_edges`` and ``web_nodes``.

The crawl graph (see :mod:`linkrank.sources.crawl`) has 64-bit page ids;
results name the id column ``node_id``.  Every job takes
``(spark, tables_dir)`` and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.graph import Graph
from linkrank.operators import profile
from linkrank.operators.rank import RankParams, prepare
from linkrank.plans import runs
from linkrank.session import lasting_path, read_table, scratch_path
from linkrank.sinks.reports import statistics_lines
from linkrank.sinks.snapshots import SnapshotTable
from linkrank.sources import checkpoints as ck
from linkrank.sources import crawl
from linkrank.sources.text import check_strict


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "link_edges"), read_table(spark, tables_dir, "web_nodes")


def load_graph(spark: SparkSession, tables_dir: str) -> Graph:
    return crawl.crawl_graph(*_tables(spark, tables_dir))


def _as_ids(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("node", "node_id")


def edge_link_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean edge list: one row per distinct link with a resolved target."""
    links, _ = _tables(spark, tables_dir)
    return crawl.clean_links(links)


def edge_graph_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts; unresolved rows go to a quarantine table, clean links to an edge table."""
    links, pages = _tables(spark, tables_dir)
    out = scratch_path(spark, "crawl_validation")
    crawl.unresolved_links(links).write.parquet(f"{out}/quarantine")
    crawl.clean_links(links).write.parquet(f"{out}/edges")
    return crawl.validation_counts(links, pages)


def edge_out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertex table ``(node_id, out_degree, declared)``, written as Parquet."""
    links, pages = _tables(spark, tables_dir)
    out = scratch_path(spark, "crawl_vertices")
    crawl.crawl_vertices(links, pages).write.parquet(out)
    return spark.read.parquet(out)


def edge_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming links per node, 0 when none; exposes the hub pages."""
    return _as_ids(profile.in_degrees(load_graph(spark, tables_dir).keep()))


def edge_out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many nodes have each out-degree."""
    return profile.out_degree_histogram(load_graph(spark, tables_dir).vertices)


def edge_undeclared_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets never fetched, with how often and from how many pages they are linked."""
    links, pages = _tables(spark, tables_dir)
    return crawl.undeclared_targets(links, pages)


def edge_export_adjacency_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph as adjacency text lines, written as a text folder."""
    links, pages = _tables(spark, tables_dir)
    lines = crawl.adjacency_text(links, pages).checkpoint(eager=True)
    lines.select("line").write.text(scratch_path(spark, "crawl_adjacency"))
    return lines


def edge_graph_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the crawl graph and write the graph-property report."""
    summary, _ = runs.graph_report(load_graph(spark, tables_dir), scratch_path(spark, "crawl_report"))
    return summary


def edge_graph_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl graph's property report, line by line, exactly as written."""
    _, lines = runs.graph_report(load_graph(spark, tables_dir), scratch_path(spark, "crawl_report"))
    return lines


def edge_rank_first_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after one damped step from 1.0."""
    return _as_ids(runs.ranking(load_graph(spark, tables_dir), None, iterations=1).run.ranks)


def edge_rank_fixed_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after exactly 10 steps; ranking and statistics are written."""
    r = runs.ranking(load_graph(spark, tables_dir), scratch_path(spark, "crawl_fixed"), iterations=10)
    return _as_ids(r.run.ranks)


def edge_top10_fixed_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best pages after exactly 10 steps."""
    r = runs.ranking(load_graph(spark, tables_dir), None, iterations=10)
    return _as_ids(r.top).select("position", "node_id", "rank")


def edge_rank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks at convergence; ranking and statistics are written."""
    r = runs.ranking(load_graph(spark, tables_dir), scratch_path(spark, "crawl_converged"))
    return _as_ids(r.run.ranks)


def edge_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delta, rank total and seconds of every step of a converging run."""
    r = runs.ranking(load_graph(spark, tables_dir), scratch_path(spark, "crawl_converged"))
    return r.run.history()


def edge_run_statistics_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics report of a converging run, line by line."""
    r = runs.ranking(load_graph(spark, tables_dir), scratch_path(spark, "crawl_converged"))
    return statistics_lines(spark, r.run, r.top)


def edge_analyze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile, rank to convergence and report; the top 10 pages with urls."""
    _, pages = _tables(spark, tables_dir)
    a = runs.analyze(load_graph(spark, tables_dir), scratch_path(spark, "crawl_analyze"))
    top = _as_ids(a.ranking.top)
    return with_urls(top, pages).select(
        "position",
        "node_id",
        "url",
        "rank",
        F.lit(a.ranking.run.iterations).cast("int").alias("steps"),
    )


def edge_analyze_restartable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A complete run that can be stopped and resumed; the top 10 with their ranks after every step."""
    g = load_graph(spark, tables_dir)
    return analyze_restartable(g, lasting_path(spark, "crawl_restartable", tables_dir))


def analyze_restartable(g: Graph, folder: str, params: RankParams = RankParams()) -> DataFrame:
    """Profile, rank and report ``g``, keeping every step's ranks in ``folder``.

    Starting again with the same folder continues after the last complete step.
    Returns ``(position, node_id, iteration, rank)`` of the ten best nodes.
    """
    steps = SnapshotTable(g.vertices.sparkSession, f"{folder}/snapshots")
    a = runs.analyze(g, f"{folder}/report", params=params, mode="overwrite", snapshots=steps)
    best = F.broadcast(a.ranking.top.select("position", "node"))
    ranks = steps.table(last=a.ranking.run.iterations)
    return _as_ids(ranks.join(best, "node")).select("position", "node_id", "iteration", "rank")


def edge_analyze_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside links to or from unknown pages, then make a complete strict run over the rest."""
    links, pages = _tables(spark, tables_dir)
    out = scratch_path(spark, "crawl_strict")
    checked = crawl.links_between_pages(links, pages).checkpoint(eager=True)
    checked.where("not known").drop("known").write.parquet(f"{out}/quarantine")
    return analyze_strict(
        checked.where("known").drop("known"), _as_ids(crawl.page_ids(pages)), f"{out}/report"
    )


def analyze_strict(links: DataFrame, pages: DataFrame, out: str) -> DataFrame:
    """Profile, rank and report a crawl without defects: ``(node_id, out_degree, rank)``.

    Fails before any other work if a link has an end that is no page, or a page has several rows.
    """
    check_strict(crawl.strict_violations(links, pages))
    a = runs.analyze(crawl.crawl_graph(links, pages), out)
    return _as_ids(a.vertices.join(a.ranking.run.ranks, "node"))


def with_urls(top: DataFrame, pages: DataFrame) -> DataFrame:
    """Attach each page's url to a short (top-k) list of node ids.

    The top-k list is bounded by ``k``, so it is the side that is
    broadcast; the page table is scanned once and never shuffled.
    """
    urls = (
        pages.where(F.col("url").isNotNull())
        .join(F.broadcast(top.select("node_id")), "node_id", "left_semi")
        .groupBy("node_id")
        .agg(F.min("url").alias("url"))
    )
    return top.join(urls, "node_id", "left")


def edge_rank_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converged ranks summed per host, to see which sites hold the rank."""
    _, pages = _tables(spark, tables_dir)
    r = runs.ranking(load_graph(spark, tables_dir), scratch_path(spark, "crawl_converged"))
    return rank_by_host(_as_ids(r.run.ranks), pages)


def rank_by_host(ranks: DataFrame, pages: DataFrame) -> DataFrame:
    """Sum ``ranks(node_id, rank)`` per host of the page table.

    Returns ``(host, pages, rank_total, max_rank)``, largest total first.
    Repeated page rows are collapsed to one host per page before the join,
    so every node counts once; nodes with no host (targets never fetched,
    pages without a url) fall under a null host, so the totals add up to
    the whole graph's rank.  The join is on a unique key and the grouping
    pre-aggregates in each task, so a host holding a large share of the
    pages becomes one partial row per task before its shuffle.
    """
    hosts = (
        pages.where(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(F.min("host").alias("host"))
    )
    return (
        ranks.join(hosts, "node_id", "left")
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.sum("rank").alias("rank_total"),
            F.max("rank").alias("max_rank"),
        )
        .orderBy(F.col("rank_total").desc(), F.col("host").asc_nulls_last())
    )


def edge_rank_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three steps, each appended as its own partition of a checkpoint table."""
    store = SnapshotTable(spark, scratch_path(spark, "crawl_snapshots"))
    runs.ranking(load_graph(spark, tables_dir), None, iterations=3, snapshots=store)
    return _as_ids(store.table())


def _checkpoint_inputs(spark: SparkSession, tables_dir: str):
    g = load_graph(spark, tables_dir).keep()
    node_ids = g.vertices.select(F.col("node").alias("node_id"))
    return g, node_ids, g.vertices.count(), read_table(spark, tables_dir, "rank_checkpoints")


def checkpoint_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which checkpoint iterations of a stopped run are complete."""
    _, node_ids, n, cks = _checkpoint_inputs(spark, tables_dir)
    return ck.checkpoint_status(cks, node_ids, n)


def checkpoint_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best nodes of the latest complete checkpoint, without rerunning."""
    from linkrank.operators.order import top_k

    _, node_ids, n, cks = _checkpoint_inputs(spark, tables_dir)
    c = ck.latest_complete_iteration(ck.checkpoint_status(cks, node_ids, n))
    ranks = (
        ck.distinct_checkpoints(cks)
        .where(F.col("iteration") == c)
        .join(node_ids, "node_id", "left_semi")
        .select("node_id", "rank")
    )
    return top_k(ranks, 10, node="node_id").select(
        "position", "node_id", "rank", F.lit(c).cast("int").alias("iteration")
    )


def checkpoint_rank_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's absolute rank change between checkpoint iterations 2 and 3."""
    from linkrank.operators.rank import rank_diff

    cks = ck.distinct_checkpoints(read_table(spark, tables_dir, "rank_checkpoints"))
    before = cks.where(F.col("iteration") == 2).select("node_id", "rank")
    after = cks.where(F.col("iteration") == 3).select("node_id", "rank")
    return rank_diff(before, after, key="node_id")


def checkpoint_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The convergence count between consecutive checkpoint iterations."""
    return ck.consecutive_deltas(read_table(spark, tables_dir, "rank_checkpoints"))


def edge_rank_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continue a stopped run from its latest complete checkpoint to convergence."""
    g, node_ids, n, cks = _checkpoint_inputs(spark, tables_dir)
    return resume_from_checkpoints(g, node_ids, n, cks, scratch_path(spark, "crawl_resume"))


def resume_from_checkpoints(
    g: Graph,
    node_ids: DataFrame,
    num_nodes: int,
    checkpoints: DataFrame,
    out: str,
    params: RankParams = RankParams(),
) -> DataFrame:
    """Continue from the largest complete checkpoint iteration (1.0 when none).

    Every new step is appended to a checkpoint table under ``out`` before
    the next one starts; the ranking and statistics are written at the end.
    Returns ``(node_id, rank, iteration)`` with the final step number.
    """
    spark = g.vertices.sparkSession
    c = ck.latest_complete_iteration(ck.checkpoint_status(checkpoints, node_ids, num_nodes))
    start = None
    if c > 0:
        start = (
            ck.distinct_checkpoints(checkpoints)
            .where(F.col("iteration") == c)
            .join(node_ids, "node_id", "left_semi")
            .select(F.col("node_id").alias("node"), "rank")
        )
    prepared = prepare(g, params)
    try:
        store = SnapshotTable(spark, f"{out}/checkpoints")
        r = runs.ranking(
            g,
            f"{out}/report",
            params=params,
            start=start,
            start_iteration=c,
            prepared=prepared,
            snapshots=store,
        )
    finally:
        prepared.release()
    return _as_ids(r.run.ranks).select(
        "node_id", "rank", F.lit(r.run.iterations).cast("int").alias("iteration")
    )

"""Written reports read back in order; snapshot restarts give the same run."""

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from linkrank.operators.rank import RankParams, StepStats
from linkrank.plans import runs
from linkrank.plans.crawl_jobs import analyze_restartable, resume_from_checkpoints
from linkrank.plans.text_jobs import rank_restartable
from linkrank.sinks.snapshots import SnapshotMismatch, SnapshotTable
from linkrank.sources.text import text_graph
from tests.support import graph_of

FIVE = "a b c / b c / c a d / d / e"


def read_in_file_order(spark, path):
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    lines = []
    for f in files:
        lines += [r.value for r in spark.read.text(os.path.join(path, f)).collect()]
    return lines


def test_analyze_writes_three_reports(spark, scratch):
    out = os.path.join(scratch, "run")
    a = runs.analyze(graph_of(spark, FIVE), out)
    report = read_in_file_order(spark, f"{out}/Graph_property")
    assert report[:10] == [
        "Graph Property Summary:\t",
        "",
        "number of nodes = 5",
        "number of edges (directional) = 5",
        "node [d] has min out-degree = 0",
        "node [a] has max out-degree = 2",
        "average of out-degree = 1.000000",
        "",
        "Following are details of each node's out-degrees:",
        "",
    ]
    assert report[10:] == [f"node [{n}] has out-degree = {d}" for n, d in
                           [("a", 2), ("b", 1), ("c", 2), ("d", 0), ("e", 0)]]
    ranked = read_in_file_order(spark, f"{out}/results_ranked")
    assert [line.split("\t")[0] for line in ranked] == ["c", "a", "d", "b", "e"]
    ranks = {r.node: r.rank for r in a.ranking.run.ranks.collect()}
    for line in ranked:
        node, text = line.split("\t")
        assert float(text) == ranks[node]
    stats = read_in_file_order(spark, f"{out}/statistics")
    assert stats[0] == "number of iterations = 16"
    assert stats[1].startswith("execution time for first 10 runs = ")
    assert stats[2].startswith("total execution time = ")
    assert stats[3:5] == ["", "Highest ranks, best first:"]
    assert [s.split("\t")[0] for s in stats[5:]] == ["c", "a", "d", "b", "e"]
    with pytest.raises(AnalysisException):
        runs.graph_report(graph_of(spark, FIVE), out)
    runs.graph_report(graph_of(spark, FIVE), out, mode="overwrite")


def test_small_ranks_use_exponent_text(spark, scratch):
    lines = runs.ranking(graph_of(spark, " / ".join(f"n{i}" for i in range(300))), None, iterations=1)
    from linkrank.sinks.reports import ranked_lines

    row = ranked_lines(lines.run.ranks).first()
    assert row.line.endswith("E-4") and float(row.line.split("\t")[1]) == row.rank


def test_restart_after_any_step_gives_same_run(spark, scratch):
    g = graph_of(spark, FIVE)
    full = runs.ranking(g, None).run
    want = {r.node: r.rank for r in full.ranks.collect()}
    folder = os.path.join(scratch, "restart")
    store = SnapshotTable(spark, f"{folder}/snapshots")
    runs.ranking(g, None, iterations=3, snapshots=store)  # the run stops after step 3
    # an interrupted write of step 4 leaves rows but no history entry
    spark.createDataFrame([("a", 9.9)], "node string, rank double").write.parquet(
        f"{folder}/snapshots/ranks/iteration=4"
    )
    got = rank_restartable(g, folder)
    assert {r.node: r.rank for r in got.collect()} == pytest.approx(want, rel=1e-12)
    steps = SnapshotTable(spark, f"{folder}/snapshots").completed_steps()
    assert [s.delta for s in steps] == [s.delta for s in full.steps]
    assert len(steps) == full.iterations
    # starting again after convergence changes nothing
    again = rank_restartable(g, folder)
    assert {r.node: r.rank for r in again.collect()} == pytest.approx(want, rel=1e-12)


def test_steps_of_another_graph_or_setting_are_refused(spark, scratch):
    store = SnapshotTable(spark, f"{scratch}/steps")
    runs.analyze(graph_of(spark, FIVE), f"{scratch}/first", snapshots=store)
    with pytest.raises(SnapshotMismatch, match="edges"):
        runs.analyze(graph_of(spark, FIVE + " / e a"), f"{scratch}/second", snapshots=store)
    assert not os.path.exists(f"{scratch}/second")
    with pytest.raises(SnapshotMismatch, match="damping"):
        runs.ranking(graph_of(spark, FIVE), None, params=RankParams(damping=0.5), snapshots=store)
    start = spark.createDataFrame([(n, 0.5) for n in "abcde"], "node string, rank double")
    with pytest.raises(SnapshotMismatch, match="start"):
        runs.ranking(graph_of(spark, FIVE), None, snapshots=store, start=start)
    # the same links in another order are the same graph
    same = runs.ranking(graph_of(spark, "e / d / c d a / b c / a c b"), None, snapshots=store)
    assert same.run.iterations == 16


def test_steps_without_a_known_graph_are_refused(spark, scratch):
    store = SnapshotTable(spark, scratch)
    store.write(1, spark.createDataFrame([("a", 1.0)], "node string, rank double"), StepStats(1, 0, 1.0, 0.1))
    with pytest.raises(SnapshotMismatch):
        runs.ranking(graph_of(spark, FIVE), None, snapshots=store)


def test_converging_run_ignores_steps_beyond_its_end(spark, scratch):
    g = graph_of(spark, FIVE)
    full = runs.ranking(g, None).run
    store = SnapshotTable(spark, f"{scratch}/snapshots")
    runs.ranking(g, None, iterations=full.iterations + 4, snapshots=store)
    again = runs.ranking(g, None, snapshots=store).run
    assert again.iterations == full.iterations
    want = {r.node: r.rank for r in full.ranks.collect()}
    assert {r.node: r.rank for r in again.ranks.collect()} == pytest.approx(want, rel=1e-12)
    shown = analyze_restartable(g, scratch)
    assert shown.selectExpr("max(iteration)").first()[0] == full.iterations


def test_complete_run_reads_its_input_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = spark.createDataFrame([(line,) for line in FIVE.split(" / ")], "line string")
    runs.analyze(text_graph(lines.mapInArrow(counted, "line string")), scratch + "/out")
    assert read.value == 5


def test_resume_from_complete_checkpoint(spark, scratch):
    g = graph_of(spark, "1 2 3 / 2 3 / 3 1 4 / 4 / 5 5 1")
    g = type(g)(g.vertices.withColumn("node", F.col("node").cast("long")),
                g.edges.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst")))
    full = runs.ranking(g, None).run
    store = SnapshotTable(spark, os.path.join(scratch, "ck"))
    runs.ranking(g, None, iterations=3, snapshots=store)
    table = store.table().select("iteration", F.col("node").alias("node_id"), "rank")
    # step 3 is cut short and step 2 written twice: the resume starts from step 2
    ck = (
        table.where("iteration < 3")
        .unionByName(table.where("iteration = 2"))
        .unionByName(table.where("iteration = 3").limit(2))
        .unionByName(spark.createDataFrame([(2, 999, 1.0)], "iteration int, node_id bigint, rank double"))
    )
    node_ids = g.vertices.select(F.col("node").alias("node_id"))
    got = resume_from_checkpoints(g, node_ids, 5, ck, os.path.join(scratch, "resume"))
    rows = got.collect()
    assert {r.iteration for r in rows} == {full.iterations}
    want = {r.node: r.rank for r in full.ranks.collect()}
    assert {r.node_id: r.rank for r in rows} == pytest.approx(want, rel=1e-12)


def test_checkpoint_resume_without_complete_iteration_starts_at_one(spark, scratch):
    g = graph_of(spark, "1 2 / 2 1")
    g = type(g)(g.vertices.withColumn("node", F.col("node").cast("long")),
                g.edges.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst")))
    full = runs.ranking(g, None, params=RankParams()).run
    ck = spark.createDataFrame([(1, 1, 0.5)], "iteration int, node_id bigint, rank double")
    node_ids = g.vertices.select(F.col("node").alias("node_id"))
    rows = resume_from_checkpoints(g, node_ids, 2, ck, os.path.join(scratch, "r")).collect()
    assert {r.iteration for r in rows} == {full.iterations}


def test_text_folder_round_trip_and_strict(spark, scratch):
    from linkrank.plans.runs import analyze_text
    from linkrank.sources.text import StrictModeError

    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    long_id = "123456789012345678901234567890123456789"
    # made-up adjacency files: tabs, CRLF, padding, a 39-digit id, a blank line
    with open(os.path.join(folder, "a.txt"), "w", newline="") as f:
        f.write("\n a\tb c\r\nb c\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write(f"c a d\nd\ne {long_id}\n{long_id}\n")
    a = analyze_text(spark, folder, os.path.join(scratch, "out"))
    s = a.summary.first()
    assert (s.num_nodes, s.num_edges) == (6, 6)
    assert long_id in {r.node for r in a.ranking.run.ranks.collect()}
    with open(os.path.join(folder, "c.txt"), "w") as f:
        f.write("e f\n")
    with pytest.raises(StrictModeError):
        analyze_text(spark, folder, os.path.join(scratch, "out2"), strict=True)


def test_crawl_export_parses_back_to_the_same_graph(spark, data_dir, scratch):
    from linkrank.plans import crawl_jobs as cj
    from linkrank.sources.text import text_graph

    folder = os.path.join(data_dir, "odd")
    lines = cj.edge_export_adjacency_text(spark, folder).select("line")
    back = text_graph(lines)
    g = cj.load_graph(spark, folder)
    want = {(str(r.node), r.out_degree) for r in g.vertices.collect()}
    assert {(r.node, r.out_degree) for r in back.vertices.collect()} == want
    assert sorted((r.src, r.dst) for r in back.edges.collect()) == sorted(
        (str(r.src), str(r.dst)) for r in g.edges.collect()
    )


def test_written_ranking_is_globally_ordered(spark, scratch):
    from linkrank.sinks.reports import write_ranked

    ranks = spark.range(5000).select(
        F.format_string("v%d", (F.col("id") * 7919) % 5000).alias("node"),
        (F.floor(F.rand(3) * 50) / 7.0).alias("rank"),
    ).repartition(7)
    path = os.path.join(scratch, "ranked")
    write_ranked(ranks, path)
    lines = read_in_file_order(spark, path)
    pairs = [(line.split("\t")[0], float(line.split("\t")[1])) for line in lines]
    assert len(pairs) == 5000
    assert pairs == sorted(pairs, key=lambda p: (-float(f"{p[1]:.9e}"), p[0]))

"""Crawl graphs with unresolved links, resumed runs and checkpoint deltas, on small tables."""

import pytest

from linkrank import cli
from linkrank.plans import runs
from linkrank.sinks.snapshots import SnapshotTable
from linkrank.sources.crawl import adjacency_text, crawl_graph, crawl_vertices
from linkrank.sources.text import StrictModeError

LINKS = "src_id long, dst_id long, seen_at timestamp, link_pos int"
PAGES = "node_id long, url string, host string, first_seen timestamp"


@pytest.fixture(scope="module")
def crawl(spark):
    links = spark.createDataFrame([(1, 2, None, 0), (7, None, None, 0), (1, 2, None, 0)], LINKS)
    return links, spark.createDataFrame([(1, None, None, None)], PAGES)


def test_page_with_only_unresolved_links_is_a_node(crawl):
    assert {tuple(r) for r in crawl_graph(*crawl).vertices.collect()} == {(1, 1), (2, 0), (7, 0)}
    assert {tuple(r) for r in crawl_vertices(*crawl).collect()} == {(1, 1, True), (2, 0, False), (7, 0, False)}
    assert {tuple(r) for r in adjacency_text(*crawl).collect()} == {(1, "1 2"), (2, "2"), (7, "7")}


def test_ranks_count_every_page(crawl):
    ranks = {r.node: r.rank for r in runs.ranking(crawl_graph(*crawl), None, iterations=1).run.ranks.collect()}
    assert ranks == pytest.approx({1: 0.05, 2: 0.9, 7: 0.05})


def test_run_stopped_twice_keeps_steps_and_times(spark, crawl, scratch):
    g = crawl_graph(*crawl)
    begin = runs.ranking(g, None, iterations=2).run.ranks
    whole = runs.ranking(g, None, iterations=6).run
    for stop in (4, 6):
        store = SnapshotTable(spark, f"{scratch}/steps")
        run = runs.ranking(g, None, iterations=stop, snapshots=store, start=begin, start_iteration=2).run
    assert [s.iteration for s in run.steps] == [3, 4, 5, 6]
    assert all(s.elapsed_s > 0 for s in run.steps)
    assert [s.delta for s in run.steps] == [s.delta for s in whole.steps[2:]]
    assert dict(run.ranks.collect()) == pytest.approx(dict(whole.ranks.collect()))


def test_existing_output_is_refused_before_ranking(crawl, scratch, monkeypatch):
    g = crawl_graph(*crawl)
    runs.analyze(g, f"{scratch}/out", iterations=1)
    monkeypatch.setattr(runs, "iterate", lambda *a, **b: pytest.fail("ranked before the check"))
    with pytest.raises(FileExistsError):
        runs.analyze(g, f"{scratch}/out", iterations=1)


def test_command_line_resumes_and_checks_strictly(spark, crawl, scratch, capsys):
    for table, name in zip(crawl, ("link_edges", "web_nodes")):
        table.write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(StrictModeError):
        cli.main(["crawl", scratch, f"{scratch}/strict", "--strict"])
    SnapshotTable(spark, f"{scratch}/steps")
    runs.ranking(crawl_graph(*crawl), None, iterations=2, snapshots=SnapshotTable(spark, f"{scratch}/steps"))
    cli.main(["crawl", scratch, f"{scratch}/out", "--iterations", "3", "--snapshots", f"{scratch}/steps"])
    assert "steps: 3" in capsys.readouterr().out
    assert len(SnapshotTable(spark, f"{scratch}/steps").completed_steps()) == 3

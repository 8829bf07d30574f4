"""Site ranks, movers, top sources, accuracy and strict runs against a plain-Python loop."""

from datetime import datetime, timezone

import pytest

from linkrank.plans import crawl_jobs, text_jobs
from linkrank.sinks.snapshots import SnapshotTable
from linkrank.plans import runs
from linkrank.sources.crawl import crawl_graph, links_between_pages
from linkrank.sources.text import StrictModeError
from tests.test_rank_properties import brute_force

LINKS = "src_id long, dst_id long, seen_at timestamp, link_pos int"
PAGES = "node_id long, url string, host string, first_seen timestamp"
EARLY, LATE = (datetime(2026, 3, day, tzinfo=timezone.utc) for day in (2, 20))

#: 5 is linked but unknown, 7 has only an unresolved link, and the first link came twice.
LINK_ROWS = [
    (1, 2, EARLY, 0), (1, 2, EARLY, 0), (1, 2, EARLY, 1), (1, 3, EARLY, 2), (2, 3, EARLY, 0), (3, 1, EARLY, 0),
    (3, 3, LATE, 1), (4, 3, LATE, 0), (4, 5, None, 1), (7, None, EARLY, 0), (8, 3, LATE, 0),
]
PAGE_ROWS = [
    (1, None, "a", EARLY), (1, None, "a", EARLY), (2, None, "a", EARLY), (3, None, "b", None),
    (4, None, "c", LATE), (6, None, None, EARLY), (9, None, "d", LATE),
]


@pytest.fixture(scope="module")
def crawl(spark):
    return spark.createDataFrame(LINK_ROWS, LINKS), spark.createDataFrame(PAGE_ROWS, PAGES)


def parts(links=LINK_ROWS, pages=PAGE_ROWS):
    edges = [(s, d) for s, d, *_ in {(s, d, p) for s, d, _, p in links} if d]
    return {r[0] for r in pages} | {r[0] for r in links} | {d for _, d in edges}, edges


def test_strict_crawl_run(spark, crawl, scratch):
    with pytest.raises(StrictModeError):
        crawl_jobs.analyze_strict(*crawl, f"{scratch}/raw")
    for table, name in zip(crawl, ("link_edges", "web_nodes")):
        table.write.parquet(f"{scratch}/{name}.parquet")
    aside = links_between_pages(*crawl).where("not known").select("src_id", "link_pos").collect()
    assert sorted(tuple(r) for r in aside) == [(4, 1), (7, 0), (8, 0)]
    pages = {r[0] for r in PAGE_ROWS}
    edges = [(s, d) for s, d in parts()[1] if s in pages and d in pages]
    ranks, _ = brute_force(pages, edges)
    got = {r.node_id: r for r in crawl_jobs.edge_analyze_strict(spark, scratch).collect()}
    assert {n: r["rank"] for n, r in got.items()} == pytest.approx(ranks)
    assert {n: r.out_degree for n, r in got.items()} == {n: sum(s == n for s, _ in edges) for n in pages}


def test_link_from_an_unknown_page_fails_strictly(spark, scratch):
    links = spark.createDataFrame([(2, 1, None, 0)], LINKS)
    with pytest.raises(StrictModeError):
        crawl_jobs.analyze_strict(links, spark.createDataFrame([(1, None, None, None)], PAGES), scratch)


def test_restartable_run_shows_every_step(spark, crawl, scratch):
    g = crawl_graph(*crawl)
    runs.ranking(g, None, iterations=3, snapshots=SnapshotTable(spark, f"{scratch}/snapshots"))
    rows = crawl_jobs.analyze_restartable(g, scratch).collect()
    nodes, edges = parts()
    _, history = brute_force(nodes, edges)
    assert len(rows) == len(history) * len(nodes)
    for k in (2, len(history)):
        ranks, _ = brute_force(nodes, edges, iterations=k)
        assert {r.node_id: r["rank"] for r in rows if r.iteration == k} == pytest.approx(ranks)


def test_strict_text_run(spark, scratch):
    lines = lambda *rows: spark.createDataFrame([(r,) for r in rows], "line string")
    for bad in (lines("a b"), lines("a", "a")):
        with pytest.raises(StrictModeError):
            text_jobs.rank_strict(bad, f"{scratch}/bad")
    ranks, _ = brute_force(["a", "b"], [("a", "b"), ("a", "a")])
    assert dict(text_jobs.rank_strict(lines("a b\ta ", " ", "b\r"), f"{scratch}/good").collect()) == pytest.approx(ranks)

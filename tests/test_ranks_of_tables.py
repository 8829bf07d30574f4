"""Ranking jobs over whole tables against a plain-Python loop."""

import os

import pytest

from linkrank.plans import crawl_jobs as cj
from linkrank.plans import text_jobs as tj
from tests.support import duck_rows, tables_graph
from tests.test_rank_properties import brute_force


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def best(ranks, k=10):
    order = sorted(ranks, key=lambda v: (-float(f"{ranks[v]:.9e}"), v))[:k]
    return [(i, v, pytest.approx(ranks[v], rel=1e-9)) for i, v in enumerate(order, 1)]


@pytest.mark.parametrize("kind,jobs", [("text", tj), ("crawl", cj)])
def test_fixed_and_converged_ranks(spark, folder, kind, jobs):
    name = "edge" if kind == "crawl" else "text"
    job = lambda what: getattr(jobs, f"{name}_{what}")(spark, folder)
    nodes, edges = tables_graph(folder, kind)
    ten, _ = brute_force(nodes, edges, iterations=10)
    assert dict(tuple(r) for r in job("rank_fixed_10").collect()) == pytest.approx(ten, rel=1e-9)
    assert [tuple(r) for r in job("top10_fixed_10").orderBy("position").collect()] == best(ten)

    end, deltas = brute_force(nodes, edges)
    assert dict(tuple(r) for r in job("rank_converged").collect()) == pytest.approx(end, rel=1e-9)
    history = job("rank_history").collect()
    assert [(r.iteration, r.delta) for r in history] == list(enumerate(deltas, 1))
    assert history[-1].rank_sum == pytest.approx(sum(end.values()))
    top = job("analyze").orderBy("position").collect()
    assert [(r[0], r[1], r["rank"]) for r in top] == best(end)
    assert {r.steps for r in top} == {len(deltas)}


def test_resume_from_a_stopped_run(spark, folder):
    nodes, edges = tables_graph(folder, "crawl")
    rows = duck_rows("SELECT DISTINCT iteration, node_id, rank FROM rank_checkpoints", folder)
    stored = {}
    for k, node, rank in zip(rows.iteration, rows.node_id, rows["rank"]):
        if int(node) in nodes:
            stored.setdefault(int(k), {})[int(node)] = rank
    last = max(k for k, ranks in stored.items() if len(ranks) == len(nodes))
    want, deltas = brute_force(nodes, edges, start=stored[last])
    got = cj.edge_rank_resume(spark, folder).collect()
    assert {r.node_id: r["rank"] for r in got} == pytest.approx(want, rel=1e-9)
    assert {r.iteration for r in got} == {last + len(deltas)}


def test_rank_by_host(spark, folder):
    """Repeated page rows, null hosts and unfetched targets: every node counts once."""
    ranks, _ = brute_force(*tables_graph(folder, "crawl"))
    hosts = duck_rows("SELECT node_id, min(host) AS host FROM web_nodes WHERE host IS NOT NULL GROUP BY 1", folder)
    host_of = {int(n): h for n, h in zip(hosts.node_id, hosts.host)}
    want = {}
    for node, rank in ranks.items():
        want.setdefault(host_of.get(node), []).append(rank)
    got = {r.host: (r.pages, r.rank_total, r.max_rank) for r in cj.edge_rank_by_host(spark, folder).collect()}
    assert got == {h: (len(r), pytest.approx(sum(r)), pytest.approx(max(r))) for h, r in want.items()}

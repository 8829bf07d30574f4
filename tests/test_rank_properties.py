"""Ranks against a brute-force Python loop, invariants, and plan shape."""

import math
import random

import pytest
from pyspark.sql import functions as F

from linkrank.graph import Graph
from linkrank.operators import rank
from linkrank.operators.order import top_k
from linkrank.operators.rank import RankParams, prepare, static_plans, step, initial_state
from linkrank.plans import runs


def brute_force(nodes, edges, iterations=0, d=0.85, tol=1e-3, limit=200, start=None):
    """Plain-Python version of the propagation rule, one node at a time."""
    n = len(nodes)
    out = {v: 0 for v in nodes}
    for s, _ in edges:
        out[s] += 1
    r = start or {v: 1.0 for v in nodes}
    history = []
    k = 0
    while True:
        k += 1
        inflow = {v: 0.0 for v in nodes}
        for s, t in edges:
            inflow[t] += r[s] / out[s]
        new = {v: 0.15 / n + d * inflow[v] for v in nodes}
        delta = sum(math.floor(abs(new[v] - r[v]) / tol) for v in nodes)
        history.append(delta)
        r = new
        if iterations > 0 and k == iterations:
            break
        if iterations <= 0 and delta == 0:
            break
        assert k < limit
    return r, history


def random_graph(seed, n_nodes=40, n_edges=90):
    rng = random.Random(seed)
    nodes = [f"n{i:02d}" for i in range(n_nodes)]
    hub = nodes[0]
    edges = []
    for _ in range(n_edges):
        s = rng.choice(nodes[: n_nodes // 2])
        t = hub if rng.random() < 0.3 else rng.choice(nodes)
        edges.append((s, t))
    edges += [(nodes[1], nodes[1]), (nodes[2], nodes[3]), (nodes[2], nodes[3])]
    edges += [(hub, t) for t in nodes[5:25]]
    return nodes, edges


def spark_graph(spark, nodes, edges):
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in nodes], "node string")
    return Graph.from_edges(e, v)


@pytest.mark.parametrize("seed,hub_rows", [(1, 500_000), (2, 0)])
@pytest.mark.parametrize("iterations", [0, 7])
def test_matches_brute_force(spark, seed, hub_rows, iterations):
    # chunk_size=4 splits every busy source into blocks; hub_rows=0 takes the
    # shuffle-join path for the block numbers instead of the broadcast
    nodes, edges = random_graph(seed)
    want, hist = brute_force(nodes, edges, iterations)
    r = runs.ranking(spark_graph(spark, nodes, edges), None, iterations=iterations,
                     params=RankParams(chunk_size=4, hub_broadcast_rows=hub_rows))
    got = {row.node: row.rank for row in r.run.ranks.collect()}
    assert got == pytest.approx(want, rel=1e-12, abs=1e-15)
    assert [s.delta for s in r.run.steps] == hist
    assert r.run.steps[-1].rank_sum == pytest.approx(sum(want.values()), rel=1e-12)


def test_invariants(spark):
    nodes, edges = random_graph(3)
    g = spark_graph(spark, nodes, edges)
    run = runs.ranking(g, None, iterations=4).run
    r = {row.node: row.rank for row in run.ranks.collect()}
    n = len(nodes)
    assert set(r) == set(nodes)
    assert min(r.values()) >= 0.15 / n - 1e-15
    # total after a step = (1-d) + d * (previous total over nodes with links)
    prev, _ = brute_force(nodes, edges, 3)
    senders = {s for s, _ in edges}
    expect = 0.15 + 0.85 * sum(v for k, v in prev.items() if k in senders)
    assert sum(r.values()) == pytest.approx(expect, rel=1e-12)


def test_renaming_and_layout_do_not_change_ranks(spark):
    nodes, edges = random_graph(4)
    base = runs.ranking(spark_graph(spark, nodes, edges), None, iterations=5).run
    want = {row.node: row.rank for row in base.ranks.collect()}
    rename = {v: f"x{v[::-1]}" for v in nodes}
    shuffled = edges[::-1]
    g2 = spark_graph(spark, [rename[v] for v in nodes], [(rename[s], rename[t]) for s, t in shuffled])
    g2 = Graph(g2.vertices.repartition(3), g2.edges.repartition(5))
    other = runs.ranking(g2, None, iterations=5, params=RankParams(chunk_size=2)).run
    got = {row.node: row.rank for row in other.ranks.collect()}
    assert {v: got[rename[v]] for v in nodes} == pytest.approx(want, rel=1e-12)


def test_step_plan_is_flat_and_python_free(spark):
    nodes, edges = random_graph(5)
    g = spark_graph(spark, nodes, edges)
    p = prepare(g)
    try:
        with static_plans(spark):
            state = initial_state(p, RankParams())
            plans = []
            for _ in range(3):
                nxt = step(state, p, RankParams())
                plans.append(nxt._jdf.queryExecution().executedPlan().toString())
                state = nxt.checkpoint()
        assert all("Python" not in pl for pl in plans)
        assert len(plans[2]) < len(plans[0]) * 1.5
        # the persisted link blocks are joined without being shuffled again
        last = plans[2]
        scan_at = last.index("InMemoryTableScan")
        assert "Exchange" not in last[scan_at - 200 : scan_at]
    finally:
        p.release()


def test_settled_ranks_need_few_steps_where_movement_repeats(spark, monkeypatch):
    edges = [("a", "b"), ("b", "a"), ("b", "b"), ("a", "a"), ("c", "a"), ("a", "d")]
    want, _ = brute_force("abcd", edges, 400, limit=401)
    steps = []
    monkeypatch.setattr(rank, "step", lambda *args: steps.append(1) or step(*args))
    p = prepare(spark_graph(spark, "abcd", edges))
    try:
        got = {r.node: r.rank for r in rank.settled_ranks(p).collect()}
    finally:
        p.release()
    assert got == pytest.approx(want, rel=1e-11)
    assert len(steps) <= 50


def test_top_k_is_take_ordered(spark):
    ranks = spark.range(1000).select(F.col("id").cast("string").alias("node"), (F.col("id") % 97).cast("double").alias("rank"))
    plan = top_k(ranks, 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    rows = top_k(ranks, 10).collect()
    assert [r.position for r in rows] == list(range(1, 11))
    assert rows[0].rank == 96.0 and rows[0].node == "193"

"""Structure of link graphs against plain-Python versions, on random graphs with awkward parts."""

import random

import numpy as np
import pytest

from linkrank.graph import Graph
from linkrank.operators.hubs import hubs_authorities


def graph(spark, edges, nodes=()):
    table = spark.createDataFrame(edges, "src long, dst long")
    return Graph.from_edges(table, spark.createDataFrame([(n,) for n in nodes], "node long"))


def reach(edges, start):
    seen, todo = set(start), list(start)
    while todo:
        u = todo.pop()
        todo += (new := {d for s, d in edges if s == u} - seen)
        seen |= new
    return seen


@pytest.fixture(scope="module")
def small():
    """Two cycles, a tail before and after, a side branch, islands, repeated and self links."""
    pick = random.Random(7)
    edges = [(1, 2), (2, 3), (3, 1), (3, 1), (0, 1), (9, 0), (3, 4), (4, 5), (5, 4), (9, 10), (20, 21), (21, 20), (30, 30), (11, 5)]
    edges += [(pick.randrange(40, 60), pick.randrange(40, 60)) for _ in range(25)] + [(45, 3), (5, 47)]
    nodes = sorted({n for e in edges for n in e} | {99})
    return edges, nodes


def distances(edges):
    """``{node: [nodes that lead to it, sum of one over their distance]}``."""
    ahead, want = {}, {}
    for s, d in edges:
        ahead.setdefault(s, set()).add(d)
        want |= {s: [0, 0.0], d: [0, 0.0]}
    for n in ahead:
        seen, layer, distance = {n}, {n}, 0
        while layer := set().union(*(ahead.get(s, ()) for s in layer)) - seen:
            seen, distance = seen | layer, distance + 1
            for v in layer:
                want[v] = [want[v][0] + 1, want[v][1] + 1 / distance]
    return want


def test_hubs_authorities(spark, small):
    edges, nodes = small
    hub = {n: 1.0 for n in nodes}
    for _ in range(20):
        authority = {n: sum(hub[s] for s, d in edges if d == n) for n in nodes}
        hub = {n: sum(authority[d] for s, d in edges if s == n) for n in nodes}
    a, h = sum(authority.values()), sum(hub.values())
    got = {r.node: (r.authority, r.hub) for r in hubs_authorities(graph(spark, edges, [99])).collect()}
    assert got == {n: (pytest.approx(authority[n] / a), pytest.approx(hub[n] / h)) for n in nodes}
    assert [tuple(r) for r in hubs_authorities(graph(spark, [], [1])).collect()] == [(1, 0.0, 0.0)]


def modularity(edges, place):
    """Share of links inside communities less the share that chance would give."""
    links = [(s, d) for s, d in edges if s != d]
    ends = {}
    for s, d in links:
        for n in (s, d):
            ends[place[n]] = ends.get(place[n], 0) + 1
    inside = sum(place[s] == place[d] for s, d in links) / len(links)
    return inside - sum((e / 2 / len(links)) ** 2 for e in ends.values())


def one_by_one(edges, nodes):
    """The division reached by moving one node at a time and merging communities."""
    weight = {n: {} for n in nodes}
    for s, d in edges:
        if s != d:
            weight[s][d] = weight[s].get(d, 0) + 1
            weight[d][s] = weight[d].get(s, 0) + 1
    total = sum(sum(w.values()) for w in weight.values())
    final = {n: n for n in nodes}
    while True:
        place = {n: n for n in weight}
        ends = {n: sum(w.values()) for n, w in weight.items()}
        size, moved, any_move = dict(ends), True, False
        while moved:
            moved = False
            for n in weight:
                near = {place[n]: 0}
                for m, w in weight[n].items():
                    if m != n:
                        near[place[m]] = near.get(place[m], 0) + w
                size[place[n]] -= ends[n]
                best = max(near, key=lambda c: (near[c] - ends[n] * size[c] / total, c == place[n]))
                moved, place[n] = moved or best != place[n], best
                size[best] += ends[n]
            any_move = any_move or moved
        if not any_move:
            return final
        final = {n: place[c] for n, c in final.items()}
        merged = {c: {} for c in set(place.values())}
        for n, w in weight.items():
            for m, x in w.items():
                merged[place[n]][place[m]] = merged[place[n]].get(place[m], 0) + x
        weight = merged

"""Hand-checkable graphs: parsing, profile, ranks, stop rule and strict mode."""

import pytest

from linkrank.operators.profile import graph_summary
from linkrank.operators.rank import RankParams
from linkrank.plans import runs
from linkrank.sources.text import (
    StrictModeError,
    check_strict,
    parse_adjacency,
    strict_violations,
)
from tests.support import graph_of, lines_df

FIVE = "a b c / b c / c a d / d / e"


def ranks_of(run):
    return {r.node: r.rank for r in run.ranks.collect()}


def test_five_profile(spark):
    g = graph_of(spark, FIVE)
    s = graph_summary(g.vertices).first()
    assert (s.num_nodes, s.num_edges) == (5, 5)
    assert (s.min_node, s.min_out_degree) == ("d", 0)
    assert (s.max_node, s.max_out_degree) == ("a", 2)
    assert s.avg_out_degree == pytest.approx(1.0)


@pytest.mark.parametrize("chunk_size", [65536, 1])
def test_five_first_steps(spark, chunk_size):
    params = RankParams(chunk_size=chunk_size)
    one = ranks_of(runs.ranking(graph_of(spark, FIVE), None, iterations=1, params=params).run)
    assert one == pytest.approx({"a": 0.455, "b": 0.455, "c": 1.305, "d": 0.455, "e": 0.03}, abs=1e-12)
    two = runs.ranking(graph_of(spark, FIVE), None, iterations=2, params=params).run
    assert ranks_of(two) == pytest.approx(
        {"a": 0.584625, "b": 0.223375, "c": 0.610125, "d": 0.584625, "e": 0.03}, abs=1e-12
    )
    assert two.steps[1].delta == 1183


def test_five_converges_at_16(spark):
    r = runs.ranking(graph_of(spark, FIVE), None)
    assert r.run.iterations == 16
    assert r.run.steps[-1].delta == 0 and all(s.delta > 0 for s in r.run.steps[:-1])
    assert ranks_of(r.run) == pytest.approx(
        {"a": 0.081323837, "b": 0.064754722, "c": 0.120047566, "d": 0.081323837, "e": 0.03}, abs=1e-9
    )
    top = [row.node for row in r.top.orderBy("position").collect()]
    assert top == ["c", "a", "d", "b", "e"]


def test_repeated_targets_weigh(spark):
    run = runs.ranking(graph_of(spark, "a b b a c / b / c"), None, iterations=1).run
    assert ranks_of(run) == pytest.approx({"a": 0.2625, "b": 0.475, "c": 0.2625}, abs=1e-12)


def test_cycle_stops_at_30(spark):
    run = runs.ranking(graph_of(spark, "a b / b c / c a"), None).run
    assert run.iterations == 30
    assert ranks_of(run)["a"] == pytest.approx(0.338420506, abs=1e-9)
    for k in (1, 5, 12):
        r = ranks_of(runs.ranking(graph_of(spark, "a b / b c / c a"), None, iterations=k).run)
        assert r["b"] == pytest.approx(1 / 3 + (2 / 3) * 0.85**k, abs=1e-12)


def test_no_edges_stops_at_2(spark):
    run = runs.ranking(graph_of(spark, "a / b / c"), None).run
    assert run.iterations == 2
    assert ranks_of(run) == pytest.approx({"a": 0.05, "b": 0.05, "c": 0.05})


def test_self_loop(spark):
    g = graph_of(spark, "a a")
    run = runs.ranking(g, None).run
    assert run.iterations == 1 and ranks_of(run) == pytest.approx({"a": 1.0})
    fixed = runs.ranking(g, None, iterations=5).run
    assert fixed.iterations == 5 and [s.delta for s in fixed.steps] == [0] * 5


def test_undeclared_target_is_dangling_node(spark):
    g = graph_of(spark, "a b")
    assert {(r.node, r.out_degree, r.declared) for r in g.vertices.collect()} == {
        ("a", 1, True),
        ("b", 0, False),
    }
    with pytest.raises(StrictModeError):
        check_strict(strict_violations(lines_df(spark, "a b")))


def test_repeated_node_lines_merge(spark):
    lines = lines_df(spark, "a b / a c / b / c")
    g = graph_of(spark, "a b / a c / b / c")
    assert {(r.node, r.out_degree) for r in g.vertices.collect()} == {("a", 2), ("b", 0), ("c", 0)}
    rows = {(r.node, r.issue, r.occurrences) for r in strict_violations(lines).collect()}
    assert rows == {("a", "repeated_node", 2)}
    with pytest.raises(StrictModeError):
        check_strict(strict_violations(lines))


def test_messy_whitespace_parses_like_five(spark):
    # Made-up messy input: tabs, CR line ends, blank lines, padding, VT and FF.
    messy = "  a\tb  c\r|b\x0bc|||c a\fd \r|   d|e\t|   \t"
    g = graph_of(spark, messy, sep="|")
    clean = graph_of(spark, FIVE)
    got = {(r.node, r.out_degree) for r in g.vertices.collect()}
    assert got == {(r.node, r.out_degree) for r in clean.vertices.collect()}
    assert sorted(map(tuple, g.edges.collect())) == sorted(map(tuple, clean.edges.collect()))


def test_odd_ids_stay_exact(spark):
    ids = ["007", "7", "http://x/y", "p->q", "123456789012345678901234567890123456789"]
    g = graph_of(spark, " / ".join(f"{i} {ids[0]}" if i != ids[0] else i for i in ids))
    assert sorted(r.node for r in g.vertices.collect()) == sorted(ids)


def test_parse_keeps_order_and_repeats(spark):
    rows = parse_adjacency(lines_df(spark, "x z y z / q / x")).collect()
    assert [(r.node, r.out_links) for r in rows] == [("x", ["z", "y", "z"]), ("q", []), ("x", [])]


def test_empty_graph(spark):
    g = graph_of(spark, "   /  \t / ")
    s = graph_summary(g.vertices).first()
    assert (s.num_nodes, s.num_edges, s.min_node, s.max_node, s.avg_out_degree) == (0, 0, None, None, 0.0)
    r = runs.ranking(g, None)
    assert r.run.ranks.count() == 0 and r.top.count() == 0 and r.run.iterations == 1


def test_fewer_than_k_nodes(spark):
    r = runs.ranking(graph_of(spark, "a b / b"), None, iterations=3)
    assert [row.position for row in r.top.collect()] == [1, 2]


def test_step_limit_fails(spark):
    from linkrank.operators.rank import ConvergenceError

    with pytest.raises(ConvergenceError):
        runs.ranking(graph_of(spark, "a b / b c / c a"), None, params=RankParams(max_iterations=5))


def test_tokenising_matches_plain_python_on_random_lines(spark):
    import random
    import re

    rng = random.Random(5)
    alphabet = ["a", "B", "7", "0", ":", "/", "->", " ", "é", " ", "\t", "\r", "\n", "\x0b", "\x0c"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 25))) for _ in range(400)]
    df = spark.createDataFrame([(line, "r.txt") for line in lines], "line string, source_file string")
    got = [(r.node, list(r.out_links)) for r in parse_adjacency(df).collect()]
    want = []
    for line in lines:
        toks = re.findall(r"[^ \t\r\n\x0b\x0c]+", line)
        if toks:
            want.append((toks[0], toks[1:]))
    assert sorted(got) == sorted(want)


def test_plain_rank_step_matches_the_loop(spark):
    from linkrank.operators.rank import init_ranks, rank_diff, convergence_delta, rank_step

    g = graph_of(spark, FIVE)
    start = init_ranks(g)
    one = rank_step(g, start)
    assert {r.node: r.rank for r in one.collect()} == pytest.approx(
        {"a": 0.455, "b": 0.455, "c": 1.305, "d": 0.455, "e": 0.03}, abs=1e-12
    )
    two = rank_step(g, one)
    d = convergence_delta(rank_diff(one, two)).first()
    assert (d.delta, d.nodes) == (1183, 5)

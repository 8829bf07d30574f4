import numpy as np
import pytest

from linkrank.llm.vector_codes import compress, nearest_entries


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's method in whole numbers, every part against every entry in every round."""
    cells = {i: [[int(x * 4096 // 1) for x in p] for p in np.array_split(np.array(v, float), parts)] for i, v in rows}
    ids = sorted(cells)
    books = [[cells[i][p] for i in ids[:entries]] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: [min((gap(c, e), k) for k, e in enumerate(books[p])) for p, c in enumerate(cells[i])] for i in ids}
    for _ in range(rounds):
        near = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cells[i][p] for i in ids if near[i][p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (bytes(k for _, k in n), sum(d for d, _ in n)) for i, n in assign().items()}, books


@pytest.mark.parametrize("rounds", [0, 6])
def test_codes_match_a_plain_version(spark, rounds):
    pick = np.random.default_rng(5)
    data = np.round(pick.normal(size=(300, 8)) * 2) / 2  # many ties
    rows = [(i + 10, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [None, [], [1.0], [float("nan")] * 8, [float("inf")] * 8, [None] + [1.0] * 7, [1e30] * 8]
    table = spark.createDataFrame(
        [(i, v, "own", i) for i, v in rows + list(enumerate(odd))],
        "vec_id long, embedding array<float>, Code string, cells long",
    ).repartition(5)
    found, books = compress(table, parts=4, entries=16, rounds=rounds)
    want, want_books = plain_codes(rows, 4, 16, rounds)
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.collect()} == want
    assert books.tolist() == want_books
    assert found.columns == ["vec_id", "cells", "code", "error"]


def test_few_repeated_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 8), (1, [0.5] * 8), (2, [1.0] * 8)], "vec_id long, embedding array<double>")
    found, books = compress(table)
    assert books.shape == (8, 3, 1)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in found.collect()) == [
        (1, bytes(8), 0), (1, bytes(8), 0), (2, bytes([2]) * 8, 0)
    ]
    found, books = compress(table.limit(0))
    assert found.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        compress(table, parts=3)


def test_entries_that_stayed_are_not_measured_again():
    cells = np.array([[[0]], [[10]]])
    books = np.array([[[0], [9], [10]]])
    kept = np.array([[7], [1]])  # not the true distances: they are only replaced where something moved
    entry, gap = nearest_entries(cells, books, np.array([[False, False, True]]), np.array([[0], [1]], np.uint8), kept)
    assert entry.tolist() == [[0], [2]] and gap.tolist() == [[7], [0]]

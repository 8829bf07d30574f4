import numpy as np

from linkrank.llm.embedding_dedup import near_duplicates


def test_links_match_all_pairs(spark):
    pick = np.random.default_rng(3)
    centers = pick.normal(size=(12, 20))
    data = np.concatenate([centers.repeat(15, axis=0) + pick.normal(size=(180, 20)) * 0.15, centers[:3], centers[:3] * 2])
    rows = [(i, [float(x) for x in v], i % 2 if i < 180 else 0) for i, v in enumerate(data)]
    n = len(rows)
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] + [1.0] * 19, [1.0], [2.0]]
    rows += [(n + i, v, 0) for i, v in enumerate(odd)] + [(n + 7, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    stored = np.array([r.embedding for r in table.where(f"vec_id < {n}").orderBy("vec_id").collect()])
    unit = stored / np.linalg.norm(stored, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:n]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(n)
    for _ in range(n):
        group = np.array([min(group[i], group[linked[i]].min(initial=n)) for i in range(n)])
    assert linked.sum() > 100
    for tile in (2000, 7):
        got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(table, 0.98, tile).collect()}
        want = {i: (int(linked[i].sum()), int(group[i])) for i in range(n)}
        want |= {n + i: (0, n + i) for i in (0, 1, 2, 3, 4, 7)} | {n + 5: (1, n + 5), n + 6: (1, n + 5)}
        assert got == want
    assert near_duplicates(table.limit(0)).count() == 0

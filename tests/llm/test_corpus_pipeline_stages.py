"""Every stage of the corpus pipeline, and the whole run, on rows with nulls, repeats and clashing columns."""

from collections import Counter

import pytest

import corpus_pipeline

GOOD, BAD = "the river runs past a quiet old mill near town ", "CLICK WIN cash NOW free offer !!! buy "


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up tables: plain and shouting texts, one benchmark passage, and rows that lack values."""
    folder = str(tmp_path_factory.mktemp("stages"))
    own = lambda i: " ".join(f"{k}x{i}" for k in range(30))
    docs = [(i, (GOOD if i % 2 else BAD) * 3 + own(i), 1.5) for i in range(80)]
    docs += [(201, None, None), (None, GOOD * 3 + own(201), 2.0), (203, "", 0.0)]
    docs += [(204, GOOD * 3 + own(204), 0.0)] * 2
    docs += [(205, GOOD * 3 + own(205) + " " + " ".join(f"exam{i}" for i in range(12)), 0.0)]
    labels = [(i, i % 2) for i in range(80)] + [(None, 1), (3, None), (999, 0)]
    bench = [("q1", " ".join(f"Exam{i}" for i in range(12))), ("q2", None), (None, ""), ("q1", "exam")]
    for name, rows, fields in (
        ("documents", docs, "doc_id long, text string, score double"),
        ("labels", labels, "doc_id long, quality int"),
        ("benchmark", bench, "item_id string, text string"),
    ):
        spark.createDataFrame(rows, fields).write.parquet(f"{folder}/{name}.parquet")
    return folder, docs


def test_good_quality(spark, tables):
    folder, docs = tables
    kept = corpus_pipeline.good_quality(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert kept.columns == ["doc_id", "text", "score"]
    got = Counter(tuple(r) for r in kept.collect() if r.text)
    assert got == Counter(d for d in docs if d[1] and d[1].startswith(GOOD))


def test_without_benchmarks(spark, tables):
    folder, docs = tables
    kept = corpus_pipeline.without_benchmarks(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert Counter(map(tuple, kept.collect())) == Counter(d for d in docs if d[0] != 205)


def test_training_sequences(spark, tables):
    folder, docs = tables
    packed = corpus_pipeline.training_sequences(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    rows = packed.collect()
    assert Counter(r.doc_id for r in rows) == Counter(d[0] for d in docs)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for taken in places.values():
        ends = [0] + [a + n for a, n in sorted(taken)]
        assert [a for a, _ in sorted(taken)] == ends[:-1] and ends[-1] <= 2048


def test_whole_run(spark, tables):
    folder, docs = tables
    found = Counter(r.doc_id for r in corpus_pipeline.run(spark, folder).collect())
    clean = {d[0] for d in docs if d[1] and d[1].startswith(GOOD) and d[0] != 205}
    assert clean <= found.keys() and 205 not in found and found[204] == 1
    assert not {i for i in range(0, 80, 2)} & found.keys()

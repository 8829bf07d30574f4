"""Stages of the corpus pipeline on documents without ids or with repeated ones."""

from collections import Counter

import corpus_pipeline
from linkrank.llm.batches import store


def test_null_and_repeated_ids(spark):
    # Made-up texts: far apart but for the copies.
    text = lambda k: " ".join(f"{k}w{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("c")), (7, text("d")), (8, text("a"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for table in (docs, store(docs, "test-documents")):
        kept = corpus_pipeline.one_of_similar(spark, table, "")
        assert kept.columns == ["doc_id", "text"]
        assert Counter(r.text for r in kept.collect()) == Counter(text(k) for k in "abcd")
    lines = [(i if i > 5 else i % 2 or None, f"common\nown {i}") for i in range(12)]
    table = store(spark.createDataFrame(lines, "doc_id long, text string"), "test-documents")
    cleaned = corpus_pipeline.without_repeated_lines(spark, table, "")
    assert Counter(map(tuple, cleaned.collect())) == Counter((d, t.split("\n")[1]) for d, t in lines)

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from linkrank.llm import fill_in_middle
from linkrank.llm.fill_in_middle import UnitCounter, original, transform

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


def texts():
    pick = np.random.default_rng(2)
    words = ["the", "Quick", " ", "  ", "é", "日本", "\n", "x1", "\U0001f600", "<P", ">", "a" * 60, "."]
    made = ["".join(pick.choice(words, n)) for n in pick.integers(0, 900, 60)]
    return made + [None, "", "a", "é", "b" * 5000, " " * 3000, "has <S> inside", made[5] * 40, made[5] + made[6]]


def plain(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[k : k + 8], 16) for k in (0, 8, 16, 24)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return text, n, "plain", None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", n, "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", n, "psm", len(prefix), len(middle)


def test_transform_matches_a_plain_version(spark):
    rows = list(enumerate(texts())) + [(3, "the same id")]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, Form string")
    found = transform(docs.repartition(3)).withColumn("back", original(F.col("text"), F.col("form")))
    got = sorted(((r.doc_id, r.back), (r.text, r.n_units, r.form, r.prefix_chars, r.middle_chars)) for r in found.collect())
    assert got == sorted(((i, t or ""), plain(i, t)) for i, t in rows)
    assert {g[1][2] for g in got} == {"plain", "psm", "spm"}
    assert transform(docs.limit(0)).count() == 0
    assert transform(docs.select(F.lit(None).cast("long").alias("doc_id"), "text")).count() == len(rows)


def test_shared_passages_are_counted_once(monkeypatch):
    learned = []
    learn = UnitCounter.learn
    monkeypatch.setattr(UnitCounter, "learn", lambda self, chunks: (learned.extend(chunks), learn(self, chunks)))
    pick = np.random.default_rng(4)
    passage = bytes(pick.integers(97, 123, 40_000, dtype=np.uint8))
    count = UnitCounter()
    count([b"one " + passage, b"another " + passage])
    count([passage + b" again"])
    assert sum(map(len, learned)) < 1.2 * len(passage)
    small = UnitCounter(most=100)
    assert [small([t.encode()]).counts[0] for t in ("ab c", "d" * 300, "ab c")] == [3, 1, 3]


def test_long_text_has_few_chunks():
    data = np.random.default_rng(1).integers(0, 128, 1 << 20, dtype=np.uint8)
    ends = fill_in_middle.chunk_ends(data, np.array([0, len(data)]))
    assert 1000 < len(ends) < 4000

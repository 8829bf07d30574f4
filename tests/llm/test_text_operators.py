"""Text operators against plain Python versions, on small tables with odd rows."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm import decontaminate, licenses, packing, quality, sharding, simhash, substring_dedup
from linkrank.llm.line_dedup import CuckooFilter, LineIndex
from linkrank.llm.numbering import number_within

BASE = " ".join(f"w{i}" for i in range(140))
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    texts = [
        None, "", " ", "\n\n", "One  two\x0bthree", "É é Ünï", BASE, BASE, BASE.replace("w70 ", "other "),
        "start " + " ".join(f"w{i}" for i in range(20, 80)) + " end", "same " * 300, "same " * 120, "a\nB \nb\n c",
        "  x  <|endoftext|> y  z", "w1 w2 w3", "long " * 9000,
    ]
    return list(enumerate(texts)) + [(100 + i, "Common line \nown %d\n\ncommon LINE" % i) for i in range(12)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # ``_drop``-like names of results must not disturb the operators.
    table = spark.createDataFrame(rows, "doc_id long, text string")
    return table.withColumns({"score": F.lit("own"), "n_words": F.lit("own"), "hits": F.lit(1)}).repartition(3)


def grouped(ids, linked):
    group = dict(zip(ids, ids))
    while True:
        new = {i: min(group[j] for j in ids if linked(i, j)) for i in ids}
        if new == group:
            return group
        group = new


def test_packing_round_trip(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack(packing.token_pieces(docs, packing.default_ranks(), 512), 512)
    found = packed.orderBy("doc_id", "piece").collect()
    for doc_id, text in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = [r for r in found if r.doc_id == doc_id]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == want
        assert all(r.length == 512 for r in own[1:]) and [r.start for r in own] == [
            sum(x.length for x in own[:i]) for i in range(len(own))
        ]
    sequences = packing.sequences(packed).collect()
    assert sum(len(s.ids) for s in sequences) == 4 * sum(r.length for r in found)
    assert max(len(s.ids) for s in sequences) <= 4 * 512
    for s in {r.sequence_id for r in found}:
        end = 0
        for r in sorted((r for r in found if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 512 + 1
    assert packing.pack(packing.token_pieces(docs.limit(0), packing.default_ranks())).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_once(seed):
    pick = np.random.default_rng(seed)
    counts = Counter(np.clip(pick.lognormal(4, 1.5, 3000), 1, 1000).astype(int).tolist())
    fill, ranks = Counter(), Counter()
    for length, first, number, sequence, each, offset in packing.plan(dict(counts), 1000):
        assert first == ranks[length]
        ranks[length] += number
        for i in range(number):
            s, at = sequence + i // each, offset + i % each * length
            assert fill[s] == at
            fill[s] += length
    assert ranks == counts and max(fill.values()) <= 1000
    assert len(fill) <= 1.03 * sum(n * c for n, c in counts.items()) / 1000 + 1


def test_benchmark_passages(spark, docs, rows):
    items = [(1, " ".join(f"W{i}," for i in range(30, 45))), (2, "x"), (3, None), (4, "..."), (5, "É é"), (None, "w2 w3"), (1, "x y z")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = [(str(i) if i else "null", w[a : a + 10]) for i, t in items if (w := words(t)) for a in range(max(1, len(w) - 9))]
    for block_bytes in (1 << 20, 60):
        found = decontaminate.find_passages(docs, bench, 10, block_bytes)
        got = {r.doc_id: r for r in found.collect()}
        for doc_id, text in rows:
            w, hit, names = words(text), set(), set()
            for name, window in windows:
                for a in range(len(w) - len(window) + 1):
                    if w[a : a + len(window)] == window:
                        hit |= set(range(a, a + len(window)))
                        names.add(name)
            r = got[doc_id]
            assert (r.n_words, r["items"]) == (len(w), sorted(names))
            assert {i for h in r.hits for i in range(h.start, h.end)} == hit
        assert found.columns.count("hits") == 1 and r.score == "own"
    assert decontaminate.find_passages(docs, bench.limit(0)).where("size(hits) > 0").count() == 0
    assert decontaminate.find_passages(docs.limit(0), bench).count() == 0


def test_simhash_groups(docs, rows):
    def print_of(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0

    prints = {d: print_of(t) for d, t in rows}
    groups = grouped(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {d: (prints[d], groups[d]) for d in prints}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(docs, max_bits=3)


def test_simhash_finds_every_close_pair():
    pick = np.random.default_rng(5)
    base = pick.integers(0, 1 << 63, 40, np.uint64)
    near = base.repeat(4)
    for flips in range(4):
        near = near ^ (np.uint64(1) << pick.integers(0, 64, len(near)).astype(np.uint64))
    prints = np.unique(np.concatenate([base, near]))
    for most in (1 << 22, 3000):
        met = {frozenset(p) for a, b in simhash.meetings(prints, np.full(len(prints), 2), 64, most) for p in zip(a.tolist(), b.tolist())}
        joined = grouped(range(len(prints)), lambda i, j: i == j or frozenset((i, j)) in met)
        wanted = grouped(range(len(prints)), lambda i, j: (int(prints[i]) ^ int(prints[j])).bit_count() <= 4)
        assert joined == wanted


def test_crowded_ranges_of_fingerprints_are_split(spark):
    pick = np.random.default_rng(8)
    family = np.uint64(0xABCD << 48) | pick.integers(0, 1 << 30, 300, np.uint64)  # all share 34 leading bits
    near = family[:150] ^ (np.uint64(1) << pick.integers(0, 64, 150).astype(np.uint64)) ^ (np.uint64(1) << pick.integers(0, 64, 150).astype(np.uint64))
    prints = np.unique(np.concatenate([family, near]))
    table = spark.createDataFrame([(i, p) for i, p in enumerate(prints.view(np.int64).tolist())], "node long, fingerprint long")
    links = simhash.close_fingerprints(table, 4, most=100)
    found = {frozenset(r) for r in links.collect()}
    close = lambda i, j: (int(prints[i]) ^ int(prints[j])).bit_count() <= 4
    ids = range(len(prints))
    assert grouped(ids, lambda i, j: i == j or frozenset((i, j)) in found) == grouped(ids, close)


def test_line_index_is_reversible(spark, docs, rows):
    def cleaned(index, table, lines):
        got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in index.clean(table).collect()}
        key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
        counts = Counter(k for _, t in lines for k in {key(x) for x in (t or "").split("\n")} if k)
        for doc_id, text in rows:
            old = (text or "").split("\n")
            new = [x for x in old if counts[key(x)] < 10]
            assert got[doc_id] == ("\n".join(new), len(old), len(old) - len(new))

    index = LineIndex.empty(spark, shards=4).insert(docs)
    cleaned(index, docs, rows)
    some = docs.where("doc_id in (100, 101, 102)")
    less = index.delete(some)
    cleaned(less, docs, [r for r in rows if r[0] not in (100, 101, 102)])
    again = less.insert(some)
    assert again.counts.select("key", "n").exceptAll(index.counts.select("key", "n")).count() == 0
    cleaned(again, docs, rows)
    assert again.clean(docs, filter_bytes=0).agg(F.sum("n_dropped")).first()[0] == 24
    assert index.clean(docs.limit(0)).count() == 0 and LineIndex.empty(spark).clean(docs).count() == len(rows)


def test_cuckoo_filter_forgets():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 3000, np.uint64)
    held = CuckooFilter.sized(500)  # too small on purpose: it must widen
    for k in keys.tolist():
        held.insert(k)
    assert held.holds(keys).all()
    for k in keys[:2000].tolist():
        held.delete(k)
    assert held.holds(keys[2000:]).all() and held.holds(keys[:2000]).mean() < 0.05


def check_passages(docs, rows):
    """Compare with a plain search for every 50 words in all documents before."""
    first, want = {}, {}
    for doc_id, text in sorted(rows):
        w, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for a in range(len(w) - 49):
            if first.setdefault(tuple(w[a : a + 50]), doc_id) < doc_id:
                gone |= set(range(a, a + 50))
        want[doc_id] = (len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    kept = substring_dedup.without_factors(substring_dedup.duplicate_factors(docs))
    assert {r.doc_id: (r.n_removed, r.text) for r in kept.collect()} == want
    return sum(n for n, _ in want.values())


def test_repeated_passages(docs, rows):
    assert check_passages(docs, rows) > 300
    assert substring_dedup.duplicate_factors(docs.limit(0)).count() == 0


def test_passages_pieced_together_from_several_documents(spark):
    # Made-up texts: stretches of a few sources, so that passages begin in one and go on in another.
    pick = np.random.default_rng(5)
    sources = [[f"s{k}w{i}" for i in range(500)] for k in range(3)] + [["a", "b", "c"] * 150]
    rows = []
    for doc_id in range(120):
        words = []
        for _ in range(pick.integers(1, 9)):
            source = sources[pick.integers(4)]
            start = pick.integers(len(source) - 40)
            words += source[start : start + pick.integers(20, 260)] + [f"own{doc_id}"] * pick.integers(0, 2)
        rows.append((doc_id, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert check_passages(docs, rows) > 10_000


def test_factors_of_a_reference():
    words = np.arange(1, 301, dtype=np.uint64)
    reference = np.concatenate([words[:120], [np.uint64(0)], words[90:200], [np.uint64(0)], words[250:290]])
    assert substring_dedup.longest_factors(words, reference, 50) == [(0, 120), (90, 200)]
    assert substring_dedup.longest_factors(words[:49], reference, 50) == []
    assert substring_dedup.longest_factors(words, words[:0], 50) == []


def test_quality_on_held_out_rows(spark):
    # Made-up texts: good ones are plain words, bad ones shout.
    pick = np.random.default_rng(2)
    words = ["river", "stone", "quiet", "over", "and", "the", "light"]
    good = [" ".join(pick.choice(words, 30)) for _ in range(150)]
    rows = [(i, t if i % 3 else t.upper().replace(" ", "!! "), i % 3 > 0) for i, t in enumerate(good)]
    table = spark.createDataFrame([*rows, (900, None, True), (901, "", None)], "doc_id long, text string, good boolean")
    model = quality.train(table, table.where("doc_id < 100 or doc_id >= 900").select("doc_id", "good"))
    got = quality.score(table, model).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert all((r.score >= 0.5) == r.good for r in got if 100 <= r.doc_id < 900)
    few = quality.train(table, table.select("doc_id", "good"), most_features=0)
    assert quality.score(table, few).select("score").distinct().count() == 1
    one_kind = quality.train(table, table.where("good").select("doc_id", "good"))
    assert quality.score(table, one_kind).select("score").distinct().count() == 1
    assert quality.score(table.limit(0), quality.train(table, table.limit(0))).count() == 0


def test_licenses(spark):
    long_notice = next(t for i, t in licenses.NOTICES if i == "BSD-3-Clause")
    texts = [None, "", "Text. Released under the MIT license!", "see gnu general public license, Version 3", "GNU General Public", BASE + " " + long_notice + " " + BASE, long_notice.replace("source", "code"), "CC BY-NC 4.0 " * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit("own"))
    for most in (1000, 0):
        found = licenses.find_licenses(docs, licenses.notices(spark), 0.7, most)
        got = {(r.doc_id, r.license_id) for r in found.collect()}
        assert got == {(2, "MIT"), (3, "GPL-3.0"), (5, "BSD-3-Clause"), (6, "BSD-3-Clause"), (7, "CC-BY-NC-4.0")}
    assert licenses.find_licenses(docs.limit(0), licenses.notices(spark)).count() == 0


def test_licenses_of_one_family_are_told_apart(spark):
    texts = dict(licenses.full_texts())
    header = "GNU %s Public License as published by the Free Software Foundation, either version %s of the License"
    want = [(texts[i], {i}) for i in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "AGPL-3.0", "GPL-2.0", "GPL-3.0", "MIT")]
    want += [(header % ("General", "3"), {"GPL-3.0"}), (header % ("General", "2"), {"GPL-2.0"}), (header % ("Lesser General", "3"), {"LGPL-3.0"})]
    want += [(texts["BSD-2-Clause"] + BASE + texts["BSD-3-Clause"], {"BSD-2-Clause", "BSD-3-Clause"})]
    want += [("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"})]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(want)], "doc_id long, text string")
    got = {i: set() for i in range(len(want))}
    for r in licenses.find_licenses(docs, licenses.notices(spark)).collect():
        got[r.doc_id].add(r.license_id)
    assert got == {i: ids for i, (_, ids) in enumerate(want)}


def test_edited_license_is_found_anywhere(spark):
    notice = next(t for i, t in licenses.NOTICES if i == "MIT" and t.startswith("Permission"))
    words = notice.split()
    words[14] = "two words"
    docs = spark.createDataFrame([(i, "x " * i + " ".join(words)) for i in range(8)], "doc_id long, text string")
    only = spark.createDataFrame([("MIT", notice)], "license_id string, text string")
    found = licenses.find_licenses(docs, only).collect()
    assert {(r.doc_id, r.containment) for r in found} == {(i, 0.8) for i in range(8)}


def test_rendezvous_moves_records_to_the_new_shard_only(spark):
    keys = spark.range(20_000).withColumn("text", F.lit("x"))
    weights = [1.0, 2.0, 0.0, 1.0]
    placed = keys.select("id", sharding.rendezvous_shard(F.col("id"), weights).alias("a"), sharding.rendezvous_shard(F.col("id"), [*weights, 1.0]).alias("b"))
    counts = Counter(r.a for r in placed.collect())
    assert counts[2] == 0 and counts[1] == pytest.approx(10_000, rel=0.05) and counts[0] == pytest.approx(5_000, rel=0.06)
    assert placed.where("a != b and b != 4").count() == 0 and placed.where("b = 4").count() == pytest.approx(4_000, rel=0.08)
    slots = number_within(placed.withColumn("a", F.when(F.col("a") != 3, F.col("a"))), "a", "slot").collect()
    for shard in (None, 0, 1):
        own = sorted(r.slot for r in slots if r.a == shard)
        assert own == list(range(len(own)))
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("id"), [0.0])


def test_checksum_of_ids():
    assert zlib.crc32(np.array([0], "<u4").tobytes()) == 558161692

"""Columns of jobs that return digests, on small written tables."""

import hashlib
import re
import zlib
from collections import Counter

import pytest
import xxhash

from linkrank.llm import jobs
from tests.llm.test_fill_in_middle import plain, texts
from tests.llm.test_vector_codes import plain_codes


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_vector_codes(spark, scratch):
    rows = [(i, [float((i * k) % 7) / 4 for k in range(1, 17)], i % 3 or None) for i in range(60)]
    table = spark.createDataFrame(rows + [(99, None, 1)], "vec_id long, embedding array<float>, label int")
    table.write.parquet(f"{scratch}/embeddings.parquet")
    codes, books = plain_codes([r[:2] for r in rows], 8, 16, 6)
    of_label = Counter()
    for i, _, label in rows:
        of_label[label] += codes[i][1]
    digest = sha(",".join(str(x) for part in books for entry in part for x in entry))
    want = {(i, codes[i][0].hex(), codes[i][1], of_label[label], digest) for i, _, label in rows}
    assert {tuple(r) for r in jobs.vector_code_errors(spark, scratch).collect()} == want


def test_fill_in_middle(spark, scratch):
    rows = list(enumerate(texts()))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    want = set()
    for i, text in rows:
        output, n, form, prefix, middle = plain(i, text)
        want.add((i, n, form, prefix, middle, sha(output), sha(text or "")))
    assert {tuple(r) for r in jobs.fill_in_middle_documents(spark, scratch).collect()} == want


def test_page_texts(spark, scratch):
    pages = [(1, "http://a.example/1", "<nav>x</nav><article><p>é &amp; è</article>"), (2, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {tuple(r) for r in jobs.page_texts(spark, scratch).collect()}
    assert got == {(1, "http://a.example/1", "é & è", 5), (2, None, "", 0)}


WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A made-up folder of documents, benchmark items and labels, with the documents' rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    shared = " ".join(f"S{i}" for i in range(70))
    rows = [(0, None), (1, ""), (2, " \n\n"), (3, shared), (4, "É before " + shared + " after"), (5, shared), (6, "few words")]
    rows += [(10 + i, f"Common  line\nown{i} text{i}\n common  LINE ") for i in range(11)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    items = [("b", "s3 s4 s5 s6 s7 s8 s9 s10 s11 s12 s13"), ("a10", "FEW words"), ("a9", "text3"), ("n", None), ("z", "absent")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, items


def test_documents_without_repeated_lines(spark, corpus):
    folder, rows, _ = corpus
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    known = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    want = set()
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if known[key(x)] < 10]
        want.add((i, len(lines), len(lines) - len(left), sha("\n".join(left))))
    assert {tuple(r) for r in jobs.documents_without_repeated_lines(spark, folder).collect()} == want


def test_documents_without_repeated_passages(spark, corpus):
    folder, rows, _ = corpus
    first, want = {}, set()
    for i, text in rows:
        words, gone = WORDS.findall(text or ""), set()
        for a in range(len(words) - 49):
            if first.setdefault(tuple(words[a : a + 50]), i) < i:
                gone |= set(range(a, a + 50))
        want.add((i, len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert {tuple(r) for r in jobs.documents_without_repeated_passages(spark, folder).collect()} == want


def test_benchmark_passages(spark, corpus):
    folder, rows, items = corpus
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    want = set()
    for i, text in rows:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            needle = split(passage)
            n = min(10, len(needle))
            for window in {tuple(needle[a : a + n]) for a in range(len(needle) - n + 1)} - {()}:
                for at in range(len(words) - n + 1):
                    if tuple(words[at : at + n]) == window:
                        hit |= set(range(at, at + n))
                        found.add(item)
        want.add((i, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    assert {tuple(r) for r in jobs.benchmark_passages(spark, folder).collect()} == want
    assert sum(r[-1] for r in want) == 5


def test_similar_documents(spark, corpus):
    folder, rows, _ = corpus
    prints = {}
    for i, text in rows:
        words = WORDS.findall((text or "").translate(LOWER))
        shingles = [" ".join(words[a : a + 4]) for a in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    want = {(i, f"{prints[i]:016x}", group[i]) for i in prints}
    assert {tuple(r) for r in jobs.similar_documents(spark, folder).collect()} == want


def test_document_shards(spark, corpus):
    folder, rows, _ = corpus
    got = {r.doc_id: r for r in jobs.document_shards(spark, folder).collect()}
    assert got.keys() == {i for i, _ in rows}
    slots = {}
    for i, text in rows:
        r, raw = got[i], (text or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(raw) + 16, zlib.crc32(raw), "key")
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_document_quality(spark, scratch):
    # Made-up texts: good ones are plain words, bad ones shout.
    rows = [(i, ("a calm walk by the river " if i % 2 else "BUY NOW!!! ") * 4 + f"n{i}") for i in range(100)] + [(100, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    # Labels of held-out rows are turned round: learning from them would show.
    labels = [(i, (i + held_out(i)) % 2) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    got = jobs.document_quality(spark, scratch).collect()
    assert {(r.doc_id, r.held_out) for r in got} == {(i, held_out(i)) for i, _ in rows}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert all(r.predicted == r.doc_id % 2 for r in got if r.doc_id < 100)

"""Substring dedup: documents as factors of the text that came before them.

A relative Lempel-Ziv parse writes a document as factors, each a longest stretch
that also occurs in a reference.  Factors of at least ``size`` words are the
duplicates.  The reference is the documents themselves, cut into overlapping
blocks, and a document is parsed against every block of a document with a smaller
id that can hold such a factor:

* Marks find these blocks.  Of all short stretches within any ``size`` words, the
  one with the smallest hash is the mark, so equal passages have equal marks.
  Each mark stands for one block, that of the first document that has it.
* The parse goes from left to right and takes the longest factor at each place.
  A passage may begin inside one factor and end behind it, so after each factor
  it goes on with the first ``size`` words that cross the factor's end.
* ``size`` words around a shared mark that are in no factor may still repeat a
  later document than the mark's first.  Only these are compared by their hashes
  across all documents, which keeps the result exact however many different texts
  surround a common phrase.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import add_columns, parts, store, utf8

#: Odd factors of two polynomial hashes, which together have 128 bits.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

FACTOR_LIST = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@lru_cache(maxsize=8)
def powers(factor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(factor, -1, 1 << 64)
    return tuple(np.cumprod(np.full(n, x, np.uint64)) for x in (factor, inverse))


def stretch_hashes(words: np.ndarray, size: int, factor: int = FACTORS[0]) -> np.ndarray:
    """A hash of each ``size`` consecutive entries; empty if there are fewer."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    up, down = powers(factor, 1 << max(10, len(words).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(words * up[: len(words)]))
    mixed = (sums[size:] - sums[:-size]) * down[: len(words) - size + 1]
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(FACTORS[1])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words end at ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def chosen_blocks(words: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` words, the smallest hash of its blocks of a third of that."""
    block = max(1, size // 3)
    blocks = stretch_hashes(words, block)
    if len(words) < size:
        return np.zeros(0, np.uint64)
    reach, least, held = size - block + 1, blocks, 1
    while held * 2 <= reach:  # minima over 2, 4, 8, ... blocks
        least, held = np.minimum(least[:-held], least[held:]), held * 2
    return np.minimum(least[: len(words) - size + 1], least[reach - held :])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """The 128-bit hash of each window, as a row of two signed numbers."""
    return np.stack([stretch_hashes(words, size, f) for f in FACTORS], axis=1).view(np.int64)


def longest_factors(words: np.ndarray, reference: np.ndarray, size: int) -> list[tuple[int, int]]:
    """A greedy parse: ranges of ``words`` that are stretches of ``reference``, of ``size`` entries or more.

    Every ``size`` consecutive words that ``reference`` holds lie in one of the ranges.
    """
    known, first = np.unique(stretch_hashes(reference, size), return_index=True)
    hashes = stretch_hashes(words, size)
    if not len(known) or not len(hashes):
        return []
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    starts = np.flatnonzero(known[at] == hashes)
    factors, i = [], 0
    while i < len(starts):
        start = int(starts[i])
        n = common_length(words[start:], reference[first[at[start]] :])
        if n >= size:
            factors.append((start, start + n))
        i = int(np.searchsorted(starts, start + max(1, n - size + 1)))
    return factors


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many entries ``a`` and ``b`` have in common from their start on."""
    done, step, most = 0, 128, min(len(a), len(b))
    while done < most:
        end = min(done + step, most)
        differ = np.flatnonzero(a[done:end] != b[done:end])
        if len(differ):
            return done + int(differ[0])
        done, step = end, step * 4
    return most


def reference_words(blocks: list[bytes]) -> np.ndarray:
    """The words of all reference blocks in a row, with a stop after each that equals no word's hash by design."""
    stop = np.array([xxhash.xxh64_intdigest(b" ")], np.uint64)
    return np.concatenate([x for b in blocks for x in (word_hashes(b), stop)]) if blocks else stop


def duplicate_factors(docs: DataFrame, size: int = 50) -> DataFrame:
    """``docs`` plus ``n_words`` and ``factors``.

    ``factors`` lists the ranges of words, ``start`` to ``end`` (exclusive), in
    which every window of ``size`` words also starts in a document with a
    smaller ``doc_id``.  ``doc_id`` must be unique and not null.  Null text has
    no words.  Columns of ``docs`` with these two names are replaced.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    stride, length = 2 * size, 4 * size  # of reference blocks: each holds all windows around its marks

    def describe(batch):
        n, whole, marks, places = [], [], [], []
        for text in utf8(batch, "text"):
            words = word_hashes(text)
            found, first = np.unique(chosen_blocks(words, size), return_index=True)
            n.append(len(words))
            whole.append(xxhash.xxh3_128_digest(words.tobytes()))
            marks.append(found.view(np.int64))
            places.append(first // stride)
        longs = pa.list_(pa.int64())
        return [n, pa.array(whole, pa.binary()), pa.array(marks, longs), pa.array(places, longs)]

    described = store(
        add_columns(
            texts, describe, "n_words long, whole binary, marks array<long>, places array<long>", "text"
        ).drop("text"),
        "marks",
    )
    # Of documents with the same words only the first is parsed; the others are one factor.
    originals = store(described.groupBy("whole").agg(F.min("doc_id").alias("doc_id")), "originals")
    long_ones = described.where(F.col("n_words") >= size)
    marks = long_ones.join(originals, ["whole", "doc_id"], "left_semi").select(
        "doc_id", F.explode(F.arrays_zip("marks", "places")).alias("m")
    )
    marks = marks.select("doc_id", F.col("m.marks").alias("mark"), F.col("m.places").alias("place"))
    shared = store(
        marks.groupBy("mark")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last"))
        .where("first.doc_id < last")
        .select("mark", F.col("first.doc_id").alias("source"), F.col("first.place").alias("block")),
        "shared-marks",
    )

    def cut_blocks(batches):
        for part in parts(batches, "text"):
            of, numbers, cut = [], [], []
            for i, (text, blocks) in enumerate(zip(utf8(part, "text"), part.column("blocks").to_pylist())):
                words = text.split()
                cut += [b" ".join(words[b * stride : b * stride + length]) for b in blocks]
                numbers += blocks
                of += [i] * len(blocks)
            yield pa.RecordBatch.from_arrays(
                [part.column("source").take(pa.array(of, pa.int64())), pa.array(numbers, pa.int64()), pa.array(cut, pa.binary())],
                names=["source", "block", "words"],
            )

    sources = shared.groupBy("source").agg(F.collect_set("block").alias("blocks"))
    reference = texts.withColumnRenamed("doc_id", "source").join(sources, "source")
    reference = store(reference.mapInArrow(cut_blocks, f"source {id_type}, block long, words binary"), "reference-blocks")

    met = store(marks.select("doc_id", "mark").join(shared, "mark"), "documents-of-marks")
    own = F.when(F.col("source") == F.col("doc_id"), F.col("block")).otherwise(-1)
    around = met.groupBy("doc_id").agg(F.collect_list(F.struct("mark", own.alias("own"))).alias("around"))
    given = (
        met.where("source < doc_id")
        .select("doc_id", "source", "block")
        .distinct()
        .join(reference, ["source", "block"])
        .groupBy("doc_id")
        .agg(F.collect_list("words").alias("given"))
    )

    def unsettled_windows(words, around, factors):
        """Where windows with a shared mark start that lie in no factor and not in the mark's own block."""
        known, own = (around.field(f).to_numpy() for f in ("mark", "own"))
        order = np.argsort(known)
        known, own = known[order], own[order]
        chosen = chosen_blocks(words, size).view(np.int64)
        at = np.minimum(np.searchsorted(known, chosen), len(known) - 1)
        into = np.arange(len(chosen)) - own[at] * stride
        left = (known[at] == chosen) & ((own[at] < 0) | (into < 0) | (into > length - size))
        for start, end in factors:
            left[start : end - size + 1] = False
        return np.flatnonzero(left)

    def parse(batches):
        for part in parts(batches, "text"):
            of, starts, ends, hashes = [], [], [], []
            for i, (text, given) in enumerate(zip(utf8(part, "text"), part.column("given"))):
                words = word_hashes(text)
                factors = longest_factors(words, reference_words(given.as_py() or []), size)
                rest = unsettled_windows(words, part.column("around")[i].values, factors)
                of.append(np.full(len(factors) + len(rest), i))
                starts += [np.array([f[0] for f in factors], np.int64), rest]
                ends += [np.array([f[1] for f in factors], np.int64), rest + size]
                hashes += [np.zeros((len(factors), 2), np.int64), windows(words, size)[rest]]
            if of:
                both = np.concatenate(hashes)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(np.concatenate(of)))]
                    + [pa.array(x) for x in (np.concatenate(starts), np.concatenate(ends), both[:, 0], both[:, 1])],
                    names=["doc_id", "start", "end", "h1", "h2"],
                )

    parsed = store(
        texts.join(around, "doc_id")
        .join(given, "doc_id", "left")
        .mapInArrow(parse, f"doc_id {id_type}, start long, end long, h1 long, h2 long"),
        "factors",
    )
    unsettled = parsed.where("h1 != 0 OR h2 != 0")
    repeated = store(
        unsettled.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"),
        "repeated-windows",
    )
    ranges = (
        parsed.where("h1 = 0 AND h2 = 0")
        .select("doc_id", "start", "end")
        .unionByName(unsettled.join(repeated, ["h1", "h2"]).where("doc_id > first").select("doc_id", "start", "end"))
        .unionByName(
            long_ones.join(originals, ["whole", "doc_id"], "left_anti").select(
                "doc_id", F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    )
    found = add_columns(
        described.select("doc_id", "n_words").join(ranges, "doc_id", "left"),
        lambda batch: [pa.array([joined(r) for r in batch.column("ranges")], FACTOR_LIST)],
        "factors array<struct<start: long, end: long>>",
    ).drop("ranges")
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "factors")]
    return docs.select(*kept).join(found, "doc_id").select(*kept, "n_words", "factors")


def joined(ranges: pa.ListScalar) -> list[dict[str, int]]:
    """Sorted ranges, with those that touch or overlap made one; null has none."""
    if not ranges.is_valid or not len(ranges):
        return []
    start, end = (ranges.values.field(f).to_numpy() for f in ("start", "end"))
    reach = np.maximum.accumulate(end)
    cut = np.flatnonzero(start[1:] > reach[:-1])
    firsts, lasts = np.append(0, cut + 1), np.append(cut, len(start) - 1)
    return [{"start": int(a), "end": int(b)} for a, b in zip(start[firsts], reach[lasts])]


def without_factors(parsed: DataFrame) -> DataFrame:
    """The documents without their factors: words that are left, joined by one space, and ``n_removed``."""

    def cut(batch):
        texts, removed = [], []
        for text, factors in zip(utf8(batch, "text"), batch.column("factors").to_pylist()):
            words = text.split()
            before = len(words)
            for f in reversed(factors):
                del words[f["start"] : f["end"]]
            texts.append(b" ".join(words))
            removed.append(before - len(words))
        return [pa.array(texts, pa.binary()).cast(pa.string()), removed]

    return add_columns(parsed, cut, "text string, n_removed long", "text")

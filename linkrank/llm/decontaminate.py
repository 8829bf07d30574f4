"""Benchmark decontamination: find passages of test items in documents.

A test item is split into windows of consecutive words, and all windows are
searched at once by the Wu-Manber method: a table over blocks of bytes says how
far the search may skip after each block; where it may not skip, the block's
bucket names the windows that could end there, and comparing bytes decides.
The search runs over many documents and many places of each at the same time.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import add_columns, store, utf8

#: Digits, a-z and all bytes of non-ASCII characters are parts of words.
WORDS = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32
    for b in range(256)
)
FOUND = "hits array<struct<start: long, end: long>>, items array<string>"
BLOCK = 8
TABLE_BITS = 18


def normal_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array as `` word word ... word \\n``.

    Also where each text starts in it (one more entry than texts), and how many
    words it has.
    """
    words = [text.translate(WORDS).split() for text in texts]
    lines = [b" " + b" ".join(w) + b" \n" if w else b"\n" for w in words]
    starts = np.append(0, np.cumsum([len(line) for line in lines], dtype=np.int64))
    return np.frombuffer(b"".join(lines), np.uint8), starts, np.array([len(w) for w in words], np.int64)


class Windows:
    """Word windows of test items, by position in their joined text."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.text, starts, counts = normal_words([text for _, text in items])
        self.names = [name for name, _ in items]
        spaces = np.flatnonzero(self.text == 32)
        first = np.cumsum(counts + (counts > 0)) - counts - (counts > 0)  # each item's first space
        windows = np.where(counts > 0, np.maximum(counts - size, 0) + 1, 0)
        self.item = np.repeat(np.arange(len(items)), windows)
        at = first[self.item] + np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.words = np.minimum(counts[self.item], size)
        self.start, self.end = spaces[at], spaces[at + self.words] + 1


def block_hash(text: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """A table entry for the ``width`` bytes before each end."""
    eight = np.ndarray((max(0, len(text) - 7),), "<u8", text, strides=(1,))
    return ((eight[ends - width] << np.uint64(64 - 8 * width)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


class WuManber:
    """Search for the given windows; all have at least ``shortest`` bytes."""

    def __init__(self, windows: Windows, chosen: np.ndarray):
        self.windows = windows
        self.shortest = int((windows.end - windows.start)[chosen].min())
        self.width = min(BLOCK, self.shortest)
        padded = np.append(windows.text, np.zeros(8, np.uint8))
        self.skip = np.full(1 << TABLE_BITS, self.shortest - self.width + 1, np.int64)
        for end in range(self.width, self.shortest + 1):
            blocks = block_hash(padded, windows.start[chosen] + end, self.width)
            np.minimum.at(self.skip, blocks, self.shortest - end)
        order = np.argsort(blocks, kind="stable")
        self.bucket, self.member = blocks[order], chosen[order]
        self.head = self.first_bytes(padded, windows.start[self.member])

    def first_bytes(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return block_hash(text, starts + self.width, self.width)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows found in ``text`` (which ends in 8 spare bytes) and where they start."""
        last = len(text) - 8
        step = 8 * int(self.skip.max())
        at = np.arange(self.shortest, last + 1, step)
        stop = np.minimum(at + step, last + 1)
        ends, blocks = [], []
        while len(at):
            block = block_hash(text, at, self.width)
            skip = self.skip[block]
            ends.append(at[skip == 0])
            blocks.append(block[skip == 0])
            at = at + np.maximum(skip, 1)
            at, stop = at[at < stop], stop[at < stop]
        ends, blocks = np.concatenate([*ends, at]), np.concatenate([*blocks, np.zeros(0, np.uint64)])
        low = np.searchsorted(self.bucket, blocks, "left")
        n = np.searchsorted(self.bucket, blocks, "right") - low
        start = np.repeat(ends - self.shortest, n)
        entry = np.arange(len(start)) + np.repeat(low - (np.cumsum(n) - n), n)
        like = self.head[entry] == self.first_bytes(text, start)
        start, window = start[like], self.member[entry[like]]
        data, items = text.data, self.windows.text.data
        a, b = self.windows.start[window].tolist(), self.windows.end[window].tolist()
        same = [data[s : s + y - x] == items[x:y] for s, x, y in zip(start.tolist(), a, b)]
        return window[same], start[same]


class Searcher:
    """Finds all windows, short ones apart so that they don't shorten the skips of the others."""

    def __init__(self, windows: Windows):
        size = np.minimum(np.log2(np.maximum(windows.end - windows.start, 1)).astype(int), 5)
        self.windows = windows
        self.searches = [WuManber(windows, np.flatnonzero(size == s)) for s in np.unique(size)]

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, dict[int, tuple[list[list[int]], set[str]]]]:
        """Word counts, and for texts with windows: the hit ranges of words and the items' names."""
        text, starts, counts = normal_words(texts)
        padded = np.append(text, np.zeros(8, np.uint8))
        spaces = np.flatnonzero(text == 32)
        found: dict[int, tuple[list[list[int]], set[str]]] = defaultdict(lambda: ([], set()))
        hits = [search.find(padded) for search in self.searches]
        window = np.concatenate([w for w, _ in hits] or [np.zeros(0, int)]).astype(int)
        start = np.concatenate([s for _, s in hits] or [np.zeros(0, int)]).astype(int)
        order = np.argsort(start, kind="stable")
        window, start = window[order], start[order]
        doc = np.searchsorted(starts, start, "right") - 1
        word = np.searchsorted(spaces, start) - np.searchsorted(spaces, starts[doc])
        for d, w, n, item in zip(
            doc.tolist(), word.tolist(), self.windows.words[window].tolist(), self.windows.item[window].tolist()
        ):
            ranges, items = found[d]
            items.add(self.windows.names[item])
            if ranges and w <= ranges[-1][1]:
                ranges[-1][1] = max(ranges[-1][1], w + n)
            else:
                ranges.append([w, w + n])
        return counts, found


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """``docs`` plus ``n_words``, ``hits`` and ``items``.

    ``hits`` lists the ranges ``start`` to ``end`` (exclusive, counted in words)
    that windows of test items cover; ``items`` lists the ``item_id`` of those
    windows as sorted strings.  An item of fewer than ``window`` words is one
    window; null and wordless texts have none.  An item without an id is named
    ``null``.  Test items are searched in blocks of about ``block_bytes`` of
    text, one pass over the documents each, so any number of them is allowed.  With
    several blocks, the documents are written once, and each pass only adds what
    it found.
    """
    spark = docs.sparkSession
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))

    def searched(rows: DataFrame, block: int) -> DataFrame:
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Windows([(r[0], (r[1] or "").encode()) for r in chosen], window))
        searcher: list[Searcher] = []

        def search(batch):
            if not searcher:
                searcher.append(Searcher(shared.value))
            counts, found = searcher[0](utf8(batch, "text"))
            n = len(counts)
            hits = [[{"start": a, "end": b} for a, b in found[i][0]] if i in found else [] for i in range(n)]
            names = [sorted(found[i][1]) if i in found else [] for i in range(n)]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return [counts, pa.array(hits, kind), pa.array(names, pa.list_(pa.string()))]

        return add_columns(rows, search, f"n_words long, {FOUND}", "text")

    if blocks == 1:
        return searched(docs, 0)
    own = [c for c in docs.columns if c.lower() not in ("n_words", "hits", "items")]
    rows = store(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*own).alias("doc")), "searched")
    texts = rows.select("row", "doc.text")
    passes = [store(searched(texts, block).drop("text"), "found-passages") for block in range(blocks)]
    counts = passes[0].select("row", "n_words")
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)

    def join(batches):
        for batch in batches:
            hits = [merged([[h["start"], h["end"]] for part in row for h in part]) for row in batch.column("hits").to_pylist()]
            names = [sorted({x for part in row for x in part}) for row in batch.column("items").to_pylist()]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            hits = pa.array([[{"start": a, "end": b} for a, b in r] for r in hits], kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), hits, pa.array(names, pa.list_(pa.string()))], names=["row", "hits", "items"]
            )

    lists = found.where(F.size("items") > 0).groupBy("row")
    lists = lists.agg(F.collect_list("hits").alias("hits"), F.collect_list("items").alias("items"))
    whole = store(lists.mapInArrow(join, f"row long, {FOUND}"), "found-passages")
    none = lambda name: F.coalesce(name, F.array().cast(whole.schema[name].dataType)).alias(name)
    return rows.join(counts, "row").join(whole, "row", "left").select("doc.*", "n_words", none("hits"), none("items"))


def merged(ranges: list[list[int]]) -> list[list[int]]:
    """Sorted ranges in which those that touch are one."""
    out: list[list[int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out

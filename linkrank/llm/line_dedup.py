"""Line dedup that can be undone: reference counts of lines behind cuckoo filters.

A :class:`LineIndex` counts, for every line key, the documents that hold it.
The counts are exact and additive, so inserting documents and deleting them
again leaves the index as it was.  Keys that reach the threshold are
*repeated*; each shard of the key space has a cuckoo filter of its repeated
keys, which, unlike a Bloom filter, can forget a key when deletions take it
below the threshold.

Cleaning tests a document's lines against the filters inside the scan, where
most lines end.  The rest are confirmed by a join with the exact counts, so a
false positive of a filter never drops a line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.batches import add_columns, parts, store, utf8

SPACE = b" \t\n\x0b\x0c\r"
SLOTS = 4
KICKS = 200


def line_keys(text: bytes) -> list[bytes | None]:
    """A 128-bit key for each line: without outer white space, A-Z lower-cased; None if blank."""
    stripped = [line.strip(SPACE) for line in text.lower().split(b"\n")]
    return [xxhash.xxh3_128_digest(line) if line else None for line in stripped]


class CuckooFilter:
    """16-bit fingerprints of keys in buckets; every key may lie in two buckets.

    A full filter widens its buckets by four slots, so an insert never fails.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for about ``keys`` keys."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / SLOTS / 0.9))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    def places(self, keys):
        """The fingerprint (never 0) and both buckets of unsigned 64-bit keys."""
        mark = keys >> 48
        mark = mark + (mark == 0)
        one = keys & (len(self.table) - 1)
        return mark, one, self.other(one, mark)

    def other(self, bucket, mark):
        return bucket ^ ((mark * 0x5BD1E995) & (len(self.table) - 1))

    def insert(self, key: int) -> None:
        mark, bucket, two = self.places(key)
        for kick in range(KICKS):
            for at in (bucket, two):
                free = np.flatnonzero(self.table[at] == 0)
                if len(free):
                    self.table[at, free[0]] = mark
                    return
            slot = kick % self.table.shape[1]
            mark, self.table[two, slot] = int(self.table[two, slot]), mark
            bucket, two = two, self.other(two, mark)
        self.table = np.hstack([self.table, np.zeros((len(self.table), SLOTS), np.uint16)])
        self.table[two, -SLOTS] = mark

    def delete(self, key: int) -> None:
        """Forget one key; it must have been inserted."""
        mark, one, two = self.places(key)
        for at in (one, two):
            held = np.flatnonzero(self.table[at] == mark)
            if len(held):
                self.table[at, held[0]] = 0
                return

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """For each key, False if it is surely not in the filter."""
        mark, one, two = self.places(keys)
        mark = mark.astype(np.uint16)[:, None]
        return ((self.table[one] == mark) | (self.table[two] == mark)).any(axis=1)


def halves(keys: list[bytes], shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each 128-bit key, from its first half, and the second half as a number."""
    both = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
    return (both[:, 0] % shards).astype(np.int32), both[:, 1]


@dataclass(frozen=True)
class LineIndex:
    """Line counts (``shard, key, was, n``) and filters (``shard, width, data``), as written tables."""

    counts: DataFrame
    filters: DataFrame
    least: int
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, least: int = 10, shards: int = 64) -> LineIndex:
        """An index that calls a line repeated from ``least`` documents on.

        Choose ``shards`` so that a shard has up to about a million repeated
        lines; one task updates the filter of a shard.
        """
        return cls(
            spark.createDataFrame([], "shard int, key binary, was long, n long"),
            spark.createDataFrame([], "shard int, width int, data binary"),
            least,
            shards,
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with the lines of ``docs`` added."""
        return self._changed(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """The index without the lines of ``docs``, which must have been inserted."""
        return self._changed(docs, -1)

    def _changed(self, docs: DataFrame, sign: int) -> LineIndex:
        least, shards = self.least, self.shards

        def distinct_keys(batches):
            for part in parts(batches, "text"):
                keys = [k for text in utf8(part, "text") for k in set(line_keys(text)) if k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves(keys, shards)[0]), pa.array(keys, pa.binary())], names=["shard", "key"]
                )

        none = F.lit(0).cast("long")
        change = (
            docs.select("text")
            .mapInArrow(distinct_keys, "shard int, key binary")
            .groupBy("shard", "key")
            .agg((F.count(F.lit(1)) * sign).alias("change"))
            .withColumn("was", none)
        )
        counts = store(
            self.counts.select("shard", "key", F.col("n").alias("was"), none.alias("change"))
            .unionByName(change)
            .groupBy("shard", "key")
            .agg(F.sum("was").alias("was"), (F.sum("was") + F.sum("change")).alias("n"))
            .where("was != 0 or n != 0"),
            "line-counts",
        )
        crossed = counts.where((F.col("was") >= least) != (F.col("n") >= least))

        def update(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
            if len(old):
                table = np.frombuffer(old.data[0], np.uint16).reshape(-1, int(old.width[0]))
                held = CuckooFilter(table.copy())
            else:
                held = CuckooFilter.sized(len(new))
            for key, n in zip(halves(list(new.key), shards)[1].tolist(), new.n):
                (held.insert if n >= least else held.delete)(key)
            shard = (old if len(old) else new).shard[0]
            return pd.DataFrame(
                {"shard": [shard], "width": [held.table.shape[1]], "data": [held.table.tobytes()]}
            )

        filters = (
            self.filters.groupBy("shard")
            .cogroup(crossed.groupBy("shard"))
            .applyInPandas(update, "shard int, width int, data binary")
        )
        return LineIndex(counts, store(filters, "line-filters"), least, shards)

    def clean(self, docs: DataFrame, filter_bytes: int = 64 << 20) -> DataFrame:
        """``docs`` without repeated lines, plus ``n_lines`` (before) and ``n_dropped``.

        ``doc_id`` must be unique and not null.  Null text is one empty line and
        comes back empty; blank lines always stay.  Filters of up to
        ``filter_bytes`` go to every task; lines of any further shards are
        looked up in the exact counts right away.
        """
        sizes = self.filters.select("shard", F.octet_length("data").alias("n")).orderBy("shard").collect()
        ends = np.cumsum([r.n for r in sizes])
        loaded = [r.shard for r, end in zip(sizes, ends) if end <= filter_bytes]
        tables = {
            r.shard: np.frombuffer(r.data, np.uint16).reshape(-1, r.width)
            for r in self.filters.where(F.col("shard").isin(loaded)).collect()
        }
        others = {r.shard for r in sizes} - set(loaded)
        shared, shards = docs.sparkSession.sparkContext.broadcast(tables), self.shards

        def suspects(batches):
            filters = {shard: CuckooFilter(table) for shard, table in shared.value.items()}
            for part in parts(batches, "text"):
                found = [list(set(line_keys(text)) - {None}) for text in utf8(part, "text")]
                keys = [k for ks in found for k in ks]
                doc = np.repeat(np.arange(len(found)), [len(ks) for ks in found])
                shard, number = halves(keys, shards)
                maybe = np.isin(shard, list(others))
                for s, held in filters.items():
                    at = np.flatnonzero(shard == s)
                    maybe[at] = held.holds(number[at])
                at = np.flatnonzero(maybe)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc[at])), pa.array([keys[i] for i in at], pa.binary())],
                    names=["doc_id", "key"],
                )

        id_type = docs.schema["doc_id"].dataType.simpleString()
        repeated = self.counts.where(F.col("n") >= self.least).select("key")
        drops = (
            docs.select("doc_id", "text")
            .mapInArrow(suspects, f"doc_id {id_type}, key binary")
            .join(repeated, "key")
            .groupBy("doc_id")
            .agg(F.collect_list("key").alias("_drop"))
        )

        def drop(batch):
            texts, n_lines, n_dropped = [], [], []
            for text, keys in zip(utf8(batch, "text"), batch.column("_drop").to_pylist()):
                lines = text.split(b"\n")
                n_lines.append(len(lines))
                if keys:
                    gone = set(keys)
                    lines = [line for line, key in zip(lines, line_keys(text)) if key not in gone]
                    text = b"\n".join(lines)
                texts.append(text)
                n_dropped.append(n_lines[-1] - len(lines))
            return [pa.array(texts, pa.binary()).cast(pa.string()), n_lines, n_dropped]

        cleaned = add_columns(
            docs.join(drops, "doc_id", "left"), drop, "text string, n_lines long, n_dropped long", "text"
        )
        return cleaned.select(*[c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")

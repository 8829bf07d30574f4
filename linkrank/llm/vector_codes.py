"""Short codes for vectors: each part of a vector names the nearest entry of a small codebook.

Components become whole numbers, so codes, errors and codebooks are exact and
don't depend on how rows are spread over tasks.  The codebooks are learned on
all vectors by Lloyd's method: assign every part to its nearest entry, move
every entry to the mean of its parts, repeat.

Later rounds don't measure everything again.  The state of a vector holds the
entry and the squared distance of each of its parts.  If that entry hasn't
moved, the distance still holds, and only entries that have moved can be nearer
now.  Parts of a moved entry are compared with the whole codebook.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.batches import store

#: Numbers up to this size leave room for the sum of 64 squared differences in 64 bits.
LARGEST = 1 << 27


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(vec_id, embedding)`` and the codebooks they refer to.

    Returns the other columns of ``vectors`` with ``code`` (binary: one byte for
    each part, the number of its entry) and ``error`` (long: the squared distance
    between the vector and its entries, in units of ``1 / scale``), and an array
    of ``parts`` x ``entries`` x width.  A component ``x`` counts as
    ``floor(scale * x)``.  The first codebooks are the vectors with the smallest
    ids; with fewer vectors than ``entries``, codebooks are shorter.

    Vectors that are null or empty, hold a null or non-finite component or one
    beyond ``LARGEST / scale``, or differ in length from most others are left out.
    Repeated rows get a code each.  An empty table gives no rows and no entries.
    Columns of ``vectors`` named like a result are replaced by it.
    """
    others = [c for c in vectors.columns if c != "embedding"]
    state = _whole_numbers(vectors.select(F.struct(*others).alias("row"), "embedding"), scale).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    sizes = state.groupBy(F.octet_length("cells")).count().orderBy(F.desc("count"), F.desc("octet_length(cells)"))
    width = (sizes.first() or [0])[0] // 4
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    usual = state.where(F.octet_length("cells") == 4 * width)
    first = usual.orderBy(F.col("row.vec_id").asc_nulls_last(), "cells").limit(entries).select("cells").collect()
    books = _matrix([r.cells for r in first], parts).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], bool)
    usual = usual.withColumns({"code": F.lit(b"\0" * parts), "gaps": F.lit(b"\0" * 8 * parts)})
    for _ in range(rounds if len(first) else 0):
        coded = _each_batch(usual, _assigning(books, moved)).persist(StorageLevel.MEMORY_AND_DISK)
        means = _means(coded, books)
        state.unpersist()
        state = usual = coded
        moved, books = (means != books).any(axis=2), means
    own = [c for c in others if c.lower() not in ("code", "error")]
    final = _each_batch(usual, _assigning(books, moved))
    result = store(final.select(*[F.col("row")[c].alias(c) for c in own], "code", "error"), "vector-codes")
    state.unpersist()
    return result, books


def _whole_numbers(rows: DataFrame, scale: int) -> DataFrame:
    """``row, cells``: each usable vector as little-endian 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
            ends = np.cumsum(sizes)
            values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
            unusable = np.append(0, np.cumsum(~(np.abs(values) < LARGEST)))
            good = (sizes > 0) & (unusable[ends] == unusable[ends - sizes])
            data = np.nan_to_num(values).clip(-LARGEST, LARGEST).astype("<i4").tobytes()
            cells = [data[4 * (e - n) : 4 * e] for e, n in zip(ends[good].tolist(), sizes[good].tolist())]
            row = batch.column("row").filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([row, pa.array(cells, pa.binary())], names=["row", "cells"])

    fields = [rows.schema["row"], T.StructField("cells", T.BinaryType())]
    return rows.mapInArrow(run, T.StructType(fields))


def _matrix(cells: list[bytes], parts: int) -> np.ndarray:
    """Vectors x parts x width."""
    numbers = np.frombuffer(b"".join(cells), "<i4").astype(np.int64)
    return numbers.reshape(len(cells), parts, -1) if cells else numbers.reshape(0, parts, 0)


def _each_batch(state: DataFrame, assign: Callable) -> DataFrame:
    """``state`` with new ``code``, ``gaps`` and ``error``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cells, code, gaps = (batch.column(c).to_pylist() for c in ("cells", "code", "gaps"))
            entry, gap = assign(
                _matrix(cells, len(code[0])),
                np.frombuffer(b"".join(code), np.uint8).reshape(len(code), -1),
                np.frombuffer(b"".join(gaps), "<i8").reshape(len(code), -1),
            )
            binary = lambda array: pa.array([r.tobytes() for r in array], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("cells"), binary(entry), binary(gap), pa.array(gap.sum(axis=1))],
                names=["row", "cells", "code", "gaps", "error"],
            )

    new = [T.StructField(c, T.BinaryType()) for c in ("cells", "code", "gaps")]
    return state.select("row", "cells", "code", "gaps").mapInArrow(
        run, T.StructType([state.schema["row"], *new, T.StructField("error", T.LongType())])
    )


def _assigning(books: np.ndarray, moved: np.ndarray) -> Callable:
    return lambda cells, entry, gap: nearest_entries(cells, books, moved, entry, gap)


def nearest_entries(
    cells: np.ndarray, books: np.ndarray, moved: np.ndarray, entry: np.ndarray, gap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; of equal ones the first.

    ``entry`` and ``gap`` are those before the entries marked in ``moved`` moved.
    """
    entry, gap = entry.copy(), gap.copy()
    for part, book in enumerate(books):
        chosen, best, own = entry[:, part], gap[:, part], cells[:, part]
        anew = moved[part][chosen]
        best[anew] = np.iinfo(np.int64).max
        lost = np.flatnonzero(anew)
        for number, values in enumerate(book):
            # An entry that stayed can only be news to parts that lost theirs.
            rows = slice(None) if moved[part, number] else lost
            distance = np.square(own[rows] - values).sum(axis=1)
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (number < chosen[rows]))
            best[rows] = np.where(nearer, distance, best[rows])
            chosen[rows] = np.where(nearer, number, chosen[rows])
    return entry, gap


def _means(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry at the rounded-down mean of its parts; unused ones stay.

    Tasks send sums per entry, so what reaches the driver is as large as the codebooks.
    """
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            cells = _matrix(batch.column("cells").to_pylist(), parts)
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
            for part in range(parts):
                np.add.at(sums[part, :, :width], code[:, part], cells[:, part])
                sums[part, :, width] += np.bincount(code[:, part], minlength=entries)
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], names=["place", "total"])

    sums = np.zeros((parts, entries, width + 1), np.int64)
    found = coded.select("cells", "code").mapInArrow(run, "place long, total long")
    for place, total in found.groupBy("place").agg(F.sum("total")).collect():
        sums.ravel()[place] = total
    used = sums[..., width:]
    return np.where(used > 0, sums[..., :width] // np.maximum(used, 1), books)

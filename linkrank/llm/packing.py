"""Best-fit packing: token pieces of documents into sequences of fixed capacity.

Lengths are whole numbers up to the capacity, so the corpus is described
exactly by how many pieces have each length.  The packing is planned on that
table, whose size does not depend on the corpus, and then carried out on the
pieces in parallel:

1. *Linear grouping*: large lengths, longest first, are cut into groups of
   equally many pieces, and each is rounded up to the longest of its group.
2. *Configurations*: with so few sizes, the best mix of ways to fill a
   sequence is a small linear program, solved by column generation.
3. *Substitution*: real pieces take the places of the rounded ones.
4. *Best fit*: pieces left over and all small ones, longest first, go into
   the fullest sequence that still has room.
"""

from __future__ import annotations

import base64
import os
from array import array
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import add_columns, parts
from linkrank.llm.numbering import number_within

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text may hold this mark, which is one token then, numbered after those of the vocabulary.
MARK = "<|endoftext|>"
#: White space before a space, where the split pattern looks beyond the next word, and the mark.
LOOSE = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}] |<\|endoftext\|>"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(i) for t, i in (line.split() for line in lines if line.strip())}


class WordEncoder:
    """Encodes batches of texts, each distinct space-separated word once.

    A byte-pair token never crosses the border before a space that follows a
    non-space, so such words are encoded alone.  Texts with white space before
    a space and those with a ``MARK`` are encoded whole.
    """

    def __init__(self, ranks: dict[bytes, int]):
        marks = {MARK: max(ranks.values(), default=-1) + 1}
        encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=marks)
        self.encode = encoding.encode_ordinary
        self.encode_whole = lambda text: encoding.encode(text, allowed_special="all")

    def __call__(self, texts: pa.Array, end: int | None = None, step: int = 500):
        """Yield the ids of ``step`` texts at a time, and where each text's ids begin.

        There is one more border than texts.  ``end``, if given, follows every text.
        """
        texts = pc.fill_null(texts, "")
        loose = pc.match_substring_regex(texts, LOOSE)
        words = pc.split_pattern(pc.if_else(loose, "", texts), " ")
        coded = words.flatten().dictionary_encode()
        ids, sizes = array("I"), array("q")

        def add(text: str, encode=self.encode) -> None:
            found = encode(text)
            ids.extend(found)
            sizes.append(len(found))

        for word in coded.dictionary.to_pylist():
            add(" " + word)
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        borders = words.offsets.to_numpy().astype(np.int64) - words.offsets[0].as_py()
        firsts = coded.dictionary.take(pa.array(codes[borders[:-1]]))
        # A first word has no space before it; a loose text is one word.
        for i, text in enumerate(pc.if_else(loose, texts, firsts).to_pylist()):
            codes[borders[i]] = len(sizes)
            add(text, self.encode_whole if MARK in text else self.encode)
        known, size = np.frombuffer(ids, np.uint32), np.frombuffer(sizes, np.int64)
        begins = np.cumsum(size) - size
        for at in range(0, len(texts), step):
            edge = borders[at : at + step + 1]
            word = codes[edge[0] : edge[-1]]
            n = size[word]
            ends = np.append(0, np.cumsum(n))
            out = known[np.arange(ends[-1]) + np.repeat(begins[word] - ends[:-1], n)]
            edge = ends[edge - edge[0]]
            if end is not None:
                out = np.insert(out, edge[1:], np.uint32(end))
                edge = edge + np.arange(len(edge))
            yield out, edge


def token_pieces(
    docs: DataFrame, ranks: dict[bytes, int], capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode documents and cut the long ones.

    Returns ``doc_id, piece, start, length, ids``: ``ids`` holds the piece's
    token ids as little-endian unsigned 32-bit numbers and ``start`` counts the
    document's ids before it.  Every text ends with ``end_id``; a null or empty
    text is that id alone.  Only documents of more than ``capacity`` ids are
    cut, into pieces of ``capacity``; the first may be shorter.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        encoder = WordEncoder(vocabulary.value)
        for part in parts(batches, "text"):
            row = 0
            for ids, borders in encoder(part.column("text"), end_id):
                data, length = ids.tobytes(), np.diff(borders)
                pieces = -(-length // capacity)
                first = length - (pieces - 1) * capacity
                doc = np.repeat(np.arange(len(length)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
                size = np.where(piece == 0, first[doc], capacity)
                at_byte = (borders[doc] + start) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(row + doc)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(size, pa.int64()),
                        pa.array([data[a:b] for a, b in zip(at_byte, at_byte + size * 4)], pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )
                row += len(length)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which mix of ``sizes``, to cover most of ``demand`` in few sequences.

    Solves the linear program over all mixes that fit (columns are priced by a
    knapsack over the capacity) and rounds its solution down.
    """
    k, size = len(sizes), np.array(sizes)
    basis = np.diag((capacity // size).astype(float))
    need = np.array(demand, float)
    for _ in range(50 * k):
        inverse = np.linalg.inv(basis)
        value = inverse.sum(axis=0)
        best = np.zeros(capacity + 1)
        take = np.full(capacity + 1, -1)
        for room in range(int(size.min()), capacity + 1):
            fits = np.where(size <= room, best[np.maximum(room - size, 0)] + value, -1.0)
            i = int(fits.argmax())
            best[room], take[room] = (fits[i], i) if fits[i] > best[room - 1] else (best[room - 1], -1)
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(k), capacity
        while room > 0:
            if take[room] < 0:
                room -= 1
            else:
                column[take[room]] += 1
                room -= sizes[take[room]]
        change, amount = inverse @ column, inverse @ need
        ratio = np.where(change > 1e-9, np.maximum(amount, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    times = np.floor(np.linalg.solve(basis, need) + 1e-6).astype(int)
    return [(basis[:, i].astype(int), int(n)) for i, n in enumerate(times) if n > 0]


def plan(counts: dict[int, int], capacity: int, groups: int = 8, large: float = 0.4) -> np.ndarray:
    """Plan the packing of ``counts[length]`` pieces of each length.

    Returns rows ``(length, first, number, sequence, each, offset)``: the pieces
    of that length with ranks from ``first`` lie ``each`` to a sequence, from
    ``sequence`` and ``offset`` on.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    used = dict.fromkeys(left, 0)
    rows: list[tuple[int, ...]] = []
    runs: list[tuple[int, int, int]] = []  # first sequence, number of sequences, tokens in each
    made = 0

    def put(length: int, sequence: int, bins: int, each: int, offset: int) -> None:
        rows.append((length, used[length], bins * each, sequence, each, offset))
        used[length] += bins * each
        left[length] -= bins * each

    big = sorted((n for n in left if n > capacity * large), reverse=True)
    total = sum(left[n] for n in big)
    members: list[list[list[int]]] = []  # per group: [length, pieces], longest first
    share, room = -(-total // groups) if total else 0, 0
    for n in big:
        count = left[n]
        while count:
            if not room:
                members.append([])
                room = share
            step = min(count, room)
            members[-1].append([n, step])
            count, room = count - step, room - step
    same: dict[int, list[list[int]]] = {}  # groups with the same longest length are one size
    for group in members:
        same.setdefault(group[0][0], []).extend(group)
    sizes = sorted(same, reverse=True)
    if sizes:
        demand = [sum(c for _, c in same[s]) for s in sizes]
        for mix, times in configurations(sizes, demand, capacity):
            open_runs = [(made, times, 0)]
            made += times
            for size, copies in zip(sizes, mix):
                for _ in range(copies):
                    after = []
                    for sequence, bins, full in open_runs:
                        while bins and same[size]:
                            length, count = same[size][0]
                            step = min(bins, count)
                            put(length, sequence, step, 1, full)
                            after.append((sequence, step, full + length))
                            sequence, bins = sequence + step, bins - step
                            same[size][0][1] -= step
                            if not same[size][0][1]:
                                same[size].pop(0)
                        if bins:
                            after.append((sequence, bins, full))
                    open_runs = after
            runs += open_runs

    by_room: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []

    def free(sequence: int, bins: int, space: int) -> None:
        if bins and space:
            if space not in by_room:
                by_room[space] = []
                insort(rooms, space)
            by_room[space].append((sequence, bins))

    for sequence, bins, full in runs:
        free(sequence, bins, capacity - full)
    for length in sorted(left, reverse=True):
        while left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                bins = -(-left[length] // (capacity // length))
                free(made, bins, capacity)
                made += bins
                continue
            space = rooms[at]
            sequence, bins = by_room[space].pop()
            if not by_room[space]:
                del by_room[space], rooms[at]
            each = min(space // length, left[length])
            step = min(bins, left[length] // each)
            put(length, sequence, step, each, capacity - space)
            free(sequence, step, space - each * length)
            free(sequence + step, bins - step, space)
    return np.array(rows, np.int64).reshape(-1, 6)


def pack(pieces: DataFrame, capacity: int = 2048, groups: int = 8) -> DataFrame:
    """Place every piece: ``pieces`` plus ``sequence_id`` and ``offset``.

    ``length`` must lie between 1 and ``capacity``.  Sequences are filled
    without gaps from offset 0.  Only the number of pieces of each length, at
    most ``capacity`` rows, passes through the driver.
    """
    numbered = number_within(pieces, "length", "_rank")
    counts = {r[0]: r[1] for r in numbered.groupBy("length").count().collect()}
    rows = plan(counts, capacity, groups)
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast(rows)

    def place(batch):
        table = shared.value
        length = batch.column("length").to_numpy()
        rank = batch.column("_rank").to_numpy()
        starts = (table[:, 0] << 48) + table[:, 1]
        row = table[np.searchsorted(starts, (length << 48) + rank, side="right") - 1]
        ahead = rank - row[:, 1]
        return [row[:, 3] + ahead // row[:, 4], row[:, 5] + ahead % row[:, 4] * length]

    return add_columns(numbered, place, "sequence_id long, offset long").drop("_rank")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id, doc_ids, ids``, pieces joined in order of offset."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"),
    )


def default_ranks() -> dict[bytes, int]:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

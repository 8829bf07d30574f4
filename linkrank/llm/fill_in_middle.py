"""Fill-in-the-middle examples: texts cut twice, with the middle moved to the end.

A model that reads such texts learns to write what belongs between a prefix and
a suffix.  Cuts fall between units: runs of letters ``A-Z a-z``, and every other
character alone.  So a cut never splits an English word.

Where a cut falls depends on how many units a text has.  Corpora repeat
themselves, so units are counted chunk by chunk, and each distinct chunk once:

* A rolling hash of the last bytes decides where chunks end, so the same passage
  is cut into the same chunks wherever it occurs.
* What is known of a chunk is kept under its whole content: its number of units,
  and whether it begins and ends with a letter.
* Two neighbours share a unit if one ends and the other begins with a letter.
  With that, chunk counts add up to those of the text, and only the chunk that
  holds a cut is looked into.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import add_columns, utf8

MARKS = (b"<P>", b"<S>", b"<M>")
WINDOW = 16
#: One in 512 places ends a chunk.
SHARE = np.uint32(1 << 23)
GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
IS_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
IS_START = np.array([b & 0xC0 != 0x80 for b in range(256)])


def chunk_ends(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Where chunks of the texts end that lie in ``data`` between ``borders``; texts' ends included.

    The hashed bytes all belong to the text, and chunks end after a whole character.
    """
    rolled = GEAR[data]
    for step in (1, 2, 4, 8):
        rolled[step:] += rolled[:-step] << np.uint32(step)
    ends = np.flatnonzero(rolled < SHARE) + 1
    ends = ends[ends < len(data)]
    ends = ends[IS_START[data[ends]]]
    begins = borders[np.searchsorted(borders, ends, side="right") - 1]
    return np.union1d(ends[ends - begins >= WINDOW], borders[1:][np.diff(borders) > 0])


def unit_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Which bytes begin a unit, if nothing before each of ``begins`` belongs to it."""
    letter = IS_LETTER[data]
    inside = np.append(False, letter[:-1])
    inside[begins] = False
    return IS_START[data] & ~(letter & inside)


class UnitCounter:
    """Counts units of texts, looking at each distinct chunk once.

    The chunks known take at most ``most`` bytes; then it starts to learn anew.
    """

    def __init__(self, most: int = 64 << 20):
        self.known: dict[bytes, tuple[int, bool, bool]] = {}
        self.size, self.most = 0, most

    def learn(self, chunks: list[bytes]) -> None:
        sizes = np.array([len(c) for c in chunks])
        self.size += int(sizes.sum())
        data = np.frombuffer(b"".join(chunks), np.uint8)
        ends = np.cumsum(sizes)
        begins = ends - sizes
        units = np.add.reduceat(unit_starts(data, begins), begins, dtype=np.int64)
        first, last = IS_LETTER[data[begins]], IS_LETTER[data[ends - 1]]
        self.known.update(zip(chunks, zip(units.tolist(), first.tolist(), last.tolist())))

    def __call__(self, texts: list[bytes]) -> "CountedTexts":
        whole = b"".join(texts)
        data = np.frombuffer(whole, np.uint8)
        borders = np.append(0, np.cumsum([len(t) for t in texts], dtype=np.int64))
        ends = chunk_ends(data, borders) if len(data) else np.zeros(0, np.int64)
        begins = np.append(0, ends)[:-1]
        chunks = [whole[a:b] for a, b in zip(begins.tolist(), ends.tolist())]
        if self.size > self.most:
            self.known.clear()
            self.size = 0
        new = list({c for c in chunks if c not in self.known})
        if new:
            self.learn(new)
        facts = np.array([self.known[c] for c in chunks], np.int64).reshape(-1, 3)
        # A chunk continues the unit before it, unless it begins a text.
        joined = np.append(False, facts[:-1, 2] & facts[1:, 1])[: len(chunks)].astype(bool)
        joined &= ~np.isin(begins, borders)
        return CountedTexts(data, borders, begins, ends, np.append(0, np.cumsum(facts[:, 0] - joined)), joined)


class CountedTexts:
    """Texts with the number of units before each of their chunks."""

    def __init__(self, data, borders, begins, ends, before, joined):
        self.data, self.borders, self.begins, self.ends = data, borders, begins, ends
        self.before, self.joined = before, joined
        self.units = before[np.searchsorted(np.append(0, ends), borders)]
        self.counts = np.diff(self.units)

    def place(self, text: int, unit: int) -> int:
        """How many bytes of a text lie before its unit number ``unit``, or before its end."""
        if unit == self.counts[text]:
            return int(self.borders[text + 1] - self.borders[text])
        unit += self.units[text]
        chunk = int(np.searchsorted(self.before, unit, side="right")) - 1
        begin = self.begins[chunk]
        starts = np.flatnonzero(unit_starts(self.data[begin : self.ends[chunk]], np.zeros(1, int)))
        return int(begin + starts[unit - self.before[chunk] + self.joined[chunk]] - self.borders[text])


def transform(docs: DataFrame, seed: int = 1, moved: int = 90, suffix_first: int = 20) -> DataFrame:
    """``docs(doc_id, text)`` with the middle of most texts moved to their end.

    ``text`` becomes ``<P>prefix<S>suffix<M>middle`` (``form`` ``psm``), or
    ``<S>suffix<P>prefix<M>middle`` (``spm``) in ``suffix_first`` of 100 such texts.
    It stays as it is (``plain``) in the others of 100, if it is empty, and if it
    holds one of the marks.  Further results: ``n_units``, and ``prefix_chars`` and
    ``middle_chars``, which are null if nothing was moved.

    All choices follow from ``seed`` and ``doc_id``, so they are the same in every
    run, and repeated ids are cut alike.  A null text counts as empty, a null id
    as no digits.  Other columns stay; those named like a result are replaced.
    """
    count = UnitCounter()  # every task gets its own

    def run(batch: pa.RecordBatch) -> list:
        texts = utf8(batch, "text")
        counted = count(texts)
        out = []
        for i, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), texts)):
            n = int(counted.counts[i])
            picked = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
            a, b, share, order = (int.from_bytes(picked[k : k + 4]) for k in (0, 4, 8, 12))
            if not text or share % 100 >= moved or any(mark in text for mark in MARKS):
                out.append((text, n, "plain", None, None))
                continue
            first, second = (counted.place(i, unit) for unit in sorted((a % (n + 1), b % (n + 1))))
            prefix, middle, suffix = text[:first], text[first:second], text[second:]
            p, s, m = MARKS
            spm = order % 100 < suffix_first
            form, parts = ("spm", (s, suffix, p, prefix)) if spm else ("psm", (p, prefix, s, suffix))
            out.append((b"".join((*parts, m, middle)), n, form, characters(prefix), characters(middle)))
        columns = [list(c) for c in zip(*out)] or [[]] * 5
        types = (pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        return [arrays[0].cast(pa.string()), *arrays[1:]]

    fields = "text string, n_units long, form string, prefix_chars long, middle_chars long"
    return add_columns(docs, run, fields, sized="text")


def characters(text: bytes) -> int:
    return int(IS_START[np.frombuffer(text, np.uint8)].sum())


def original(text: Column, form: Column) -> Column:
    """The text that :func:`transform` made ``text`` of."""
    parts = F.split(text, "<[PSM]>", -1)
    joined = lambda *order: F.concat(*[F.get(parts, F.lit(i)) for i in order])
    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(text)

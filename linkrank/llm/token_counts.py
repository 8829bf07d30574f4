"""Token counts that follow edits: a segment tree over the pieces of each document.

A document is cut into pieces of about a thousand characters, at borders that no
token crosses.  The leaves of its tree hold the pieces' characters and tokens,
every node above the sum of its two children, and the root the whole document.
An edit re-encodes the pieces that it touches, and a neighbour where it touches
a border, and then updates the sums above them.  A long insertion becomes pieces
of its own, so later edits within it stay cheap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from linkrank.llm.batches import add_columns
from linkrank.llm.packing import SPLIT

PIECE = 1000
#: A piece that edits made longer than this is cut anew.
LONGEST = 4 * PIECE
TREE = "struct<chars: array<int>, tokens: array<int>>"
ARROW_TREE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def cut(text: str) -> list[str]:
    """Pieces of ``PIECE`` characters or more that start at a space after a non-space."""
    out, start = [], 0
    while start < len(text):
        end = text.find(" ", start + PIECE)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        end = len(text) if end < 0 else end
        out.append(text[start:end])
        start = end
    return out or [""]


class TokenTree:
    """``chars`` and ``tokens``: sums in heap order, node ``i`` above ``2i`` and ``2i + 1``; 1 is the root."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens, self.first = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, pieces: list[str], tokens: list[int]) -> TokenTree:
        width = 1 << (len(pieces) - 1).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[0, width : width + len(pieces)] = [len(p) for p in pieces]
        sums[1, width : width + len(pieces)] = tokens
        for node in range(width - 1, 0, -1):
            sums[:, node] = sums[:, 2 * node] + sums[:, 2 * node + 1]
        return cls(*sums)

    def pieces(self, text: str) -> list[str]:
        ends = np.cumsum(self.chars[self.first :]).tolist()
        return [text[a:b] for a, b in zip([0, *ends], ends)]

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the character's place there."""
        node = 1
        while node < self.first:
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position -= int(self.chars[node])
                node += 1
        return node - self.first, position

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.first
        more = chars - int(self.chars[node]), tokens - int(self.tokens[node])
        while node:
            self.chars[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2

    def edit(self, pieces: list[str], start: int, end: int, new: str, count) -> int:
        """Replace characters ``start`` to ``end`` by ``new``; returns how many were encoded."""
        low, before = self.find(start)
        high, after = self.find(max(start, end - 1))
        after += end > start
        if before == 0:  # the border to the left depends on the character that goes
            low = next((i for i in range(low - 1, -1, -1) if pieces[i]), low)
            before = len("".join(pieces[low:high + 1])) - len(pieces[high]) + after - (end - start)
        tail = pieces[high][after:]
        if not tail:  # and the border to the right on the one before it
            following = next((i for i in range(high + 1, len(pieces)) if pieces[i]), high)
            tail, high = ("" if following == high else pieces[following]), following
        changed = "".join(pieces[low : high + 1])[:before] + new + tail
        for leaf in range(low + 1, high + 1):
            pieces[leaf] = ""
            self.put(leaf, 0, 0)
        pieces[low] = changed
        if len(changed) > LONGEST:
            new = cut(changed)
            known = self.tokens[self.first :].tolist()
            known[low : low + 1] = [count(p) for p in new]
            pieces[low : low + 1] = new
            used = [i for i, p in enumerate(pieces) if p]
            pieces[:] = [pieces[i] for i in used]
            whole = TokenTree.of(pieces, [known[i] for i in used])
            self.chars, self.tokens, self.first = whole.chars, whole.tokens, whole.first
            pieces += [""] * (self.first - len(pieces))
        else:
            self.put(low, len(changed), count(changed))
        return len(changed)


def counter(ranks: dict[bytes, int]):
    encode = tiktoken.Encoding("count", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: len(encode(text))


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` plus ``n_tokens`` and ``token_tree``, to be kept with the text; null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    made = []

    def count(batch):
        made or made.append(counter(shared.value))
        pieces = [cut(text or "") for text in batch.column("text").to_pylist()]
        trees = [TokenTree.of(p, [made[0](x) for x in p]) for p in pieces]
        return [
            pa.array([int(t.tokens[1]) for t in trees], pa.int64()),
            pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], ARROW_TREE),
        ]

    return add_columns(docs, count, f"n_tokens long, token_tree {TREE}", "text")


def apply_edits(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Apply ``edits`` to counted documents: new ``text``, ``n_tokens``, ``token_tree`` and ``n_encoded``.

    ``edits`` is an array of ``start, end, text``: characters from ``start`` to
    ``end`` (exclusive) of the old text are replaced.  Ranges are clipped to the
    text and to the start of the next edit.  A null text inserts nothing, and edits
    that are null or lack a start or an end are left out.  ``n_encoded`` counts the characters
    that had to be encoded again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    made = []

    def update(batch):
        made or made.append(counter(shared.value))
        texts, trees, encoded = [], [], []
        for text, sums, edits in zip(*(batch.column(c).to_pylist() for c in ("text", "token_tree", "edits"))):
            tree = TokenTree(np.array(sums["chars"], np.int32), np.array(sums["tokens"], np.int32))
            pieces, stop, n = tree.pieces(text or ""), len(text or ""), 0
            edits = [e for e in edits or [] if e and None not in (e["start"], e["end"])]
            for e in sorted(edits, key=lambda e: (e["start"], e["end"]), reverse=True):
                start = min(max(0, e["start"]), stop)
                n += tree.edit(pieces, start, min(max(start, e["end"]), stop), e["text"] or "", made[0])
                stop = start
            texts.append("".join(pieces))
            trees.append(tree)
            encoded.append(n)
        return [
            texts,
            pa.array([int(t.tokens[1]) for t in trees], pa.int64()),
            pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], ARROW_TREE),
            pa.array(encoded, pa.int64()),
        ]

    return add_columns(docs, update, f"text string, n_tokens long, token_tree {TREE}, n_encoded long", "text")

"""SimHash near-dedup: find all fingerprints that differ in few bits.

Two fingerprints that differ in at most ``2r`` bits have a common variant that
differs from each in at most ``r``.  So every fingerprint emits all its variants
within ``r`` bits, and fingerprints that meet at a variant are linked.

A fingerprint has thousands of variants.  To shuffle bytes instead of kilobytes,
variants are dealt out by their leading bits, and what travels is the
fingerprint, once to each range of variants that it reaches; the variants of a
range are written out where they are compared.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import add_columns, store, utf8
from linkrank.llm.components import connected_components, spanning_links

SEED = 42
BITS = 64
#: By how many leading bits a crowded range is split at a time.
SPLIT_BITS = 4


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash over word shingles, as a signed number.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle; without words the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle, len(words)) - 1
    pairs = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist()))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(pairs), 1 << 15):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in pairs[at : at + (1 << 15)]]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(pairs), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (long) of every document; null text has no words."""
    return add_columns(
        docs.select("doc_id", "text"),
        lambda batch: [[fingerprint(text, shingle) for text in utf8(batch, "text")]],
        "fingerprint long",
        "text",
    ).drop("text")


@lru_cache(maxsize=256)
def masks(bits: int, most: int) -> np.ndarray:
    """All numbers with up to ``most`` of the lowest ``bits`` bits set."""
    return np.array(
        [sum(1 << i for i in c) for k in range(most + 1) for c in combinations(range(bits), k)], np.uint64
    )


def meetings(prints: np.ndarray, left: np.ndarray, bits: int, most: int = 1 << 22):
    """Yield pairs of positions in ``prints`` that meet at a variant.

    Each print may still change ``left`` of its lowest ``bits`` bits.  If that
    makes more than ``most`` variants, they are split by their next bit.
    """
    work = [(np.arange(len(prints)), prints, left, bits)]
    while work:
        own, value, left, bits = work.pop()
        if len(own) < 2:
            continue
        flips = {k: masks(bits, k) for k in np.unique(left).tolist()}
        if bits and sum(len(flips[k]) * int((left == k).sum()) for k in flips) > most:
            bit = np.uint64(1 << (bits - 1))
            for side in (np.uint64(0), bit):
                rest = left - ((value & bit) != side)
                stay = rest >= 0
                work.append((own[stay], (value[stay] & ~bit) | side, rest[stay], bits - 1))
            continue
        variants = np.concatenate([(value[left == k, None] ^ m).ravel() for k, m in flips.items()])
        owners = np.concatenate([np.repeat(own[left == k], len(m)) for k, m in flips.items()])
        order = np.argsort(variants)
        same = np.flatnonzero(variants[order[1:]] == variants[order[:-1]])
        yield owners[order[same]], owners[order[same + 1]]


def split_ranges(rows: DataFrame, bits: int, radius: int) -> DataFrame:
    """``rows`` in ranges with ``bits`` more leading bits, also those that changes of these bits lead to.

    ``left`` counts the bits that a fingerprint may still change.
    """
    near = F.filter(F.array(*[F.lit(int(m)) for m in masks(bits, radius)]), lambda m: F.bit_count(m) <= F.col("left"))
    own = F.expr(f"shiftrightunsigned(fingerprint, {BITS - bits} - lead)").bitwiseAND(F.lit((1 << bits) - 1))
    return rows.select("node", "fingerprint", "lead", "range", "left", own.alias("own"), F.explode(near).alias("change")).select(
        "node",
        "fingerprint",
        (F.col("lead") + bits).alias("lead"),
        F.shiftleft("range", bits).bitwiseOR(F.col("own").bitwiseXOR(F.col("change"))).alias("range"),
        (F.col("left") - F.bit_count("change")).alias("left"),
    )


def close_fingerprints(prints: DataFrame, max_bits: int, per_range: int = 1000, most: int = 100_000) -> DataFrame:
    """Links ``left, right`` between the nodes of distinct fingerprints that join all close ones.

    ``prints`` has ``node`` (long) and a distinct ``fingerprint`` in each row.
    They are as many as connect what close pairs connect.  A range
    of variants has the same leading bits, and gets about ``per_range``
    fingerprints of its own and those near its border.  Copies of one text with
    small changes share many leading bits; while a range has more than ``most``
    fingerprints, it is split by further bits in the same way.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side changes half of it")
    radius = max_bits // 2
    lead = max(1, int(np.ceil(np.log2(max(2, prints.count()) / per_range))))
    whole = prints.select("node", "fingerprint", F.lit(0).alias("lead"), F.lit(0).cast("long").alias("range"), F.lit(radius).alias("left"))
    routed = split_ranges(whole, lead, radius)
    while lead < BITS - SPLIT_BITS:
        counts = routed.groupBy("lead", "range").agg(F.count(F.lit(1)).alias("n"))
        crowded = store(counts.where(F.col("n") > most).select("lead", "range"), "crowded-ranges")
        if crowded.isEmpty():
            break
        crowded = F.broadcast(crowded)  # at most one for each ``most`` rows
        split = split_ranges(routed.join(crowded, ["lead", "range"], "left_semi"), SPLIT_BITS, radius)
        routed = store(routed.join(crowded, ["lead", "range"], "left_anti").unionByName(split), "fingerprint-ranges")
        lead += SPLIT_BITS

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        bits = BITS - int(rows.lead.iloc[0])
        value = rows.fingerprint.to_numpy().view(np.uint64)
        ranges = rows.range.to_numpy().astype(np.uint64)
        moved = (value & np.uint64((1 << bits) - 1)) | (ranges << np.uint64(bits))
        a, b = [], []
        for one, two in meetings(moved, rows.left.to_numpy().astype(np.int64), bits):
            close = np.bitwise_count(value[one] ^ value[two]) <= max_bits
            one, two = spanning_links(one[close], two[close], len(value))
            a.append(one)
            b.append(two)
        none = np.zeros(0, np.int64)
        one, two = spanning_links(np.concatenate([*a, none]), np.concatenate([*b, none]), len(value))
        node = rows.node.to_numpy()
        return pd.DataFrame({"left": node[one], "right": node[two]})

    return routed.groupBy("lead", "range").applyInPandas(link, "left long, right long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Documents
    of one fingerprint are compared once.  ``doc_id`` must be a whole number.
    """
    prints = store(fingerprints(docs, shingle), "fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-prints")
    components = connected_components(close_fingerprints(distinct, max_bits), "left", "right")
    named = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")

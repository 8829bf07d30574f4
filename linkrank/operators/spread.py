"""A graph's links as arrays, spread over the cluster, to send values along all links again and again.

Every node has a home among a fixed number of parts, and its links lie there too,
so what a step needs to know about a sender is at hand.  A part adds up what its
nodes send to each target and passes one number per target on.  Which number is
for whom was settled once, so only the numbers travel: no ids, no links.

A node with a very long link list has copies in several parts, each with some of
its links.  All copies receive the same numbers and therefore hold the same value.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are sorted by part, or written back to a table, at a time.
ROWS = 1_000_000
#: Steps after which values are written, so that a lost task repeats no more than these.
WRITTEN_EVERY = 5


def own_part(part: int) -> int:
    return part


def packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(body: bytes) -> pa.Table:
    return pa.ipc.open_stream(body).read_all()


def _sorted_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``part, body``: the rows of each part as one packed table, for every ``ROWS`` rows or so."""

    def pieces(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        part = table["part"].to_numpy()
        order = np.argsort(part, kind="stable")
        parts, starts = np.unique(part[order], return_index=True)
        table = table.drop_columns("part").take(order)
        ends = np.append(starts[1:], len(order))
        bodies = [packed(table.slice(a, b - a).combine_chunks()) for a, b in zip(starts, ends)]
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(bodies, pa.binary())], ["part", "body"])

    held, rows = [], 0
    for batch in batches:
        held, rows = held + [batch], rows + batch.num_rows
        if rows >= ROWS:
            yield pieces(held)
            held, rows = [], 0
    if rows:
        yield pieces(held)


def dealt(rows: DataFrame, parts: int) -> RDD:
    """``(part, packed table)`` pairs, each in its part."""
    pieces = rows.mapInArrow(_sorted_by_part, "part int, body binary")
    return pieces.rdd.map(tuple).partitionBy(parts, own_part)


def _arranged(parts: int, part: int, pieces: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
    """The nodes and links of one part as arrays, and the targets that it will send to in each part."""
    tables = [unpacked(body) for _, body in pieces]
    nodes = [t for t in tables if "degree" in t.column_names]
    links = [t for t in tables if "src" in t.column_names]
    del tables
    if not nodes:
        return
    known = pa.concat_tables(nodes).combine_chunks()
    yield part, ("nodes", known)
    if not links:
        return
    rows = pa.concat_tables(links).combine_chunks()
    del links
    ids = known["node"].combine_chunks()
    sender = pc.index_in(rows["src"], value_set=ids).to_numpy()
    targets = rows["dst"].combine_chunks().dictionary_encode()
    slot = targets.indices.to_numpy()
    homes, copies = np.zeros((2, len(targets.dictionary)), "i4")
    homes[slot], copies[slot] = rows["home"].to_numpy(), rows["copies"].to_numpy()
    m = rows["m"].to_numpy()
    del rows
    chosen = {}
    for to in range(parts):
        there = np.flatnonzero((to - homes) % parts < copies).astype("i4")
        if len(there):
            chosen[to] = there
            yield part, ("targets", to, targets.dictionary.take(pa.array(there)))
    degree = np.maximum(known["degree"].to_numpy(), 1)
    yield part, ("links", sender.astype("i4"), slot, m.astype(np.min_scalar_type(m.max())), chosen, degree)


def receiving(mark: str, part: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Where the numbers from each part belong among the nodes of this one, and the nodes' column ``mark``."""
    nodes, arriving = None, []
    for _, (kind, *rest) in rows:
        if kind == "nodes":
            nodes = rest[0]
        else:
            arriving.append(rest)
    if nodes is not None:
        ids = nodes["node"].combine_chunks()
        places = {sender: pc.index_in(names, value_set=ids).to_numpy().astype("i4") for sender, names in arriving}
        yield part, ("places", places, nodes[mark].to_numpy())


def _as_bytes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones and so on, which compresses better."""
    return values.view("u1").reshape(-1, 8).T.tobytes()


def _as_numbers(body: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(body, "u1").reshape(8, -1).T).view("f8").ravel()


def by_kind(rows: Iterator[tuple]) -> dict[str, tuple]:
    return {kind: rest for _, (kind, *rest) in rows}


def _sent(part: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    found = by_kind(rows)
    if "links" in found:
        (values, _), (sender, slot, m, chosen, degree) = found["values"], found["links"]
        shares = values / degree
        sums = np.bincount(slot, shares[sender] * m)
        for to, there in chosen.items():
            yield to, ("sums", part, _as_bytes(sums[there]))


def _moved(base: float, damping: float, tolerance: float, part: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The part's new values, with their summed movement in whole tolerances and their total."""
    found, sums = {}, []
    for _, (kind, *rest) in rows:
        if kind == "sums":
            sums.append(rest)
        else:
            found[kind] = rest
    if "places" in found:
        (places, first), (before, _) = found["places"], found["values"]
        inflow = np.zeros(len(before))
        for sender, body in sorted(sums):
            inflow[places[sender]] += _as_numbers(body)
        values = base + damping * inflow
        moved = np.floor(np.abs(values - before)[first] / tolerance).sum()
        yield part, ("values", values, (int(moved), float(values[first].sum())))


def _as_tables(part: int, rows: Iterator[tuple]) -> Iterator[tuple[bytes]]:
    found = by_kind(rows)
    if "nodes" in found:
        columns = {"node": found["nodes"][0]["node"], "rank": found["values"][0], "prev_rank": found["before"][0]}
        table = pa.table(columns).filter(found["nodes"][0]["first"])
        for start in range(0, len(table), ROWS):
            yield (packed(table.slice(start, ROWS).combine_chunks()),)


def unpacked_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for body in batch["body"]:
            yield from unpacked(body.as_py()).to_batches(max_chunksize=10_000)


class SpreadRanks:
    """Ranks of all nodes, moved by :meth:`step`.

    ``nodes`` has ``node, out_degree, nchunks, rank``, the last being the rank to start
    from, and ``edges`` has ``src, dst, m``, each pair once.  Nodes with several chunks
    are few; they are broadcast if there are ``broadcast_rows`` at most.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame, parts: int, broadcast_rows: int):
        self.spark, self.parts, self.node_type = nodes.sparkSession, parts, nodes.schema["node"].dataType

        def part(home, nth):
            return ((home + nth) % parts).cast("int").alias("part")

        def home(node: str):
            return F.pmod(F.xxhash64(node), F.lit(parts))

        copies = F.greatest(F.lit(1), F.least("nchunks", F.lit(parts))).cast("int")
        each = nodes.select("*", F.explode(F.sequence(F.lit(0), copies - 1)).alias("nth"))
        each = each.select(
            part(home("node"), F.col("nth")), "node", F.col("out_degree").alias("degree"), "rank", (F.col("nth") == 0).alias("first")
        )
        long = nodes.where("nchunks > 1").select("node", copies.alias("copies"))
        small = long.count() <= broadcast_rows
        for end in ("src", "dst"):
            of_end = long.toDF(end, f"{end}_copies")
            edges = edges.join(F.broadcast(of_end) if small else of_end, end, "left")
        nth = F.pmod(F.xxhash64("dst"), F.coalesce("src_copies", F.lit(1)))
        links = edges.select(
            part(home("src"), nth),
            "src",
            "dst",
            F.col("m").cast("long").alias("m"),
            home("dst").cast("int").alias("home"),
            F.coalesce("dst_copies", F.lit(1)).alias("copies"),
        )
        pieces = dealt(each, parts).union(dealt(links, parts))
        arranged = pieces.mapPartitionsWithIndex(partial(_arranged, parts), True).persist(StorageLevel.MEMORY_AND_DISK)
        self.nodes = arranged.filter(lambda row: row[1][0] == "nodes").persist(StorageLevel.MEMORY_AND_DISK)
        self.links = arranged.filter(lambda row: row[1][0] == "links").persist(StorageLevel.MEMORY_AND_DISK)
        targets = arranged.filter(lambda row: row[1][0] == "targets").map(lambda row: (row[1][1], ("targets", row[0], row[1][2])))
        arriving = self.nodes.union(targets.partitionBy(parts, own_part))
        self.places = arriving.mapPartitionsWithIndex(partial(receiving, "first"), True).persist(StorageLevel.MEMORY_AND_DISK)
        self.values = self.nodes.mapValues(lambda v: ("values", v[1]["rank"].to_numpy(), None))
        self.values.persist(StorageLevel.MEMORY_AND_DISK)
        self.before, self.steps = None, 0
        for kept in (self.nodes, self.links, self.places, self.values):
            kept.count()
        arranged.unpersist()

    def step(self, base: float, damping: float, tolerance: float) -> tuple[int, float]:
        """Move all ranks once; returns their movement in whole tolerances and the new total."""
        sums = self.links.union(self.values).mapPartitionsWithIndex(_sent).partitionBy(self.parts, own_part)
        known = self.places.union(self.values)
        moved = known.union(sums).mapPartitionsWithIndex(partial(_moved, base, damping, tolerance), True)
        moved.persist(StorageLevel.MEMORY_AND_DISK)
        self.steps += 1
        if self.steps % WRITTEN_EVERY == 0:
            moved.checkpoint()
        figures = moved.map(lambda row: row[1][2]).collect()
        if self.before is not None:
            self.before.unpersist()
        self.before, self.values = self.values, moved
        return sum(f[0] for f in figures), float(sum(f[1] for f in figures))

    def table(self) -> DataFrame:
        """``node, rank, prev_rank`` after the latest step."""
        before = (self.before or self.values).mapValues(lambda v: ("before", v[1]))
        bodies = self.nodes.union(self.values).union(before).mapPartitionsWithIndex(_as_tables)
        rows = self.spark.createDataFrame(bodies, "body binary")
        return rows.mapInArrow(unpacked_rows, f"node {self.node_type.simpleString()}, rank double, prev_rank double")

    def release(self) -> None:
        for kept in (self.nodes, self.links, self.places, self.values, self.before):
            if kept is not None:
                kept.unpersist()

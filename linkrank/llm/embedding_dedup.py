"""Embedding near-dedup: exact cosine links, with most products broken off early.

Unit vectors are turned into the order of their principal components, where the
leading dimensions hold most of a vector.  Vectors that can reach the threshold
are close in every dimension, so they lie in the same cell of a grid over the
first few components or at its border.  Inside a cell, tiles of vectors are
compared block by block of dimensions: what the remaining dimensions can add is
at most the product of the vectors' remaining norms, and pairs that cannot
reach the threshold any more are dropped.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import add_columns, store
from linkrank.llm.components import connected_components, spanning_links

GRID = 3
#: Added to bounds, above the rounding errors of a product of unit vectors.
SLACK = 1e-9


def unit(vector: np.ndarray) -> np.ndarray:
    """The vector in double precision at length 1; scaled first, so that no square over- or underflows."""
    vector = vector.astype(np.float64)
    vector = vector / np.abs(vector).max()
    return vector / np.sqrt(vector @ vector)


def principal_axes(vectors: DataFrame, most: int) -> np.ndarray:
    """An orthogonal matrix of principal axes, largest first, from up to ``most`` vectors.

    Any orthogonal matrix gives the same links; a good one is faster.
    """
    sample = vectors.orderBy(F.xxhash64("node")).limit(most).select("vector").collect()
    if not sample:
        return np.eye(1)
    size = len(sample[0][0])
    data = np.stack([unit(np.array(r[0])) for r in sample if len(r[0]) == size])
    return np.linalg.eigh(data.T @ data)[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float, block: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (unit vectors) whose product reaches the threshold."""
    size = a.shape[1]
    rest_a, rest_b = (np.sqrt(np.maximum(0, 1 - np.cumsum(x * x, axis=1))) for x in (a, b))
    end = min(block, size)
    total = a[:, :end] @ b[:, :end].T
    one, two = np.nonzero(total + np.outer(rest_a[:, end - 1], rest_b[:, end - 1]) >= threshold - SLACK)
    total = total[one, two]
    while end < size:
        start, end = end, min(end + block, size)
        total = total + np.einsum("ij,ij->i", a[one, start:end], b[two, start:end])
        alive = total + rest_a[one, end - 1] * rest_b[two, end - 1] >= threshold - SLACK
        one, two, total = one[alive], two[alive], total[alive]
    exact = np.einsum("ij,ij->i", a[one], b[two]) >= threshold
    return one[exact], two[exact]


def near_duplicates(
    vectors: DataFrame, threshold: float = 0.98, tile: int = 2000, sample: int = 10_000
) -> DataFrame:
    """``vec_id, n_links, component_id`` of every row of ``vec_id, embedding, label``.

    Rows of one label are linked at a cosine of ``threshold`` (above 0) or more.
    ``n_links`` counts the others linked to a row; ``component_id`` is the
    smallest ``vec_id`` reachable.  Rows without a label and vectors that are
    null, zero, empty or hold null or non-finite components have no links, nor
    do vectors of different sizes.  Equal vectors are compared once.
    ``vec_id`` must be unique.
    """
    reach = float(np.sqrt(2 - 2 * threshold)) + SLACK
    value = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.col("label").isNotNull()
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0),
        F.lit(False),
    )
    rows = vectors.select("vec_id", "label", F.when(usable, value).alias("vector"))
    distinct = store(
        rows.where("vector is not null")
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    axes = distinct.sparkSession.sparkContext.broadcast(principal_axes(distinct, sample))

    def turn(batch):
        turned, cells = [], []
        for vector in batch.column("vector"):
            x = unit(vector.values.to_numpy())
            x = x @ axes.value if len(x) == len(axes.value) else x
            turned.append(x)
            lead = np.append(x[:GRID], np.zeros(max(0, GRID - len(x))))
            # Cells are two reaches wide, so a vector is near one border of each dimension at most.
            home = np.floor(lead / (2 * reach)).astype(int)
            inside = lead - home * 2 * reach
            sides = [(h, h - 1) if i < reach else (h, h + 1) for h, i in zip(home.tolist(), inside.tolist())]
            cells.append([f"{len(x)} {' '.join(map(str, c))}" for c in product(*sides)])
        return [pa.array(turned, pa.list_(pa.float64())), pa.array(cells, pa.list_(pa.string()))]

    turned = store(add_columns(distinct, turn, "vector array<double>, cells array<string>"), "turned-vectors")
    homes = turned.withColumn("cell", F.col("cells")[0]).drop("cells")
    guests = turned.withColumn("cell", F.explode("cells")).drop("cells")
    tiles = (
        guests.groupBy("label", "cell")
        .agg(F.count(F.lit(1)).alias("guests"))
        .join(homes.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("homes")), ["label", "cell"])
        .select(
            "label",
            "cell",
            F.ceil(F.col("homes") / tile).cast("int").alias("n_i"),
            F.ceil(F.col("guests") / tile).cast("int").alias("n_j"),
        )
    )
    one_of = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["label", "cell", "i", "j", "home", "node", "copies", "vector"]
    dealt = (
        homes.join(tiles, ["label", "cell"])
        .withColumns({"i": one_of("n_i"), "home": F.lit(True)})
        .withColumn("j", each("n_j"))
        .select(columns)
        .unionByName(
            guests.join(tiles, ["label", "cell"])
            .withColumns({"j": one_of("n_j"), "home": F.lit(False)})
            .withColumn("i", each("n_i"))
            .select(columns)
        )
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        home = rows.home.to_numpy()
        node, copies = rows.node.to_numpy(), rows.copies.to_numpy()
        data = np.stack(rows.vector.to_list())
        own, others = np.flatnonzero(home), np.flatnonzero(~home)
        count = np.zeros(len(own), np.int64)
        index = {n: i for i, n in enumerate(node[own].tolist())}
        place = np.array([index.get(n, len(own) + i) for i, n in enumerate(node[others].tolist())], np.int64)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(own), 500):
            one, two = close_pairs(data[own[at : at + 500]], data[others], threshold)
            one = one + at
            differ = node[own[one]] != node[others[two]]
            one, two = one[differ], two[differ]
            count += np.bincount(one, copies[others[two]], len(own)).astype(np.int64)
            low, high = spanning_links(one, place[two], len(own) + len(others))
            a.append(low)
            b.append(high)
        names = np.append(node[own], node[others])
        low, high = spanning_links(np.concatenate(a), np.concatenate(b), len(names))
        return pd.DataFrame(
            {
                "node": np.append(node[own], names[low]),
                "other": pd.array([None] * len(own) + names[high].tolist(), "Int64"),
                "links": np.append(count, np.zeros(len(low), np.int64)),
            }
        )

    found = store(
        dealt.groupBy("label", "cell", "i", "j").applyInPandas(compare, "node long, other long, links long"),
        "vector-links",
    )
    components = connected_components(found.where("other is not null"), "node", "other")
    result = (
        distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(components, "node", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return rows.join(result, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )

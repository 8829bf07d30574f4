"""Connected components of a graph of links between integer ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import store


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component``: the smallest id reachable from every linked id but that id itself.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest id it knows.  Both only
    need minima per node, which are summed up before the shuffle, and the number
    of links never grows.  The links are written after each round.
    """
    edges = store(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
        .where("node != low")
        .distinct(),
        "links",
    )
    state = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if seen == state or not seen[0]:
            return edges.select("node", F.col("low").alias("component"))
        state = seen
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        larger = (
            both.where("low > node")
            .join(least, "node")
            .select(F.col("low").alias("node"), F.col("least").alias("low"))
        )
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = (
            larger.join(least, "node")
            .where("low != least")
            .select(F.col("low").alias("node"), F.col("least").alias("low"))
        )
        edges = store(
            smaller.unionByName(least.select("node", F.col("least").alias("low"))).distinct(), "links"
        )


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``n - 1`` links that connect the same of ``n`` nodes as the links ``a - b`` do."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        differ = low != high
        if not differ.any():
            linked = np.flatnonzero(root != np.arange(n))
            return linked, root[linked]
        np.minimum.at(root, high[differ], low[differ])
        while (root[root] != root).any():
            root = root[root]

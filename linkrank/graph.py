"""The graph model: a static, unweighted, directed multigraph.

A :class:`Graph` is two DataFrames:

* ``vertices(node, out_degree)`` - one row per node, isolated and dangling
  nodes included; ``out_degree`` counts the node's edges.
* ``edges(src, dst)`` - one row per link, a bag: repeated links and
  self-loops are rows of their own and act as weights when ranking.  Where
  a column ``m`` is given, a row stands for that many links.

Sources deliver a graph as one table of *link rows* ``(src, dst[, m])``, in
which a null ``dst`` only says that ``src`` is a node.  Both tables follow
from it, so :meth:`Graph.keep` reads the input once.

Node ids are opaque: strings for text graphs (never parsed as numbers) or
64-bit integers for crawl graphs.  Extra vertex columns are carried along.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root


def link_count(edges: DataFrame) -> Column:
    """The aggregate that counts links: rows, or the sum of ``m`` where the edges have it."""
    return (F.sum("m") if "m" in edges.columns else F.count(F.lit(1))).cast("long")


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame
    links: DataFrame | None = None  # the link rows that both follow from, if known
    kept: bool = False  # both tables are written and cheap to read again

    @staticmethod
    def from_links(links: DataFrame) -> "Graph":
        """The graph of link rows; a row without a ``src`` only makes its ``dst`` a node."""
        return Graph(link_ends(links), links.where("src is not null and dst is not null"), links)

    @staticmethod
    def from_edges(edges: DataFrame, vertices: DataFrame | None = None) -> "Graph":
        """Build a graph from an edge bag and, optionally, extra declared nodes.

        Every endpoint of an edge becomes a node; ``vertices`` (a DataFrame
        with a ``node`` column) adds nodes that have no edge at all.  Edges
        without a source or a target are ignored.
        """
        columns = ["src", "dst"] + (["m"] if "m" in edges.columns else [])
        links = edges.select(columns).where("src is not null and dst is not null")
        if vertices is not None:
            links = links.unionByName(declared(vertices), allowMissingColumns=True)
        return Graph.from_links(links)

    def keep(self) -> "Graph":
        """This graph, written: links counted per pair of nodes, and ``(node, out_degree)``.

        A link repeated a billion times becomes one row.  The input is read once,
        as the vertex table is made from the counted links.
        """
        if self.kept:
            return self
        checkpoint_root(self.vertices.sparkSession)
        links = self.edges if self.links is None else self.links
        pairs = links.groupBy("src", "dst").agg(link_count(links).alias("m")).checkpoint()
        ends = self.vertices.select("node", "out_degree") if self.links is None else link_ends(pairs)
        return Graph(ends.checkpoint(), pairs.where("src is not null and dst is not null"), kept=True)


def declared(vertices: DataFrame) -> DataFrame:
    """The ``node`` column as link rows without a target."""
    node = F.col("node")
    return vertices.select(node.alias("src"), F.lit(None).cast(vertices.schema["node"].dataType).alias("dst"))


def link_ends(links: DataFrame) -> DataFrame:
    """``(node, out_degree)`` of all nodes in link rows.

    Each row yields its source and its target in one pass; the partial step of
    the aggregation collapses hub ids before the shuffle.
    """
    m = F.col("m") if "m" in links.columns else F.lit(1)
    out = F.when(F.col("dst").isNotNull(), m).otherwise(0).cast("long")
    ends = F.array(
        F.struct(F.col("src").alias("node"), out.alias("out")),
        F.struct(F.col("dst").alias("node"), F.lit(0).cast("long").alias("out")),
    )
    rows = links.select(F.explode(ends).alias("end")).select("end.*").where("node is not null")
    return rows.groupBy("node").agg(F.sum("out").alias("out_degree"))

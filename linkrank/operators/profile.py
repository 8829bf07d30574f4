"""Graph profile: degrees, the one-row summary and per-node structure checks.

All operators are aggregations with a partial (map-side) step, so hub ids
(a page linked from everywhere, a node with a huge target list) are
collapsed inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.graph import Graph, link_count

SUMMARY_COLUMNS = [
    "num_nodes",
    "num_edges",
    "min_node",
    "min_out_degree",
    "max_node",
    "max_out_degree",
    "avg_out_degree",
]


def graph_summary(vertices: DataFrame, node_col: str = "node") -> DataFrame:
    """One row: node and edge counts, out-degree extremes and mean.

    Ties at the minimum or maximum go to the smallest id (string order for
    string ids, numeric order for integer ids).  An empty graph gives zero
    counts and mean and null extremes.  This is one global aggregate: each
    task reduces its rows to one partial row.
    """
    deg = F.col("out_degree").cast("long")
    agg = vertices.agg(
        F.count("*").alias("num_nodes"),
        F.coalesce(F.sum(deg), F.lit(0)).cast("long").alias("num_edges"),
        F.min(F.struct(deg.alias("d"), F.col(node_col).alias("n"))).alias("_min"),
        F.min(F.struct((-deg).alias("d"), F.col(node_col).alias("n"))).alias("_max"),
    )
    return agg.select(
        F.col("num_nodes").cast("long").alias("num_nodes"),
        "num_edges",
        F.col("_min.n").alias("min_node"),
        F.col("_min.d").alias("min_out_degree"),
        F.col("_max.n").alias("max_node"),
        (-F.col("_max.d")).alias("max_out_degree"),
        F.when(
            F.col("num_nodes") > 0, F.col("num_edges") / F.col("num_nodes")
        ).otherwise(F.lit(0.0)).alias("avg_out_degree"),
    )


def out_degrees(g: Graph) -> DataFrame:
    """``(node, out_degree)`` for every node, 0 for nodes without links."""
    return g.vertices.select("node", F.col("out_degree").cast("long").alias("out_degree"))


def out_degree_histogram(vertices: DataFrame) -> DataFrame:
    """``(out_degree, nodes)``: how many nodes have each out-degree."""
    return vertices.groupBy(F.col("out_degree").cast("long").alias("out_degree")).agg(
        F.count("*").alias("nodes")
    )


def in_degrees(g: Graph) -> DataFrame:
    """``(node, in_degree)`` for every node, 0 when nothing links to it.

    Edges are counted per target first; the partial aggregation turns a
    hub's millions of incoming rows into one row per task.
    """
    counts = g.edges.groupBy(F.col("dst").alias("node")).agg(link_count(g.edges).alias("in_degree"))
    return g.vertices.select("node").join(counts, "node", "left").select(
        "node", F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree")
    )


def no_inlink_nodes(g: Graph) -> DataFrame:
    """Nodes no edge points to (a self-loop counts as incoming), with out-degree."""
    targets = g.edges.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("_n"))
    return g.vertices.join(targets, "node", "left_anti").select("node", "out_degree")


def dangling_nodes(vertices: DataFrame) -> DataFrame:
    """Nodes without out-links; their rank leaves the graph at every step."""
    return vertices.where(F.col("out_degree") == 0)


def link_anomalies(edges: DataFrame) -> DataFrame:
    """Per source: ``self_loops`` and ``repeated_edges`` (links beyond the first
    to the same target, self-loops included).  Sources with neither are absent.

    Counted per ``(src, dst)`` pair first, then per source, both with
    map-side partial aggregation.
    """
    pairs = edges.groupBy("src", "dst").agg(link_count(edges).alias("m"))
    per_src = pairs.groupBy(F.col("src").alias("node")).agg(
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("m")).otherwise(0))
        .cast("long")
        .alias("self_loops"),
        F.sum(F.col("m") - 1).cast("long").alias("repeated_edges"),
    )
    return per_src.where((F.col("self_loops") > 0) | (F.col("repeated_edges") > 0))


def contributions(g: Graph, ranks: DataFrame) -> DataFrame:
    """``(src, dst, contribution)``: each node's rank split evenly over its links.

    One row per row of ``g.edges``; where that stands for several links, it
    carries the contribution of all of them.  Nodes without links send nothing.
    The edge side of the join is keyed by source, so a node with a huge link
    list is one skewed key: the adaptive skew-join split handles it.
    """
    senders = (
        g.vertices.where(F.col("out_degree") > 0)
        .select(F.col("node").alias("src"), "out_degree")
        .join(ranks.select(F.col("node").alias("src"), "rank"), "src")
        .select("src", (F.col("rank") / F.col("out_degree")).alias("contribution"))
    )
    m = F.col("m") if "m" in g.edges.columns else F.lit(1)
    return g.edges.join(senders, "src").select("src", "dst", (F.col("contribution") * m).alias("contribution"))


def declaration_violations(declared: DataFrame, edges: DataFrame) -> DataFrame:
    """Strict-mode problems of a graph whose nodes are declared one row each.

    ``declared`` has one ``node`` row per declaration (a line, a page row);
    ``edges`` is the edge bag.  Returns ``(node, issue, occurrences)``:
    ``undeclared_target`` for a target with no declaration (occurrences =
    its edges) and ``repeated_node`` for a node declared two or more times
    (occurrences = its declarations).  One aggregation, partial step first.
    """
    rows = declared.select(
        "node", F.lit(1).cast("long").alias("_decl"), F.lit(0).cast("long").alias("_refs")
    ).unionByName(
        edges.select(
            F.col("dst").alias("node"),
            F.lit(0).cast("long").alias("_decl"),
            (F.col("m") if "m" in edges.columns else F.lit(1)).cast("long").alias("_refs"),
        )
    )
    return violations_from_rows(rows)


def violations_from_rows(rows: DataFrame) -> DataFrame:
    """Strict-mode problems from ``(node, _decl, _refs)`` rows, one aggregation."""
    per_node = rows.groupBy("node").agg(F.sum("_decl").alias("decl"), F.sum("_refs").alias("refs"))
    undeclared = per_node.where(F.col("decl") == 0).select(
        "node", F.lit("undeclared_target").alias("issue"), F.col("refs").alias("occurrences")
    )
    repeated = per_node.where(F.col("decl") >= 2).select(
        "node", F.lit("repeated_node").alias("issue"), F.col("decl").alias("occurrences")
    )
    return undeclared.unionByName(repeated)

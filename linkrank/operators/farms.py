"""Groups of nodes that link to largely the same targets, as link farms and mirrors do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.graph import Graph
from linkrank.operators.reach import connected_components, pairs


def alike_nodes(targets: DataFrame, share: float = 0.5) -> DataFrame:
    """Pairs ``(src, dst)`` of nodes that share at least ``share`` of all targets they have together.

    ``targets`` holds distinct rows ``node, target``.  Targets are put in one order,
    rarest first.  Two lists that are so alike must already share a target among
    the first ones of each, so only nodes that meet there are compared, and pages
    that share just a few popular targets never do.  The comparison itself is exact.
    """
    known = targets.groupBy("target").agg(F.count("*").alias("known"))
    in_order = Window.partitionBy("node").orderBy("known", "target")
    sizes = targets.groupBy("node").agg(F.count("*").alias("size"))
    placed = targets.join(known, "target").withColumn("place", F.row_number().over(in_order)).join(sizes, "node")
    first = placed.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * share) + 1)
    first = first.select("target", "node", "size", (F.col("size") - F.col("place")).alias("left")).checkpoint()
    side = lambda name: first.select("target", *[F.col(c).alias(f"{name}_{c}") for c in ("node", "size", "left")])
    needed = (F.col("a_size") + F.col("b_size")) * (share / (1 + share))
    meeting = (
        side("a")
        .join(side("b"), "target")
        .where("a_node < b_node")
        .where(1 + F.least("a_left", "b_left") >= needed - 1e-9)
        .select("a_node", "b_node")
        .distinct()
    )
    lists = targets.groupBy("node").agg(F.collect_list("target").alias("targets"))
    named = lambda name: lists.select(F.col("node").alias(f"{name}_node"), F.col("targets").alias(name))
    common = F.size(F.array_intersect("a", "b"))
    both = F.size("a") + F.size("b") - common
    compared = meeting.join(named("a"), "a_node").join(named("b"), "b_node").where(common >= both * share)
    return compared.select(F.col("a_node").alias("src"), F.col("b_node").alias("dst"))


def link_farms(g: Graph, least_targets: int = 4, share: float = 0.5) -> DataFrame:
    """``node, group_id, group_size`` of all nodes with a node alike, see :func:`alike_nodes`.

    A group holds everything that likeness joins, also through other nodes, and is
    named by its smallest node.  Nodes with fewer than ``least_targets`` targets
    besides themselves are left out.  Equal lists are compared once, however many
    nodes have them.
    """
    links = pairs(g.keep())
    lists = (
        links.groupBy(F.col("src").alias("node"))
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("dst")).alias("h"), F.bit_xor(F.xxhash64("dst", F.lit(1))).alias("k"))
        .where(F.col("n") >= least_targets)
    )
    copies = lists.select("node", F.min("node").over(Window.partitionBy("n", "h", "k")).alias("first")).checkpoint()
    shown = copies.where("node = first").select("node")
    targets = links.select(F.col("src").alias("node"), F.col("dst").alias("target")).join(shown, "node", "left_semi")
    alike = alike_nodes(targets.checkpoint(), share).checkpoint()
    groups = connected_components(alike).withColumnRenamed("node", "first")
    members = copies.join(groups, "first", "left").select("node", F.coalesce("component", "first").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return members.join(sizes, "group_id").select("node", "group_id", "group_size")

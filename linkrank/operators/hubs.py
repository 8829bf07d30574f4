"""Hubs and authorities: good link lists, and the pages that good link lists name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.graph import Graph, link_count
from linkrank.operators.rank import RankParams, deliver, prepare, static_plans


def hubs_authorities(g: Graph, steps: int = 20, params: RankParams = RankParams()) -> DataFrame:
    """``node, authority, hub``, each summing to 1, or 0 everywhere without links.

    A node's authority is the sum of the hub values of all links to it; its hub
    value then is the sum of the authorities that its links lead to.  Hub values
    start at 1.  Links are kept once by source and once by target, in blocks, so
    neither a long link list nor a page that everything links to fills one task.
    Each half step is scaled to a sum of 1, which keeps values in range.
    """
    g = g.keep()
    back = g.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "m")
    entering = back.groupBy(F.col("src").alias("node")).agg(link_count(back).alias("out_degree"))
    nodes = g.vertices.select("node").join(entering, "node", "left").fillna(0, ["out_degree"]).checkpoint()
    ahead = prepare(g, params)
    behind = prepare(Graph(nodes, back, kept=True), params, ahead.partitions)
    try:
        with static_plans(nodes.sparkSession, ahead.partitions):
            state = ahead.vertices.select("node", F.lit(1.0).alias("value"))
            values = {}
            for _ in range(steps):
                for name, graph in (("authority", ahead), ("hub", behind)):
                    sending = graph.vertices.join(state, "node").select("node", "nchunks", "value")
                    inflow = deliver(sending, graph, F.sum(F.col("value") * F.col("m")).alias("inflow")).checkpoint()
                    total = inflow.agg(F.sum("inflow")).first()[0] or 1.0
                    state = inflow.select("node", (F.col("inflow") / total).alias("value"))
                    values[name] = state
        result = nodes.select("node")
        for name, found in values.items():
            result = result.join(found.withColumnRenamed("value", name), "node", "left")
        return result.fillna(0.0)
    finally:
        ahead.release()
        behind.release()

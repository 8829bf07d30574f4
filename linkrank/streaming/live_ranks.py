"""Ranks that follow arriving links: only nodes whose rank still has to move send anything.

Ranks are kept as scores in units of the floor rank ``(1 - damping) / N``, so new
pages don't change those of others.  Beside its score, each node holds what is
still to be added to it.  Settling means: add that, and send its damped share
along the node's links, until little is left anywhere.

New links change what their pages give to each target.  The difference is the
only thing a batch brings in; it ebbs away around these pages, so a small batch
moves few nodes.  It reads the links of those nodes only, as these lie in files
by a hash of their source, and writes only nodes that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.graph import Graph, declared, link_count
from linkrank.operators.rank import RankParams, prepare, settled_ranks
from linkrank.session import checkpoint_root
from linkrank.streaming.jobs import dedup_links, start_stream
from linkrank.streaming.state import KeyedTable, run_until_caught_up

FILES = 64
LINKS = "src long, dst long, batch_id long, heap int"


def _heap(node: str):
    return F.pmod(F.xxhash64(node), F.lit(FILES)).cast("int")


class LiveRanks:
    """The stored links, and ``node, out_degree, score, left`` of every node as of each batch."""

    def __init__(self, pages: DataFrame, path: str, params: RankParams = RankParams(), precision: float = 1e-3):
        self.spark, self.params, self.precision = pages.sparkSession, params, precision
        self.pages = declared(pages.select(F.col("node_id").alias("node"))).where("src is not null")
        self.nodes = KeyedTable(self.spark, f"{path}/nodes", ["node"])
        self.links_path = f"{path}/links"
        checkpoint_root(self.spark)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store new links ``(src_id, dst_id)`` and settle the scores that they change."""
        links = batch.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), _heap("src_id").alias("heap"))
        links.write.mode("overwrite").partitionBy("heap").parquet(f"{self.links_path}/batch_id={batch_id}")
        links = self.spark.read.schema("src long, dst long").parquet(f"{self.links_path}/batch_id={batch_id}").select("src", "dst")
        before = self.nodes.current(before=batch_id)
        self.nodes.merge(self._first(links) if before is None else self._changed(before, links, batch_id), batch_id)

    def _first(self, links: DataFrame) -> DataFrame:
        """All nodes of the first links, ranked by the loop that suits a whole graph."""
        g = Graph.from_links(links.unionByName(self.pages)).keep()
        prepared = prepare(g, self.params)
        try:
            ranks = settled_ranks(prepared, self.params, self.precision)
        finally:
            prepared.release()
        score = F.col("rank") * (prepared.num_nodes / self.params.teleport())
        return g.vertices.join(ranks, "node").select("node", "out_degree", score.alias("score"), F.lit(0.0).alias("left"))

    def _links_of(self, senders: DataFrame, last: int) -> DataFrame:
        """Links ``(src, dst, m)`` of ``senders(node)`` up to batch ``last``, reading only the files that hold them."""
        heaps = [r[0] for r in senders.select(_heap("node")).distinct().collect()]  # at most FILES
        links = self.spark.read.schema(LINKS).parquet(self.links_path).where(F.col("heap").isin(heaps))
        links = links.where(F.col("dst").isNotNull() & (F.col("batch_id") <= last))
        own = links.join(senders.select(F.col("node").alias("src")), "src", "left_semi")
        return own.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))

    def _changed(self, before: DataFrame, links: DataFrame, batch_id: int) -> DataFrame:
        """The nodes that differ after new links, settled."""
        resolved = links.where("dst is not null")
        added = resolved.groupBy(F.col("src").alias("node")).agg(link_count(resolved).alias("more")).checkpoint()
        ends = links.select(F.explode(F.array("src", "dst")).alias("node")).where("node is not null").distinct()
        none = F.lit(0).cast("long")
        state = (
            before.join(ends.withColumn("seen", F.lit(True)), "node", "full")
            .join(added, "node", "left")
            .select(
                "node",
                F.coalesce("out_degree", none).alias("old_degree"),
                (F.coalesce("out_degree", none) + F.coalesce("more", none)).alias("out_degree"),
                F.coalesce("score", F.lit(0.0)).alias("score"),
                F.coalesce("left", F.lit(1.0)).alias("left"),  # a new node is due the floor rank
                (F.col("score").isNull() | F.col("more").isNotNull()).alias("changed"),
            )
            .checkpoint()
        )
        new = resolved.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("new"))
        senders = state.join(added.select("node"), "node", "left_semi").withColumnRenamed("node", "src")
        share = F.col("m") / F.col("out_degree")
        earlier = F.when(F.col("old_degree") > 0, (F.col("m") - F.coalesce("new", none)) / F.col("old_degree")).otherwise(0.0)
        given = (
            self._links_of(added, batch_id)
            .join(new, ["src", "dst"], "left")
            .join(senders, "src")
            .select("dst", (F.col("score") * self.params.damping * (share - earlier)).alias("sent"))
        )
        state = self._received(state.drop("old_degree"), given, F.lit(False))
        due = F.abs("left") > self.precision * F.greatest(F.abs("score"), F.lit(1.0))
        while True:
            moving = state.where(due)
            if moving.isEmpty():
                return state.where("changed").drop("changed")
            sending = moving.select(F.col("node").alias("src"), (F.col("left") * self.params.damping / F.col("out_degree")).alias("each"))
            links = self._links_of(moving.where("out_degree > 0"), batch_id)
            given = links.join(sending, "src").select("dst", (F.col("each") * F.col("m")).alias("sent"))
            state = self._received(state, given, due)

    def _received(self, state: DataFrame, given: DataFrame, moved) -> DataFrame:
        """``state`` after nodes that ``moved`` took what was due to them, and others got what was ``sent``."""
        arrived = given.groupBy(F.col("dst").alias("node")).agg(F.sum("sent").alias("sent"))
        rest = F.when(moved, 0.0).otherwise(F.col("left"))
        return (
            state.join(arrived, "node", "left")
            .select(
                "node",
                "out_degree",
                (F.col("score") + F.when(moved, F.col("left")).otherwise(0.0)).alias("score"),
                (rest + F.coalesce("sent", F.lit(0.0))).alias("left"),
                (F.col("changed") | moved | F.col("sent").isNotNull()).alias("changed"),
            )
            .checkpoint()
        )

    def ranks(self) -> DataFrame:
        """``node_id, rank, batch_id`` after the latest batch; the floor rank of a graph of pages alone if none came."""
        if self.nodes.latest_batch() is None:
            self.add(self.spark.createDataFrame([], "src_id long, dst_id long"), -1)
        current = self.nodes.current()
        floor = self.params.teleport() / max(1, current.count())
        last = F.lit(self.nodes.latest_batch()).cast("long")
        return current.select(F.col("node").alias("node_id"), (F.col("score") * floor).alias("rank"), last.alias("batch_id"))


def incremental_rank(
    links: DataFrame, pages: DataFrame, out: str, params: RankParams = RankParams(), precision: float = 1e-3
) -> DataFrame:
    """Keep crawl-graph ranks fresh as link rows arrive: ``node_id, rank, batch_id``.

    These are the ranks that endless propagation leads to, whatever order links
    came in.  What is still due to a node stays below ``precision`` of its score.
    """
    live = LiveRanks(pages, f"{out}/live", params, precision)
    run_until_caught_up(start_stream(dedup_links(links).writeStream.foreachBatch(live.add), out))
    return live.ranks()

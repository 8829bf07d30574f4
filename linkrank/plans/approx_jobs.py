"""Approximate statistics jobs: node counts, degree quantiles, heavy targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.columns import tokens
from linkrank.operators import approx
from linkrank.session import read_table
from linkrank.sources import crawl


def approx_text_distinct_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct nodes of the text graph and its exact edge count.

    One scan: every token is a node id; every token after the first on a
    line is an edge.
    """
    toks = read_table(spark, tables_dir, "adjacency_lines").select(
        F.posexplode(tokens("line")).alias("pos", "tok")
    )
    return toks.agg(
        F.approx_count_distinct("tok", 0.01).cast("double").alias("approx_nodes"),
        F.coalesce(F.sum((F.col("pos") > 0).cast("long")), F.lit(0)).alias("approx_edges"),
    )


def approx_edge_distinct_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated node count of the crawl graph, never-fetched targets included."""
    links = read_table(spark, tables_dir, "link_edges")
    pages = read_table(spark, tables_dir, "web_nodes")
    ids = pages.select(F.col("node_id").alias("id")).unionByName(
        links.select(F.explode(F.array("src_id", "dst_id")).alias("id"))
    )
    return approx.approx_distinct(ids.where(F.col("id").isNotNull()), "id")


def approx_edge_out_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and upper percentiles of out-degree over all crawl-graph nodes."""
    links = read_table(spark, tables_dir, "link_edges")
    pages = read_table(spark, tables_dir, "web_nodes")
    return approx.degree_quantiles(crawl.crawl_graph(links, pages).vertices)


def approx_edge_heavy_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages receiving at least 1% of all links, with estimated link counts."""
    links = crawl.clean_links(read_table(spark, tables_dir, "link_edges"))
    hh = approx.heavy_hitters(links, "dst_id", fraction=0.01, counters=2000)
    return hh.select(F.col("key").alias("node_id"), F.col("approx_count").alias("approx_in_degree"))

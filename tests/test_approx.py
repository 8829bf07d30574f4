"""Approximate statistics stay inside their stated error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from linkrank.plans import approx_jobs as aj
from linkrank.plans import crawl_jobs as cj
from linkrank.plans import text_jobs as tj


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_distinct_nodes(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    row = aj.approx_text_distinct_nodes(spark, folder).first()
    v = tj.load_graph(spark, folder)
    assert abs(row.approx_nodes - v.vertices.count()) <= 0.05 * v.vertices.count()
    assert row.approx_edges == v.edges.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_crawl_estimates(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    g = cj.load_graph(spark, folder)
    n = g.vertices.count()
    assert abs(aj.approx_edge_distinct_nodes(spark, folder).first().approx_nodes - n) <= 0.05 * n
    degrees = sorted(r.out_degree for r in g.vertices.collect())
    for row in aj.approx_edge_out_degree_quantiles(spark, folder).collect():
        positions = [i for i, d in enumerate(degrees, 1) if d == row.out_degree]
        assert positions, row
        target = row.percentile * n
        assert min(abs(p - target) for p in positions) <= 0.01 * n or positions[0] <= target <= positions[-1]
    e = g.edges.count()
    exact = {r.node: r.in_degree for r in g.edges.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("in_degree")).collect()}
    got = {r.node_id: r.approx_in_degree for r in aj.approx_edge_heavy_targets(spark, folder).collect()}
    for node, c in exact.items():
        if c >= 0.01 * e:
            assert node in got
    for node, est in got.items():
        assert exact[node] >= 0.009 * e
        assert abs(est - exact[node]) <= 0.001 * e


def test_pages_with_only_unresolved_links_count_as_nodes(spark, scratch):
    links = [(i, None, None, 0) for i in range(100)] + [(0, 500, None, 1)]
    spark.createDataFrame(links, "src_id long, dst_id long, seen_at timestamp, link_pos int").write.parquet(f"{scratch}/link_edges.parquet")
    spark.createDataFrame([(900,)], "node_id long").write.parquet(f"{scratch}/web_nodes.parquet")
    assert abs(aj.approx_edge_distinct_nodes(spark, scratch).first()[0] - 102) <= 5

"""What a ranking step passes between tasks, and that long link lists are split over them."""

from pyspark.sql import functions as F

from linkrank.operators.spread import SpreadRanks, _sent


def spread(spark, links, chunk_size, parts=3):
    edges = spark.createDataFrame(links, "src long, dst long, m long")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    degrees = edges.groupBy(F.col("src").alias("node")).agg(F.sum("m").alias("out_degree"))
    nodes = ends.join(degrees, "node", "left").fillna(0)
    chunks = F.ceil(F.col("out_degree") / chunk_size).cast("long")
    return SpreadRanks(nodes.select("node", "out_degree", chunks.alias("nchunks"), F.lit(1.0).alias("rank")), edges, parts, 10)


def test_a_step_passes_one_number_per_target_and_part(spark):
    ranks = spread(spark, [(n, t, 2) for n in range(100) for t in (1000, 1001)], chunk_size=100)
    sent = ranks.links.union(ranks.values).mapPartitionsWithIndex(_sent).collect()
    assert sum(len(body) for _, (_, _, body) in sent) == 8 * 2 * 3
    ranks.step(0.0, 0.85, 0.001)
    got = {r.node: r["rank"] for r in ranks.table().collect()}
    assert got[1000] == got[1001] and abs(got[1000] - 42.5) < 1e-12 and got[0] == 0.0
    ranks.release()


def test_a_long_link_list_lies_in_several_parts(spark):
    links = [(0, n, 1) for n in range(1, 91)] + [(n, 0, 1) for n in range(1, 91)]
    ranks = spread(spark, links, chunk_size=10)
    assert all(len(v[1]) > 30 for _, v in ranks.links.collect()) and ranks.links.count() == 3
    assert abs(ranks.step(0.0, 1.0, 0.5)[1] - 91.0) < 1e-9
    ranks.step(0.0, 1.0, 0.5)
    got = {r.node: r["rank"] for r in ranks.table().collect()}
    assert len(got) == 91 and abs(got[0] - 1.0) < 1e-9 and abs(got[5] - 1.0) < 1e-9
    ranks.release()


def test_ranks_are_written_every_few_steps(spark):
    ranks = spread(spark, [(0, 1, 1), (1, 0, 1)], chunk_size=10)
    written = []
    for _ in range(6):
        ranks.step(0.1, 0.85, 0.001)
        written.append(ranks.values.isCheckpointed())
    assert written == [False] * 4 + [True, False]
    ranks.release()

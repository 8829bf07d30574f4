"""Streaming jobs end in the same state as the batch jobs, whatever the batching.

The input table is split into several files in shuffled order, streamed one
file per batch, stopped half way and started again; copies of early rows
arrive again at the very end, as a late re-delivery.
"""

import os
import random

import pytest
from pyspark.sql import functions as F
from linkrank.streaming.live_ranks import LiveRanks
from tests.test_rank_properties import brute_force


def split_table(spark, src_dir, name, folder, parts=4, late_copies=True):
    """Write ``name`` as shuffled part files, the last one repeating early rows."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    shuffled = df.orderBy(F.rand(7)).withColumn("_part", (F.rand(11) * parts).cast("int"))
    files = []
    for p in range(parts):
        path = os.path.join(folder, f"{name}-{p:04d}.parquet")
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path + ".dir")
        files.append(path)
    if late_copies:
        df.limit(50).coalesce(1).write.parquet(os.path.join(folder, f"{name}-9999.parquet.dir"))
        files.append(os.path.join(folder, f"{name}-9999.parquet"))
    return files


def move_in(folder, files):
    """Make prepared part files visible to the stream under their table name."""
    for f in files:
        d = f + ".dir"
        part = [x for x in os.listdir(d) if x.startswith("part-")][0]
        os.link(os.path.join(d, part), f)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def link_stream_folder(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    files = split_table(spark, src, "link_edges", scratch)
    return src, scratch, files


def test_live_ranks_follow_batches(spark, scratch):
    """Pages that gain links, new pages, repeated and unresolved links: always the settled ranks."""
    pick = random.Random(6)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(1500)] + [(7, None), (1000, None)]
    pages = spark.createDataFrame([(n,) for n in range(320)], "node_id long")
    live = LiveRanks(pages, scratch, precision=1e-4)
    batches = [edges, [(3, 5), (3, 5), (3, 400), (400, 3), (2000, None)], [(401, 402)]]
    seen = []
    for i, batch in enumerate(batches):
        seen += batch
        live.add(spark.createDataFrame(batch, "src_id long, dst_id long"), i)
        if i == 1:  # a batch that is delivered again changes nothing
            live.add(spark.createDataFrame(batch, "src_id long, dst_id long"), i)
        nodes = set(range(320)) | {n for e in seen for n in e if n is not None}
        want, _ = brute_force(nodes, [e for e in seen if e[1] is not None], iterations=250, limit=300)
        got = {r.node_id: r["rank"] for r in live.ranks().collect()}
        assert got == pytest.approx(want, rel=2e-3)
    # the last batch wrote its own pages only
    assert spark.read.parquet(f"{scratch}/nodes/changes/batch_id=2").count() == 2

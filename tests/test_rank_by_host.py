"""Per-host rank totals over small hand-made rank and page tables."""

import math

from linkrank.plans.crawl_jobs import rank_by_host


def test_every_node_counts_once_and_totals_are_whole(spark):
    ranks = spark.createDataFrame(
        [(1, 0.5), (2, 0.25), (3, 0.125), (4, 0.0625), (5, 0.03125)], "node_id long, rank double"
    )
    # Page 1 is repeated exactly, page 4 has no host, page 5 was never fetched.
    pages = spark.createDataFrame(
        [(1, "a.example"), (1, "a.example"), (2, "a.example"), (3, "b.example"), (4, None),
         (None, "c.example")],
        "node_id long, host string",
    )
    rows = rank_by_host(ranks, pages).collect()
    got = [(r.host, r.pages, r.rank_total, r.max_rank) for r in rows]
    assert got == [
        ("a.example", 2, 0.75, 0.5),
        ("b.example", 1, 0.125, 0.125),
        (None, 2, 0.09375, 0.0625),
    ]
    assert math.isclose(sum(r.rank_total for r in rows), 0.96875)

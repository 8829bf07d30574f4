"""Command line: profile and rank a graph, writing the three reports.

    spark-submit linkrank/cli.py text  <adjacency folder> <output> [--iterations K] [--strict]
    spark-submit linkrank/cli.py crawl <tables folder>    <output> [--iterations K] [--strict]

``text`` reads adjacency-list text files; ``crawl`` reads
``link_edges.parquet`` and ``web_nodes.parquet`` from a folder.  Without
``--iterations`` (or with 0) the run stops when no node moves by the
tolerance.  The output folder gets ``Graph_property/``, ``results_ranked/``,
``statistics/`` and ``history/``; existing reports are not overwritten
unless ``--overwrite`` is given.  With ``--snapshots FOLDER`` every step is kept
there, and the same command continues a run that was stopped.  ``--strict`` fails
if a link's target has no line or page of its own, or a node has several.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from linkrank.operators.rank import RankParams
from linkrank.plans import runs
from linkrank.session import read_table
from linkrank.sinks.snapshots import SnapshotTable
from linkrank.sources.crawl import crawl_graph, strict_violations
from linkrank.sources.text import check_strict


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkrank", description=__doc__.split("\n")[0])
    parser.add_argument("kind", choices=["text", "crawl"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--iterations", type=int, default=0)
    parser.add_argument("--damping", type=float, default=0.85)
    parser.add_argument("--tolerance", type=float, default=1e-3)
    parser.add_argument("--max-iterations", type=int, default=200)
    parser.add_argument("--strict", action="store_true")
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--snapshots")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("linkrank").getOrCreate()
    params = RankParams(
        damping=args.damping, tolerance=args.tolerance, max_iterations=args.max_iterations
    )
    mode = "overwrite" if args.overwrite else "errorifexists"
    snapshots = SnapshotTable(spark, args.snapshots) if args.snapshots else None
    if args.kind == "text":
        result = runs.analyze_text(
            spark, args.input, args.output, args.iterations, params, strict=args.strict, mode=mode, snapshots=snapshots
        )
    else:
        links, pages = (read_table(spark, args.input, t) for t in ("link_edges", "web_nodes"))
        if args.strict:
            check_strict(strict_violations(links, pages))
        g = crawl_graph(links, pages)
        result = runs.analyze(g, args.output, args.iterations, params, mode=mode, snapshots=snapshots)
    print(f"steps: {result.ranking.run.iterations}")
    for row in result.ranking.top.collect():
        print(f"{row.position}\t{row.node}\t{row.rank}")


if __name__ == "__main__":
    main()

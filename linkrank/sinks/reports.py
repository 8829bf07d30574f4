"""Text reports, built as DataFrames of ``(line_no, line)`` and written in order.

* The graph-property report: a summary block, then one out-degree line per
  node in id order.
* The ranking: one ``node<TAB>rank`` line per node, best first.  Ranks are
  written as the shortest decimal that reads back as the same double
  (values below 0.001 use an exponent, e.g. ``7.5E-5``).
* The run statistics: step count, loop timings and the top 10.

Reports are written as text folders of part files; the part files, read in
file-name order, give the lines in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.functions.columns import decimal_text, rank_order
from linkrank.operators.order import ranked, with_position
from linkrank.operators.rank import Run

LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), False), T.StructField("line", T.StringType(), True)]
)

# Wording of the graph-property report, in the order the lines appear.
REPORT_TITLE = "Graph Property Summary:\t"
REPORT_DETAILS = "Following are details of each node's out-degrees:"
# Wording of the run-statistics report.
STATS_TOP_HEADER = "Highest ranks, best first:"


def _numbered(rows: list) -> DataFrame:
    """Turn ``(line_no, line column)`` pairs of a one-row frame into rows."""
    return F.explode(
        F.array(*[F.struct(F.lit(n).cast("long").alias("line_no"), c.alias("line")) for n, c in rows])
    )


def graph_report_lines(summary: DataFrame, vertices: DataFrame, node: str = "node") -> DataFrame:
    """The graph-property report as ``(line_no, line)`` rows.

    The ten summary lines come from the one-row ``summary``; the per-node
    lines are numbered in id order without collecting anything to one task.
    """
    header = summary.select(
        _numbered(
            [
                (1, F.lit(REPORT_TITLE)),
                (2, F.lit("")),
                (3, F.format_string("number of nodes = %d", "num_nodes")),
                (4, F.format_string("number of edges (directional) = %d", "num_edges")),
                (
                    5,
                    F.format_string(
                        "node [%s] has min out-degree = %s",
                        F.col("min_node").cast("string"),
                        F.col("min_out_degree").cast("string"),
                    ),
                ),
                (
                    6,
                    F.format_string(
                        "node [%s] has max out-degree = %s",
                        F.col("max_node").cast("string"),
                        F.col("max_out_degree").cast("string"),
                    ),
                ),
                (7, F.format_string("average of out-degree = %.6f", "avg_out_degree")),
                (8, F.lit("")),
                (9, F.lit(REPORT_DETAILS)),
                (10, F.lit("")),
            ]
        ).alias("r")
    ).select("r.line_no", "r.line")
    per_node = with_position(
        vertices.select(node, "out_degree"), [F.col(node).asc()], name="line_no", offset=10
    ).select(
        "line_no",
        F.format_string(
            "node [%s] has out-degree = %d", F.col(node).cast("string"), F.col("out_degree")
        ).alias("line"),
    )
    return header.unionByName(per_node)


def ranked_lines(ranks: DataFrame, node: str = "node") -> DataFrame:
    """The full ranking ``(position, node, rank, line)``, best first."""
    positioned = with_position(ranks.select(node, "rank"), rank_order("rank", node))
    return positioned.select(
        "position",
        node,
        "rank",
        F.concat_ws("\t", F.col(node).cast("string"), decimal_text("rank")).alias("line"),
    )


def statistics_lines(spark: SparkSession, run: Run, top: DataFrame, node: str = "node") -> DataFrame:
    """The run-statistics report: step count, loop timings, then the top rows."""
    head = spark.createDataFrame(
        [
            (1, f"number of iterations = {run.iterations}"),
            (2, f"execution time for first 10 runs = {run.first10_seconds:.3f} seconds"),
            (3, f"total execution time = {run.loop_seconds:.3f} seconds"),
            (4, ""),
            (5, STATS_TOP_HEADER),
        ],
        LINES_SCHEMA,
    )
    body = top.select(
        (F.col("position") + 5).cast("long").alias("line_no"),
        F.concat_ws("\t", F.col(node).cast("string"), decimal_text("rank")).alias("line"),
    )
    return head.unionByName(body)


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(line_no, line)`` rows as a text folder in ``line_no`` order.

    The rows are range-partitioned on ``line_no`` and sorted inside each
    part, so part files in name order hold the lines in order.  The default
    mode refuses to overwrite an existing report.
    """
    (
        lines.repartitionByRange("line_no")
        .sortWithinPartitions("line_no")
        .select(F.coalesce(F.col("line"), F.lit("")).alias("line"))
        .write.mode(mode)
        .text(path)
    )


def write_ranked(ranks: DataFrame, path: str, node: str = "node", mode: str = "errorifexists") -> None:
    """Write the full ranking as ``node<TAB>rank`` lines, best first.

    One range-partitioned sort: part ``i`` holds the ``i``-th range of the
    order, so the part files in name order are the ranking in order.
    """
    (
        ranked(ranks, node)
        .select(F.concat_ws("\t", F.col(node).cast("string"), decimal_text("rank")).alias("line"))
        .write.mode(mode)
        .text(path)
    )

"""Adjacency-list text: one node per line, ``node [target ...]``.

Tokens are maximal runs of non-whitespace (space, tab, CR, LF, VT, FF).  A
line without tokens is ignored.  The first token is the node, the others are
its targets in line order.  Ids are exact strings: case, digits and leading
zeros are kept, and nothing is ever parsed as a number.

Graph semantics: every token is a node; every target token is one edge, so
repeated targets, self-loops and several lines for one node all count.  A
target that never starts a line becomes a dangling node.  The strict checks
below report those cases for runs that must reject them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.functions.columns import tokens
from linkrank.graph import Graph
from linkrank.operators.profile import violations_from_rows

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of a text file or folder as ``(line, source_file)``.

    The schema is fixed (one string per line); ids are never inferred.
    """
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("source_file")
    )


def parse_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed records ``(node, out_links, ...)``, one per line holding a token.

    Other input columns (such as ``source_file``) are kept.  Repeated input
    rows stay repeated.
    """
    toks = tokens(line_col)
    keep = [c for c in lines.columns if c != line_col]
    return (
        lines.select(toks.alias("_t"), *keep)
        .where(F.size("_t") > 0)
        .select(
            F.get("_t", 0).alias("node"),
            F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0))).alias("out_links"),
            *keep,
        )
    )


def edge_list(adjacency: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per target token, repeats and self-loops kept."""
    return adjacency.select(
        F.col("node").alias("src"), F.explode("out_links").alias("dst")
    )


def _token_rows(adjacency: DataFrame, first: str, rest: str) -> DataFrame:
    """One row per token of each line, built in a single pass over the lines.

    The line's node gets ``first`` = its number of targets and ``rest`` = 1;
    each target gets ``first`` = 0 and ``rest`` = 0.
    """
    head = F.array(
        F.struct(
            F.col("node").alias("node"),
            F.size("out_links").cast("long").alias(first),
            F.lit(1).cast("long").alias(rest),
        )
    )
    tail = F.transform(
        "out_links",
        lambda t: F.struct(
            t.alias("node"), F.lit(0).cast("long").alias(first), F.lit(0).cast("long").alias(rest)
        ),
    )
    return adjacency.select(F.explode(F.concat(head, tail)).alias("_r")).select(
        "_r.node", f"_r.{first}", f"_r.{rest}"
    )


def text_vertices(adjacency: DataFrame) -> DataFrame:
    """Vertex table ``(node, out_degree, declared, line_count)``.

    ``declared`` tells a node that starts some line from a target that never
    does; ``line_count`` counts the lines a node starts.  One aggregation over
    line rows and target rows; its partial step collapses hub targets before
    the shuffle.
    """
    rows = _token_rows(adjacency, "_out", "_lines")
    return (
        rows.groupBy("node")
        .agg(
            F.sum("_out").alias("out_degree"),
            F.sum("_lines").alias("line_count"),
        )
        .select(
            "node",
            "out_degree",
            (F.col("line_count") > 0).alias("declared"),
            "line_count",
        )
    )


def text_graph(lines: DataFrame, line_col: str = "line") -> Graph:
    """Build the graph of an adjacency text given as a DataFrame of lines."""
    adjacency = parse_adjacency(lines.select(line_col), line_col)
    links = adjacency.select(F.col("node").alias("src"), F.explode_outer("out_links").alias("dst"))
    return Graph(text_vertices(adjacency), edge_list(adjacency), links)


def strict_violations(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Problems a strict run rejects: ``(node, issue, occurrences)``.

    * ``undeclared_target`` - a target that never starts a line, with its
      number of target tokens;
    * ``repeated_node`` - a node starting two or more lines, with that
      number of lines (exact repeats included).
    """
    adjacency = parse_adjacency(lines.select(line_col), line_col)
    rows = _token_rows(adjacency, "_refs", "_decl").select(
        "node",
        "_decl",
        # a target token is one reference; the line's own node is none
        (F.col("_decl") == 0).cast("long").alias("_refs"),
    )
    return violations_from_rows(rows)


class StrictModeError(ValueError):
    """Raised when a strict run finds undeclared targets or repeated nodes."""


def check_strict(violations: DataFrame) -> None:
    """Fail when any strict-mode violation exists (one bounded ``limit(1)`` probe)."""
    sample = violations.limit(5).collect()
    if sample:
        shown = ", ".join(f"{r['issue']}:{r['node']}" for r in sample)
        raise StrictModeError(f"strict mode rejects the graph: {shown}")

"""Helpers shared by the tests: small graphs from text, and SQL comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from linkrank.sources.text import text_graph

TABLES = [
    "adjacency_lines", "link_edges", "web_nodes", "rank_checkpoints", "part", "lineitem",
    "orders", "customer", "supplier", "pages",
]


def lines_df(spark, text: str, sep: str = " / "):
    """A lines table from ``a b / b c`` style text (``/`` separates lines)."""
    rows = [(line, "t.txt") for line in text.split(sep)]
    return spark.createDataFrame(rows, "line string, source_file string")


def graph_of(spark, text: str, sep: str = " / "):
    return text_graph(lines_df(spark, text, sep))


def duck_rows(sql: str, sf_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def tables_graph(folder: str, kind: str) -> tuple[set, list]:
    """Nodes and edges of the ``text`` or ``crawl`` graph in ``folder``, read without Spark."""
    if kind == "text":
        lines = [line.split() for line in duck_rows("SELECT line FROM adjacency_lines", folder)["line"]]
        return {t for line in lines for t in line}, [(line[0], t) for line in lines if line for t in line[1:]]
    links = duck_rows("SELECT DISTINCT src_id, link_pos, coalesce(dst_id, -1) AS dst_id FROM link_edges", folder)
    edges = [(int(s), int(d)) for s, d in zip(links.src_id, links.dst_id) if d != -1]
    pages = duck_rows("SELECT DISTINCT node_id FROM web_nodes", folder)["node_id"]
    return {int(n) for n in pages} | {int(s) for s in links.src_id} | {d for _, d in edges}, edges


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "year") and hasattr(v, "hour"):
        return pd.Timestamp(v)
    return v


def _key(row):
    return tuple(
        (0, "") if x is None else (1, f"{x:.6e}" if isinstance(x, float) else str(x)) for x in row
    )


def compare(spark_rows, duck: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12):
    """None when the two bags of rows agree (floats within tolerance), else a message."""
    a = [tuple(_norm(x) for x in r) for r in spark_rows]
    b = [tuple(_norm(x) for x in r) for r in duck.itertuples(index=False, name=None)]
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    a.sort(key=_key)
    b.sort(key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return f"width {len(x)} != {len(y)}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"row {i}: {x} != {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i}: {x} != {y}"
            elif u != v:
                return f"row {i}: {x} != {y}"
    return None

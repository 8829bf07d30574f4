"""Crawl tables: a link table and a page table.

``link_edges(src_id, dst_id, seen_at, link_pos)`` has one row per link found
on a fetched page; re-delivered pages repeat their rows exactly, and a link
that could not be resolved has a null ``dst_id``.  ``web_nodes(node_id, url,
host, first_seen)`` lists known pages, with some exact repeats.

Graph semantics: each distinct ``(src_id, link_pos)`` with a non-null
``dst_id`` is one edge ``src_id -> dst_id`` (copies count once; repeated
targets and self-links count).  Nodes are the pages of ``web_nodes``, every
``src_id``, also when none of its links was resolved, and every ``dst_id``;
targets that were never fetched become dangling nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.graph import Graph, declared

LINK_KEY = ["src_id", "link_pos"]


def clean_links(link_edges: DataFrame) -> DataFrame:
    """One row per distinct ``(src_id, link_pos)`` whose ``dst_id`` is not null.

    Rows sharing that key are exact copies, so the de-duplication keeps any
    one of them.  It is an aggregation keyed by the whole link key, so a
    page with a huge number of links still spreads over many tasks, and the
    partial step drops copies inside a partition before the shuffle.
    """
    return (
        link_edges.where(F.col("dst_id").isNotNull())
        .select("src_id", "link_pos", "dst_id", "seen_at")
        .dropDuplicates(LINK_KEY)
    )


def unresolved_links(link_edges: DataFrame) -> DataFrame:
    """Raw link rows whose target could not be resolved (the quarantine)."""
    return link_edges.where(F.col("dst_id").isNull())


def page_ids(web_nodes: DataFrame) -> DataFrame:
    """Distinct known page ids as ``node``."""
    return web_nodes.select(F.col("node_id").alias("node")).where(
        F.col("node").isNotNull()
    ).distinct()


def link_rows(link_edges: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """The crawl as link rows ``(src, dst)``; ``dst`` is null for pages and unresolved links.

    Copies of a link are dropped before anything else, in one pass over the table.
    """
    links = link_edges.select("src_id", "link_pos", "dst_id").dropDuplicates(LINK_KEY)
    return links.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")).unionByName(
        declared(web_nodes.select(F.col("node_id").alias("node")))
    )


def crawl_graph(link_edges: DataFrame, web_nodes: DataFrame) -> Graph:
    """Graph of the crawl: clean links as edges; pages and both ends of links as nodes."""
    return Graph.from_links(link_rows(link_edges, web_nodes))


def links_between_pages(link_edges: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """One row per distinct ``(src_id, link_pos)``, with ``known``: whether both ends are pages.

    A page that a large share of all links point to makes one large join key,
    which the adaptive skew join splits.
    """
    pages = page_ids(web_nodes)
    links = link_edges.select("src_id", "link_pos", "dst_id", "seen_at").dropDuplicates(LINK_KEY)
    for end in ("src", "dst"):
        known = pages.select(F.col("node").alias(f"{end}_id"), F.lit(True).alias(f"_{end}"))
        links = links.join(known, f"{end}_id", "left")
    known = F.col("_src").isNotNull() & F.col("_dst").isNotNull()
    return links.select("src_id", "link_pos", "dst_id", "seen_at", known.alias("known"))


def site_graph(link_edges: DataFrame, web_nodes: DataFrame) -> Graph:
    """Graph of hosts: each clean link between pages with a host links their hosts.

    Links are counted per ``(source host, target page)`` before the target's host
    is looked up, so a page that many link to brings one row per host to that join.
    """
    hosts = (
        web_nodes.where("node_id is not null and host is not null")
        .groupBy("node_id")
        .agg(F.min("host").alias("host"))
    )
    sources = hosts.select(F.col("node_id").alias("src_id"), F.col("host").alias("src"))
    targets = hosts.select(F.col("node_id").alias("dst_id"), F.col("host").alias("dst"))
    edges = (
        clean_links(link_edges)
        .join(sources, "src_id")
        .groupBy("src", "dst_id")
        .agg(F.count("*").alias("m"))
        .join(targets, "dst_id")
        .groupBy("src", "dst")
        .agg(F.sum("m").alias("m"))
    )
    named = declared(web_nodes.select(F.col("host").alias("node")))
    return Graph.from_links(edges.unionByName(named, allowMissingColumns=True))


def crawl_vertices(link_edges: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """Vertex table ``(node_id, out_degree, declared)``; declared = a known page."""
    links = clean_links(link_edges)
    # each link yields its page (one link out) and its target, in one pass
    rows = links.select(
        F.explode(
            F.array(
                F.struct(F.col("src_id").alias("node_id"), F.lit(1).cast("long").alias("_out")),
                F.struct(F.col("dst_id").alias("node_id"), F.lit(0).cast("long").alias("_out")),
            )
        ).alias("_r")
    ).select("_r.node_id", "_r._out", F.lit(False).alias("_page"))
    no_links = F.lit(0).cast("long").alias("_out")
    rows = rows.unionByName(
        web_nodes.where(F.col("node_id").isNotNull()).select(
            "node_id", no_links, F.lit(True).alias("_page")
        )
    ).unionByName(
        unresolved_links(link_edges).where(F.col("src_id").isNotNull()).select(
            F.col("src_id").alias("node_id"), no_links, F.lit(False).alias("_page")
        )
    )
    return rows.groupBy("node_id").agg(
        F.sum("_out").alias("out_degree"), F.max("_page").alias("declared")
    )


def validation_counts(link_edges: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """Defect counts of the crawl tables, one ``(issue, rows)`` row per issue.

    ``null_dst`` link rows with no target; ``repeated_delivery`` link rows
    beyond the first per ``(src_id, link_pos)``; ``null_seen_at`` link rows
    without a fetch time; ``undeclared_target`` distinct targets that are not
    pages; ``repeated_node_row`` page rows beyond the first per ``node_id``.
    """
    per_link = link_edges.groupBy(*LINK_KEY).agg(
        F.count("*").alias("n"),
        F.sum(F.col("dst_id").isNull().cast("long")).alias("null_dst"),
        F.sum(F.col("seen_at").isNull().cast("long")).alias("null_seen"),
    )
    link_stats = per_link.agg(
        F.coalesce(F.sum("null_dst"), F.lit(0)).alias("null_dst"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_delivery"),
        F.coalesce(F.sum("null_seen"), F.lit(0)).alias("null_seen_at"),
    )
    page_rows = web_nodes.groupBy("node_id").agg(F.count("*").alias("n"))
    node_stats = page_rows.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_node_row")
    )
    targets = link_edges.where(F.col("dst_id").isNotNull()).select(
        F.col("dst_id").alias("node_id")
    ).distinct()
    undeclared = targets.join(
        web_nodes.select("node_id").where(F.col("node_id").isNotNull()),
        "node_id",
        "left_anti",
    ).agg(F.count("*").alias("undeclared_target"))
    return (
        _as_issue_rows(link_stats, ["null_dst", "repeated_delivery", "null_seen_at"])
        .unionByName(_as_issue_rows(undeclared, ["undeclared_target"]))
        .unionByName(_as_issue_rows(node_stats, ["repeated_node_row"]))
    )


def _as_issue_rows(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row aggregate's columns into ``(issue, rows)`` rows."""
    cells = [
        F.struct(F.lit(n).alias("issue"), F.col(n).cast("long").alias("rows")) for n in names
    ]
    return one_row.select(F.explode(F.array(*cells)).alias("r")).select("r.issue", "r.rows")


def strict_violations(link_edges: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """What strict mode rejects, as ``(issue, node)``: link ends that are no page, and repeated pages."""
    ends = link_edges.select(F.explode(F.array("src_id", "dst_id")).alias("node")).where("node is not null")
    unknown = ends.distinct().join(page_ids(web_nodes), "node", "left_anti").select(
        F.lit("unknown_page").alias("issue"), "node"
    )
    repeated = web_nodes.groupBy(F.col("node_id").alias("node")).agg(F.count("*").alias("n")).where("n > 1")
    return unknown.unionByName(repeated.select(F.lit("repeated_page").alias("issue"), "node"))


def undeclared_targets(link_edges: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """Never-fetched targets ``(node_id, in_links, linking_pages)``.

    ``in_links`` counts the clean edges pointing at the target and
    ``linking_pages`` the distinct pages they come from.  Counting happens per
    ``(target, page)`` first, so a hot target is pre-aggregated map-side.
    """
    links = clean_links(link_edges)
    per_pair = links.groupBy("dst_id", "src_id").agg(F.count("*").alias("n"))
    per_target = per_pair.groupBy("dst_id").agg(
        F.sum("n").alias("in_links"), F.count("*").alias("linking_pages")
    )
    pages = web_nodes.select(F.col("node_id").alias("dst_id")).where(
        F.col("dst_id").isNotNull()
    )
    return per_target.join(pages, "dst_id", "left_anti").select(
        F.col("dst_id").alias("node_id"), "in_links", "linking_pages"
    )


def adjacency_text(link_edges: DataFrame, web_nodes: DataFrame) -> DataFrame:
    """Render the crawl graph as adjacency lines ``(node_id, line)``.

    A line is the node id in decimal followed by its targets in increasing
    ``link_pos`` order, single-space separated; a node without links gives
    just its id.  The text format puts a node's whole link list on one line,
    so each source's links are gathered into one row here (sorted by
    position inside that row); everything else stays distributed.
    """
    links = clean_links(link_edges)
    per_src = links.groupBy(F.col("src_id").alias("node_id")).agg(
        F.array_sort(F.collect_list(F.struct("link_pos", "dst_id"))).alias("_links")
    )
    rendered = per_src.select(
        "node_id",
        F.concat_ws(
            " ",
            F.col("node_id").cast("string"),
            F.transform("_links", lambda x: x["dst_id"].cast("string")),
        ).alias("_line"),
    )
    nodes = crawl_graph(link_edges, web_nodes).vertices.select(F.col("node").alias("node_id"))
    return nodes.join(rendered, "node_id", "left").select(
        "node_id", F.coalesce("_line", F.col("node_id").cast("string")).alias("line")
    )

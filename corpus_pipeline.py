"""From raw documents to training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the next one's
documents; stages hand each other written Parquet tables.  All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import decontaminate, packing, quality, simhash
from linkrank.llm.batches import store
from linkrank.llm.line_dedup import LineIndex
from linkrank.session import read_table


def renamed(docs: DataFrame) -> DataFrame:
    """``docs`` with a prefix to all columns but ``text``, so that no result replaces one."""
    return docs.withColumnsRenamed({c: f"own_{c}" for c in docs.columns if c != "text"})


def restored(docs: DataFrame) -> DataFrame:
    """The columns that :func:`renamed` had, without results."""
    own = [c for c in docs.columns if c == "text" or c.startswith("own_")]
    return docs.select([F.col(c).alias(c.removeprefix("own_")) for c in own])


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as :func:`renamed`, with a ``doc_id`` that is never null and differs in every row.

    It tells the row's place in the written table, so it is the same whenever the
    table is read.  Documents that are not read from files are written first.
    """
    place = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    try:
        rows = renamed(docs).withColumns(place)
    except AnalysisException:
        rows = renamed(store(docs, "documents")).withColumns(place)
    files = sorted(r[0] for r in rows.select("_file").distinct().collect())
    firsts = docs.sparkSession.createDataFrame([(f, i << 40) for i, f in enumerate(files)], "_file string, _first long")
    return (
        rows.join(F.broadcast(firsts), "_file")
        .withColumn("doc_id", F.col("_first") + F.col("_row"))
        .drop("_file", "_row", "_first")
    )


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier fitted to the labels doesn't reject."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return restored(quality.score(renamed(docs), quality.train(docs, labels)).where("score >= 0.3"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them hold; ``n_chars`` follows the text."""
    cleaned = restored(LineIndex.empty(spark, least=10).insert(docs).clean(keyed(docs)))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(kind))
    return cleaned


def one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    rows = keyed(docs)
    groups = simhash.near_duplicates(rows, shingle=4, max_bits=4)
    return restored(rows.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontaminate.find_passages(renamed(docs), read_table(spark, tables_dir, "benchmark"))
    return restored(found.where(F.size("hits") == 0))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents with their ids, placed in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, packing.default_ranks()))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_of_similar),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""The operators applied to a folder of Parquet tables.

Each job is a function of ``(spark, tables_dir)`` that reads whole tables and
returns one row per document, piece or vector, with digests in place of texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (
    decontaminate,
    embedding_dedup,
    fill_in_middle,
    licenses,
    packing,
    page_text,
    quality,
    sharding,
    simhash,
    substring_dedup,
    vector_codes,
)
from linkrank.llm.line_dedup import LineIndex
from linkrank.llm.numbering import number_within
from linkrank.session import read_table


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each token piece of every document lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), packing.default_ranks())
    placed = packing.pack(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    )
    return placed


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document among 40, its place there, and its shard if one more is added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * 40).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * 41).alias("grown_shard"),
    )
    return number_within(sized, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents hold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = LineIndex.empty(spark, least=10).insert(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", hexed.alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of which benchmark items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier document holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = substring_dedup.without_factors(substring_dedup.duplicate_factors(docs, size=50))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = quality.train(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every embedding to others of its label at a cosine of 0.98 or more, and its group."""
    found = embedding_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document's text names or states."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"), licenses.notices(spark))


def vector_code_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight bytes, with what the code loses for it and for all of its label."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compress(vectors)
    entries = ",".join(str(x) for x in codebooks.ravel().tolist())
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, and what its text is restored to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return fill_in_middle.transform(docs).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))

"""Batches of documents limited to 8,192 characters, per language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.operators.ffd import pack_first_fit_decreasing
from cratewise.operators.reports import lower_bound
from cratewise.sources.items import items_from_table
from cratewise.sources.tables import read_table

BATCH_CHARS = 8192


def document_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as items: doc_id, size n_chars, grouped by lang; null or negative sizes left out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "n_chars")
    return items_from_table(docs, "doc_id", "n_chars", ["lang"])


def ffd_document_batching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First fit decreasing of each language's documents into batches of 8,192 characters."""
    out = pack_first_fit_decreasing(document_items(spark, tables_dir), BATCH_CHARS, ["lang"])
    return out.select(
        "lang",
        F.col("item_id").alias("doc_id"),
        F.col("weight").alias("n_chars"),
        F.col("bin_no").alias("batch_no"),
        "slot",
        "status",
    )


def document_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per batch: documents, characters, fill and doc ids in slot order."""
    batches = ffd_document_batching(spark, tables_dir)
    per = batches.groupBy("lang", "batch_no").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n_chars").cast("long").alias("chars"),
        F.sort_array(F.collect_list(F.struct("slot", "doc_id"))).alias("_docs"),
    )
    return per.select(
        "lang",
        "batch_no",
        "n_docs",
        "chars",
        (F.col("chars") / F.lit(BATCH_CHARS)).cast("double").alias("fill"),
        F.transform("_docs", lambda x: x["doc_id"]).alias("doc_ids"),
    )


def write_batch_lists(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write one row per batch listing its doc_ids in slot order."""
    document_batch_summary(spark, tables_dir).select("lang", "batch_no", "doc_ids").write.mode(
        "overwrite"
    ).parquet(path)


def document_oversize_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: documents longer than a batch, their characters and the fewest batches needed."""
    bound = lower_bound(document_items(spark, tables_dir), BATCH_CHARS, ["lang"])
    docs = document_items(spark, tables_dir)
    over = docs.filter(F.col("weight") > BATCH_CHARS).groupBy("lang").agg(
        F.sum("weight").cast("long").alias("oversize_chars")
    )
    from cratewise.operators.ffd import null_safe_join

    return null_safe_join(bound, over, ["lang"], "left").select(
        "lang",
        F.col("n_items").alias("n_docs"),
        F.col("oversize_items").alias("n_oversize"),
        F.coalesce("oversize_chars", F.lit(0)).cast("long").alias("oversize_chars"),
        F.col("min_bins").alias("min_batches"),
    )


DOCUMENT_OVERSIZE_REPORT_SQL = """
SELECT lang, count(*) AS n_docs, count(*) FILTER (WHERE n_chars > 8192) AS n_oversize,
       CAST(coalesce(sum(n_chars) FILTER (WHERE n_chars > 8192), 0) AS BIGINT) AS oversize_chars,
       CAST(count(*) FILTER (WHERE n_chars > 8192) + ceil(coalesce(sum(n_chars) FILTER (WHERE n_chars <= 8192), 0) / 8192.0) AS BIGINT) AS min_batches
FROM documents WHERE n_chars IS NOT NULL AND n_chars >= 0 GROUP BY lang
"""

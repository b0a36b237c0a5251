"""Submitted weight batches, each packed into five equal bins of its own capacity.

Every batch is one row holding its list of weights, so each job here is a
per-row computation: a fold over the array (``aggregate``) places the
weights, and higher-order functions read the result.  Nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.operators.chunked import first_fit_fold, pack_weight_lists
from cratewise.sources.tables import read_table, spread

N_BINS = 5


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "weight_batches").select("batch_id", "weights", "bin_capacity"))


def chunked_batch_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every batch: its bin (1-5) or unallocated, or invalid."""
    return pack_weight_lists(_batches(spark, tables_dir), ["batch_id"], "weights", "bin_capacity", N_BINS, 1)


def _placed(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batches(spark, tables_dir).filter(F.col("weights").isNotNull())
    bins = first_fit_fold(F.col("weights"), N_BINS, F.col("bin_capacity"))
    return b.select(
        "batch_id",
        "bin_capacity",
        F.arrays_zip(F.col("weights").alias("w"), bins.alias("b")).alias("_z"),
    )


def batch_bin_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, count and weights of each of the five bins of every batch with a list."""
    placed = _placed(spark, tables_dir)
    per_bin = F.transform(
        F.sequence(F.lit(0), F.lit(N_BINS - 1)),
        lambda b: F.struct(
            (b + 1).cast("int").alias("bin_no"),
            F.transform(F.filter("_z", lambda e: e["b"] == b), lambda e: e["w"]).alias("weights"),
        ),
    )
    rows = placed.select("batch_id", "bin_capacity", F.inline(per_bin))
    return rows.select(
        "batch_id",
        "bin_no",
        F.col("bin_capacity").alias("capacity"),
        F.size("weights").cast("long").alias("n_items"),
        F.aggregate("weights", F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long")).alias("load"),
        "weights",
    )


def batch_unallocated_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch with at least one weight that fit nowhere: count and sum of those, and invalid count."""
    placed = _placed(spark, tables_dir)
    unalloc = F.filter("_z", lambda e: e["w"].isNotNull() & (e["w"] >= 0) & e["b"].isNull())
    invalid = F.filter("_z", lambda e: e["w"].isNull() | (e["w"] < 0))
    out = placed.select(
        "batch_id",
        F.size(unalloc).cast("long").alias("n_unallocated"),
        F.aggregate(unalloc, F.lit(0).cast("long"), lambda acc, e: acc + e["w"].cast("long")).alias(
            "unallocated_weight"
        ),
        F.size(invalid).cast("long").alias("n_invalid"),
    )
    return out.filter(F.col("n_unallocated") > 0)


def write_unallocated_report(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the per-batch report of weights that found no room."""
    batch_unallocated_weights(spark, tables_dir).write.mode("errorifexists").parquet(path)

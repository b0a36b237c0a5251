"""Crate packing of the shared part table, parts weighted by size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.functions.columns import ceil_div
from cratewise.operators.chunked import pack_chunked
from cratewise.operators.ffd import pack_first_fit_decreasing
from cratewise.operators.first_fit import pack_first_fit
from cratewise.operators.iterative import pack_iterative
from cratewise.operators.reports import lower_bound
from cratewise.sources.items import items_from_table
from cratewise.sources.tables import read_table

CRATE = 130


def part_items(spark: SparkSession, tables_dir: str, keys=()) -> DataFrame:
    """Parts as items: p_partkey as id, p_size as weight; null or negative sizes left out."""
    part = read_table(spark, tables_dir, "part")
    return items_from_table(part, "p_partkey", "p_size", list(keys))


def part_lower_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total size of all parts and the lower bounds on crates of 130."""
    return lower_bound(part_items(spark, tables_dir), CRATE).select(
        "n_items", "total_weight", "fractional_bins", "min_bins"
    )


PART_LOWER_BOUND_SQL = """
SELECT count(*) AS n_items, CAST(sum(p_size) AS BIGINT) AS total_weight, sum(p_size) / 130.0 AS fractional_bins,
       CAST(count(*) FILTER (WHERE p_size > 130) + ceil(coalesce(sum(p_size) FILTER (WHERE p_size <= 130), 0) / 130.0) AS BIGINT) AS min_bins
FROM part WHERE p_size IS NOT NULL AND p_size >= 0
"""


def part_crate_first_fit(spark: SparkSession, tables_dir: str, num_shards: int = 8, seed: int = 42) -> DataFrame:
    """One pass of strict first fit in eight shards: items, weight, bound, crates used, efficiency.

    Every item row carries its crate's final load, so the first slot of each
    crate stands for the crate.
    """
    packed = pack_first_fit(part_items(spark, tables_dir), CRATE, num_shards=num_shards, seed=seed)
    w = F.col("weight")
    first = F.col("slot") == 0
    normal_bin = first & (F.col("status") == "packed")
    out = packed.agg(
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("total_weight"),
        F.count_if(w > CRATE).alias("_over"),
        F.coalesce(F.sum(F.when(w <= CRATE, w)), F.lit(0)).alias("_fit"),
        F.count_if(first).cast("long").alias("bins_used"),
        F.coalesce(F.sum(F.when(normal_bin, F.col("load"))), F.lit(0)).alias("_packed"),
        F.count_if(normal_bin).alias("_normal_bins"),
    )
    return out.select(
        "n_items",
        "total_weight",
        (F.col("_over") + ceil_div(F.col("_fit"), CRATE)).cast("long").alias("min_bins"),
        "bins_used",
        F.try_divide(F.lit(100.0) * F.col("_packed"), F.lit(CRATE) * F.col("_normal_bins")).cast("double").alias("efficiency"),
    )


def iterative_part_packing(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Multi-round crate packing of parts: crates of 130, 8 shards, seed 42, thresholds 90 to 0."""
    out = pack_iterative(part_items(spark, tables_dir), CRATE, num_shards=8, seed=42, work_dir=work_dir)
    return out.select(
        F.col("item_id").alias("p_partkey"),
        "round",
        "shard",
        "order_key",
        "bin_no",
        "slot",
        "weight",
        "capacity",
        "status",
    )


def part_brand_ffd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First fit decreasing of parts into crates of 130, one packing per brand."""
    out = pack_first_fit_decreasing(part_items(spark, tables_dir, ["p_brand"]), CRATE, ["p_brand"])
    return out.select(
        "p_brand", F.col("item_id").alias("p_partkey"), "weight", "bin_no", "slot", "status"
    )


def part_chunked_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks of five parts in key order, each packed into five bins of 100."""
    out = pack_chunked(part_items(spark, tables_dir), 100, 5)
    return out.select(F.col("item_id").alias("p_partkey"), "chunk_id", "weight", "bin_no", "status")

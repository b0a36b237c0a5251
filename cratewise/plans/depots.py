"""The working day of depots: crates that leave as they fill up, the conveyor that fills them, and containers lent to others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.operators.dispatch import pack_daily
from cratewise.operators.next_fit import pack_next_fit
from cratewise.operators.reports import unallocated_items
from cratewise.operators.transfers import transfer_bins
from cratewise.plans.feed import parcel_items, usable_containers, utc_day
from cratewise.plans.packing import CRATE, depot_stock_packing
from cratewise.session import ensure_checkpoint_dir, fresh_work_dir


def daily_dispatch_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per depot and day: waiting parcels packed afresh, well-filled or old crates shipped, the rest carried over."""
    items = parcel_items(spark, tables_dir, columns=("depot_code", "received_at")).select(
        "depot_code", F.col("parcel_id").alias("item_id"), "weight", utc_day("received_at").alias("ready_day"))
    return pack_daily(items, CRATE, ["depot_code"]).select(
        "depot_code", F.col("item_id").alias("parcel_id"), "weight", "ready_day",
        F.col("left_day").alias("ship_day"), "bin_no", "slot", "load")


def conveyor_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per depot, parcels in order of arrival into one open crate at a time."""
    items = parcel_items(spark, tables_dir, columns=("depot_code", "received_at")).select(
        "depot_code", F.col("parcel_id").alias("item_id"), "weight", "received_at")
    packed = pack_next_fit(items, CRATE, ["depot_code"], order_by=["received_at", "item_id"])
    return packed.withColumnRenamed("item_id", "parcel_id")


def stock_transfer_plan(spark: SparkSession, tables_dir: str, transfers_path: str | None = None) -> DataFrame:
    """Parcels that found no container at their depot, and the spare container of another depot that each one gets.

    Spare containers are those that the stock packing leaves empty.  The transfers, one row per container sent with
    both depots, its parcels and their weight, are written to ``transfers_path``, by default a new folder of the session's work area.
    """
    ensure_checkpoint_dir(spark)
    packed = depot_stock_packing(spark, tables_dir).where("depot_code is not null").checkpoint()
    spares = usable_containers(spark, tables_dir).join(packed.select("container_id"), "container_id", "left_anti")
    left = unallocated_items(packed).select("depot_code", F.col("parcel_id").alias("item_id"), "weight")
    plan = transfer_bins(left, spares.withColumnRenamed("container_id", "bin_id"), "depot_code").select(
        "depot_code", F.col("item_id").alias("parcel_id"), "weight", F.col("bin_id").alias("container_id"),
        F.col("from_depot_code").alias("from_depot")).checkpoint()
    transfers = plan.where("container_id is not null").groupBy("container_id", "from_depot", F.col("depot_code").alias("to_depot")).agg(
        F.count("*").alias("n_parcels"), F.sum("weight").alias("load"))
    transfers.write.parquet(transfers_path or fresh_work_dir(spark, "container-transfers"))
    return plan

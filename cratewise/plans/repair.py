"""Plans that put recorded container loadings right."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.operators.fixed import pack_fixed_bins
from cratewise.operators.joining import join_bins
from cratewise.plans.feed import parcel_items, usable_containers
from cratewise.sources.tables import read_table


def last_scans(loadings: DataFrame) -> DataFrame:
    """Per parcel the container, time and id of its last scan."""
    last = F.max(F.struct("loaded_at", "loading_id", "container_id")).alias("last")
    return loadings.groupBy("parcel_id").agg(last).select(
        "parcel_id", F.col("last.container_id").alias("from_container"), "last.loaded_at", "last.loading_id")


def admit(items: DataFrame, bin_col: str, capacity_col: str, order) -> DataFrame:
    """Add ``stays``: whether an item still fits its own bin after those before it that stay.

    A bin's items are taken by ``order``; one that does not fit is passed over and the next one is tried.
    A null capacity admits nothing.  Tasks read bins as a stream and remember one load, whatever a bin holds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, load = None, 0
        for batch in batches:
            stays = []
            for of, weight, capacity in zip(*(batch.column(c).to_pylist() for c in (bin_col, "weight", capacity_col))):
                if of != current:
                    current, load = of, 0
                fits = capacity is not None and load + weight <= capacity
                load += weight if fits else 0
                stays.append(fits)
            yield batch.append_column("stays", pa.array(stays, pa.bool_()))

    sorted_items = items.repartition(bin_col).sortWithinPartitions(bin_col, *order)
    return sorted_items.mapInArrow(run, items.select("*", F.lit(True).alias("stays")).schema)


def loading_repair_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays in its container, what has to move to another, and where parcels left behind go.

    Scanned parcels are admitted to the container of their last scan in the order of those scans, as far as
    it is usable and has room.  The others, and unscanned parcels of partly loaded consignments, then
    go by parcel_id to the first container of their depot that has room left.
    """
    items = parcel_items(spark, tables_dir).select("parcel_id", "consignment", "depot_code", "weight")
    stock = usable_containers(spark, tables_dir)
    scanned = items.join(last_scans(read_table(spark, tables_dir, "loadings")), "parcel_id", "left")
    partly = scanned.where("from_container is not null and consignment is not null").select("consignment").distinct()

    own = stock.select(F.col("container_id").alias("from_container"), "capacity")
    loaded = scanned.where("from_container is not null").join(own, "from_container", "left")
    loaded = admit(loaded, "from_container", "capacity", ["loaded_at", "loading_id"])
    kept = loaded.where("stays")
    columns = ["parcel_id", "weight", "action", "from_container"]
    moves = loaded.where("not stays").withColumn("action", F.lit("move")).select("depot_code", *columns)
    adds = scanned.where("from_container is null").join(partly, "consignment", "left_semi").withColumn("action", F.lit("add"))
    waiting = moves.unionByName(adds.select("depot_code", *columns))

    loads = kept.groupBy(F.col("from_container").alias("container_id")).agg(F.sum("weight").alias("load"))
    room = stock.join(loads, "container_id", "left").select(
        "depot_code", F.col("container_id").alias("bin_id"), (F.col("capacity") - F.coalesce("load", F.lit(0))).alias("capacity"))
    placed = pack_fixed_bins(waiting.withColumnRenamed("parcel_id", "item_id"), room, ["depot_code"])
    placed = placed.select(F.col("item_id").alias("parcel_id"), F.col("bin_id").alias("to_container"))
    stays = kept.select("parcel_id", "weight", F.lit("keep").alias("action"), "from_container", F.col("from_container").alias("to_container"))
    return stays.unionByName(waiting.select(*columns).join(placed, "parcel_id"))


def container_consolidation_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded containers whose whole contents go into another one of their depot, so that fewer stay in use.

    A parcel lies where it was scanned last.  Containers that are out of service or overfull are left alone.
    """
    items = parcel_items(spark, tables_dir, columns=()).select("parcel_id", "weight")
    scans = last_scans(read_table(spark, tables_dir, "loadings"))
    loads = scans.join(items, "parcel_id").groupBy(F.col("from_container").alias("container_id")).agg(F.sum("weight").alias("load"))
    loaded = usable_containers(spark, tables_dir).join(loads, "container_id").where("load <= capacity")
    return join_bins(loaded.withColumnRenamed("container_id", "bin_id"), ["depot_code"]).select(
        F.col("bin_id").alias("container_id"), "depot_code", "capacity", "load",
        F.col("into_bin").alias("into_container"), "planned_load")

"""Packing jobs over the parcel feed.

All jobs start from the packable current parcels (highest version per
parcel, whole non-negative weight) and use the operators of
``cratewise.operators``:

* multi-round packing, globally and per depot, and its first round alone;
* first fit decreasing per consignment, per depot and over everything,
  with the reports built on it (bin contents, manifests, acceptance,
  leftovers, audits, repacking of corrected consignments);
* first fit into each depot's existing containers;
* chunked packing of consecutive parcels;
* fewest crates per consignment and for the whole feed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratewise.functions.columns import ceil_div
from cratewise.functions.hashing import portable_hash
from cratewise.operators.chunked import pack_chunked
from cratewise.operators.ffd import (
    ffd_bin_counts,
    ffd_bin_counts_from_histogram,
    null_safe_join,
    pack_first_fit_decreasing,
)
from cratewise.operators.first_fit import pack_first_fit
from cratewise.operators.fixed import pack_fixed_bins
from cratewise.operators.iterative import pack_iterative
from cratewise.operators.kernels import ffd_bin_count, lower_bound_l2_histogram
from cratewise.operators.optimal import pack_optimal
from cratewise.operators.patterns import fewest_bins
from cratewise.operators.reports import (
    accept_bins,
    bin_manifest,
    bin_summary,
    explode_bins,
    lower_bound,
    packing_report,
    round_report,
    unallocated_items,
    validate_packing,
)
from cratewise.operators.scans import grouped_scan
from cratewise.plans.feed import parcel_items, parcels_table, usable_containers
from cratewise.session import fresh_work_dir
from cratewise.sources.items import uniform_bins
from cratewise.sources.tables import read_table

CRATE = 130
SEED = 42
SHARDS = 8


def _items(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    """Packable parcels as items (item_id, weight) with only the requested grouping columns."""
    return parcel_items(spark, tables_dir, columns=tuple(cols)).select(
        F.col("parcel_id").alias("item_id"), "weight", *cols
    )


# --- multi-round packing -------------------------------------------------------


def iterative_parcel_packing(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """All parcels into crates of 130 over falling-threshold rounds, 8 shards, seed 42."""
    out = pack_iterative(_items(spark, tables_dir), CRATE, num_shards=SHARDS, seed=SEED, work_dir=work_dir)
    return out.select(
        F.col("item_id").alias("parcel_id"),
        "round",
        "shard",
        "order_key",
        "bin_no",
        "slot",
        "weight",
        "capacity",
        "status",
    )


def iterative_round_report(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per round of the multi-round packing: threshold, bins, parcels and weight kept, parcels left."""
    packed = iterative_parcel_packing(spark, tables_dir, work_dir)
    return round_report(packed).select(
        "round", "threshold_pct", "bins_kept", "items_kept", "weight_kept", "items_left"
    )


def write_iterative_tables(assignments: DataFrame, bins_path: str, assignments_path: str) -> None:
    """Write the per-parcel assignments and one row per kept bin with its items."""
    assignments.write.mode("errorifexists").parquet(assignments_path)
    bins = bin_summary(assignments, ["round", "shard", "bin_no"], id_col="parcel_id")
    bins.write.mode("errorifexists").parquet(bins_path)


def iterative_depot_packing(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The multi-round packing run for every normalised depot on its own."""
    out = pack_iterative(
        _items(spark, tables_dir, "depot_code"),
        CRATE,
        ["depot_code"],
        num_shards=SHARDS,
        seed=SEED,
        work_dir=work_dir,
    )
    return out.select(
        "depot_code",
        F.col("item_id").alias("parcel_id"),
        "round",
        "shard",
        "order_key",
        "bin_no",
        "slot",
        "weight",
        "status",
    )


def first_fit_depot_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pass of strict first fit per depot in 8 reproducible shards (the first round alone)."""
    out = pack_first_fit(_items(spark, tables_dir, "depot_code"), CRATE, ["depot_code"], num_shards=SHARDS, seed=SEED)
    return out.select(
        "depot_code",
        "shard",
        "order_key",
        F.col("item_id").alias("parcel_id"),
        "weight",
        "bin_no",
        "slot",
        "status",
    )


def packer_comparison_by_depot(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per depot: lower bound beside the crates of first fit decreasing, sharded first fit and multi-round."""
    items = _items(spark, tables_dir, "depot_code")
    bounds = lower_bound(items, CRATE, ["depot_code"]).select("depot_code", "n_items", "min_bins")
    ffd = ffd_bin_counts(items, CRATE, ["depot_code"]).select("depot_code", "ffd_bins")
    ff = (
        first_fit_depot_packing(spark, tables_dir)
        .filter(F.col("slot") == 0)
        .groupBy("depot_code")
        .agg(F.count(F.lit(1)).alias("first_fit_bins"))
    )
    it = (
        iterative_depot_packing(spark, tables_dir, work_dir)
        .filter(F.col("slot") == 0)
        .groupBy("depot_code")
        .agg(F.count(F.lit(1)).alias("iterative_bins"))
    )
    out = null_safe_join(bounds, ffd, ["depot_code"], "left")
    out = null_safe_join(out, ff, ["depot_code"], "left")
    out = null_safe_join(out, it, ["depot_code"], "left")
    return out.select(
        "depot_code",
        "n_items",
        "min_bins",
        "ffd_bins",
        F.coalesce("first_fit_bins", F.lit(0)).cast("long").alias("first_fit_bins"),
        F.coalesce("iterative_bins", F.lit(0)).cast("long").alias("iterative_bins"),
    )


def worker_count_study(spark: SparkSession, tables_dir: str, workers=(4, 8, 16, 32, 64, 128)) -> DataFrame:
    """Crates used when the parcels are dealt to 4, 8, … 128 workers, in one pass and over falling thresholds.

    Each number of workers is a group of its own with as many shards, so all of them go through the same rounds together.
    """
    items = _items(spark, tables_dir)
    dealt = items.withColumn("workers", F.explode(F.array(*map(F.lit, workers))))
    path = fresh_work_dir(spark, "first-fit")
    pack_first_fit(dealt, CRATE, ["workers"], num_shards="workers", seed=SEED).write.parquet(path)
    first = spark.read.parquet(path)
    rounds = pack_iterative(dealt, CRATE, ["workers"], num_shards="workers", seed=SEED, first_round=first)
    bins = [
        packed.where("slot = 0").groupBy("workers").agg(F.count("*").alias(name))
        for packed, name in ((first, "first_fit_bins"), (rounds, "iterative_bins"))
    ]
    study = lower_bound(items, CRATE).withColumn("workers", F.explode(F.array(*map(F.lit, workers))))
    return study.join(bins[0], "workers", "left").join(bins[1], "workers", "left").fillna(0).select(
        "workers", "n_items", "total_weight", "min_bins", "first_fit_bins", "iterative_bins")


# --- first fit decreasing per consignment --------------------------------------


def ffd_consignment_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First fit decreasing of each consignment's parcels into crates of 130."""
    out = pack_first_fit_decreasing(_items(spark, tables_dir, "consignment"), CRATE, ["consignment"])
    return out.select(
        "consignment",
        F.col("item_id").alias("parcel_id"),
        "weight",
        "bin_no",
        "slot",
        "load",
        "status",
    )


def ffd_bin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per consignment crate: load, item count, utilization and items in slot order."""
    packed = ffd_consignment_packing(spark, tables_dir).withColumn("capacity", F.lit(CRATE).cast("long"))
    return bin_summary(packed, ["consignment", "bin_no"], id_col="parcel_id").select(
        "consignment", "bin_no", "capacity", "load", "n_items", "utilization", "items"
    )


def bin_manifest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One printable line per consignment crate, weights in slot order."""
    return bin_manifest(ffd_bin_summary(spark, tables_dir), ["consignment", "bin_no"])


def write_manifest_text(lines: DataFrame, path: str) -> None:
    """Write manifest lines as text files, one line per bin."""
    lines.select("line").write.mode("errorifexists").text(path)


def accepted_bin_items(spark: SparkSession, tables_dir: str, min_pct: int = 90) -> DataFrame:
    """Parcels in consignment crates at least ``min_pct`` percent full (one accept step)."""
    accepted = accept_bins(ffd_bin_summary(spark, tables_dir), min_pct)
    return explode_bins(accepted, ["consignment", "bin_no", "load"]).select(
        "consignment", "bin_no", "slot", "parcel_id", "weight", "load"
    )


def residual_parcels(spark: SparkSession, tables_dir: str, min_pct: int = 90) -> DataFrame:
    """Parcels outside the well-filled consignment crates: what a next round would repack."""
    packed = ffd_consignment_packing(spark, tables_dir)
    return packed.filter(F.lit(100) * F.col("load") < F.lit(min_pct * CRATE)).select("parcel_id", "consignment", "weight")


def threshold_acceptance_curve(spark: SparkSession, tables_dir: str, start_pct: int = 90, step_pct: int = 5) -> DataFrame:
    """Crates, parcels and weight kept at each threshold from ``start_pct`` down to 0.

    Each parcel carries its crate's load, so the highest threshold its crate
    passes is a column expression; the per-level counts (at most one row per
    threshold) are then accumulated by a window over that tiny result.
    """
    packed = ffd_consignment_packing(spark, tables_dir)
    level = F.least(
        F.lit(start_pct),
        (F.floor(F.lit(100) * F.col("load") / F.lit(CRATE * step_pct)) * step_pct).cast("int"),
    )
    per_level = packed.groupBy(level.alias("threshold_pct")).agg(
        F.count_if(F.col("slot") == 0).cast("long").alias("_bins"),
        F.count(F.lit(1)).cast("long").alias("_items"),
        F.sum("weight").cast("long").alias("_weight"),
    )
    n_levels = start_pct // step_pct + 1
    levels = spark.range(n_levels).select((F.col("id") * step_pct).cast("int").alias("threshold_pct"))
    joined = levels.join(per_level, "threshold_pct", "left")
    down = Window.orderBy(F.col("threshold_pct").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "threshold_pct",
        F.coalesce(F.sum("_bins").over(down), F.lit(0)).cast("long").alias("bins"),
        F.coalesce(F.sum("_items").over(down), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum("_weight").over(down), F.lit(0)).cast("long").alias("weight"),
    )


def packing_validation(spark: SparkSession, tables_dir: str, packing_path: str | None = None) -> DataFrame:
    """Audit a consignment packing against the packable parcels; one row of counts.

    Reads the packing written at ``packing_path`` when given, otherwise writes a
    first-fit-decreasing packing and audits what was written.
    """
    items = parcel_items(spark, tables_dir, columns=()).select("parcel_id", "weight")
    if not packing_path:
        packing_path = fresh_work_dir(spark, "consignment-packing")
        ffd_consignment_packing(spark, tables_dir).write.parquet(packing_path)
    packing = spark.read.parquet(packing_path)
    return validate_packing(
        items, packing, CRATE, bin_key=["consignment", "bin_no"], id_col="parcel_id"
    )


def _touched_consignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        parcels_table(spark, tables_dir)
        .filter((F.col("version") >= 2) & F.col("consignment").isNotNull())
        .select("consignment")
        .distinct()
    )


def restated_consignment_repack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-fit-decreasing rows of the consignments touched by a corrected record."""
    items = _items(spark, tables_dir, "consignment").join(
        _touched_consignments(spark, tables_dir), "consignment", "left_semi"
    )
    out = pack_first_fit_decreasing(items, CRATE, ["consignment"])
    return out.select(
        "consignment", F.col("item_id").alias("parcel_id"), "weight", "bin_no", "slot", "load", "status"
    )


def replace_consignment_rows(stored: DataFrame, repacked: DataFrame, touched: DataFrame) -> DataFrame:
    """The stored packing with every touched consignment's rows replaced by ``repacked``.

    Applying it twice gives the same table: touched consignments are dropped
    and re-added whole.
    """
    kept = stored.join(touched.select("consignment"), "consignment", "left_anti")
    return kept.unionByName(repacked.select(*stored.columns))


def write_restated_packing(spark: SparkSession, tables_dir: str, stored_path: str, out_path: str) -> None:
    """Write a new version of the consignment packing with touched consignments repacked."""
    stored = spark.read.parquet(stored_path)
    replace_consignment_rows(
        stored, restated_consignment_repack(spark, tables_dir), _touched_consignments(spark, tables_dir)
    ).write.mode("errorifexists").parquet(out_path)


def hot_consignment_split_packing(spark: SparkSession, tables_dir: str, max_group: int = 50_000) -> DataFrame:
    """First fit decreasing per consignment, large consignments split into reproducible shards.

    A consignment above ``max_group`` parcels is dealt into ceil(n / max_group)
    shards by H(seed, "split", parcel_id); each shard is packed on its own.
    """
    items = _items(spark, tables_dir, "consignment")
    sizes = items.groupBy("consignment").agg(F.count(F.lit(1)).alias("_n"))
    with_n = null_safe_join(items, sizes, ["consignment"], "inner")
    n_shards = F.greatest(F.lit(1), ceil_div(F.col("_n"), max_group))
    dealt = with_n.withColumn(
        "shard",
        F.when(F.col("_n") <= max_group, F.lit(0)).otherwise(
            F.pmod(portable_hash(SEED, "split", "item_id"), n_shards)
        ).cast("int"),
    ).drop("_n")
    out = pack_first_fit_decreasing(dealt, CRATE, ["consignment", "shard"])
    return out.select(
        "consignment", "shard", F.col("item_id").alias("parcel_id"), "weight", "bin_no", "slot", "status"
    )


# --- per depot -----------------------------------------------------------------


def _depot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    depots = read_table(spark, tables_dir, "depots").select("depot_code", F.col("crate_capacity").alias("capacity"))
    return _items(spark, tables_dir, "depot_code").join(depots, "depot_code")


def depot_crate_ffd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First fit decreasing per listed depot at that depot's standard crate capacity."""
    out = pack_first_fit_decreasing(_depot_items(spark, tables_dir), "capacity", ["depot_code"])
    return out.select(
        "depot_code", F.col("item_id").alias("parcel_id"), "weight", "capacity", "bin_no", "slot", "status"
    )


def depot_packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per depot: crates used, oversize crates, packed weight, mean load and efficiency.

    Every parcel row carries its crate's final load, so the first slot of
    each crate stands for the crate and no regrouping of parcels is needed.
    """
    out = pack_first_fit_decreasing(_depot_items(spark, tables_dir), "capacity", ["depot_code"])
    bins = out.filter(F.col("slot") == 0).select(
        "depot_code", "load", "capacity", (F.col("status") == "oversize").alias("oversize")
    )
    return packing_report(bins, ["depot_code"])


SWEEP_CAPACITIES = (100, 110, 120, 130, 140, 150, 200)


def capacity_sweep(spark: SparkSession, tables_dir: str, capacities=SWEEP_CAPACITIES) -> DataFrame:
    """Per depot and candidate capacity: bounds and first-fit-decreasing crates.

    One weight histogram per depot answers every capacity: the histogram is
    repeated per capacity with ``explode`` and each (depot, capacity) is
    simulated from its at most ``capacity + 1`` weight classes.
    """
    items = _items(spark, tables_dir, "depot_code")
    hist = items.groupBy("depot_code", "weight").agg(F.count(F.lit(1)).alias("n"))
    caps = F.array(*[F.lit(int(c)).cast("long") for c in capacities])
    swept = hist.withColumn("capacity", F.explode(caps))
    over = F.col("weight") > F.col("capacity")
    stats = swept.groupBy("depot_code", "capacity").agg(
        F.sum("n").cast("long").alias("n_items"),
        F.sum(F.col("weight") * F.col("n")).cast("long").alias("total_weight"),
        F.coalesce(F.sum(F.when(over, F.col("n"))), F.lit(0)).cast("long").alias("oversize_items"),
        F.coalesce(F.sum(F.when(~over, F.col("weight") * F.col("n"))), F.lit(0)).cast("long").alias("_fit"),
    )
    counts = ffd_bin_counts_from_histogram(swept, ["depot_code"])
    out = null_safe_join(stats, counts, ["depot_code"], "inner", also=["capacity"])
    return out.select(
        "depot_code",
        "capacity",
        "n_items",
        "total_weight",
        "oversize_items",
        (F.col("oversize_items") + ceil_div(F.col("_fit"), F.col("capacity"))).alias("min_bins"),
        "ffd_bins",
    )


# --- existing stock --------------------------------------------------------------


def depot_stock_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First fit of each depot's parcels, by parcel_id, into its usable containers."""
    items = _items(spark, tables_dir, "depot_code")
    stock = usable_containers(spark, tables_dir).select(
        "depot_code", F.col("container_id").alias("bin_id"), "capacity"
    )
    out = pack_fixed_bins(items, stock, ["depot_code"])
    return out.select(
        "depot_code",
        F.col("item_id").alias("parcel_id"),
        "weight",
        F.col("bin_id").alias("container_id"),
        "slot",
        "status",
    )


def stock_unallocated_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per depot, the parcels that found no room in its containers."""
    placed = depot_stock_packing(spark, tables_dir)
    return (
        unallocated_items(placed)
        .groupBy("depot_code")
        .agg(
            F.count(F.lit(1)).alias("n_unallocated"),
            F.sum("weight").cast("long").alias("unallocated_weight"),
            F.max("weight").cast("long").alias("max_unallocated_weight"),
        )
    )


def write_stock_side_table(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the unallocated parcels of the stock packing, per depot."""
    unallocated_items(depot_stock_packing(spark, tables_dir)).write.mode("errorifexists").parquet(path)


def stock_bin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and utilization of every usable container after the stock packing."""
    placed = depot_stock_packing(spark, tables_dir).filter(F.col("status") == "packed")
    # Spread first: the task that packs a depot would otherwise also hold a sum for each of its containers.
    per = placed.select("container_id", "weight").repartition("container_id").groupBy("container_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("weight").cast("long").alias("load")
    )
    stock = usable_containers(spark, tables_dir)
    return stock.join(per, "container_id", "left").select(
        "container_id",
        "depot_code",
        "capacity",
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("load", F.lit(0)).cast("long").alias("load"),
        (F.coalesce("load", F.lit(0)) / F.col("capacity")).cast("double").alias("utilization"),
    )


def uniform_depot_stock(spark: SparkSession, tables_dir: str, n_bins: int = 5) -> DataFrame:
    """A stand-in stock: ``n_bins`` empty crates per depot at its standard capacity."""
    depots = read_table(spark, tables_dir, "depots").select("depot_code", "crate_capacity")
    return uniform_bins(depots, n_bins, "crate_capacity").select("depot_code", "bin_no", "capacity")


UNIFORM_DEPOT_STOCK_SQL = """
SELECT depot_code, CAST(b AS INTEGER) AS bin_no, CAST(crate_capacity AS BIGINT) AS capacity
FROM depots, range(5) t(b)
"""


# --- chunks ------------------------------------------------------------------------


def chunked_parcel_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks of five consecutive parcels (by parcel_id), each into five bins of 100."""
    out = pack_chunked(_items(spark, tables_dir), 100, 5)
    return out.select(
        "chunk_id", "pos_in_chunk", F.col("item_id").alias("parcel_id"), "weight", "bin_no", "status"
    )


# --- fewest crates -------------------------------------------------------------------


def optimal_consignment_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest crates of 130 per consignment, with bound, first-fit-decreasing count and proof flag."""
    result = pack_optimal(_items(spark, tables_dir, "consignment"), CRATE, ["consignment"])
    return result.summary.select(
        "consignment", "n_items", "total_weight", "min_bins", "ffd_bins", "opt_bins", "proven", "status"
    )


def write_optimal_consignment_assignments(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the per-parcel crate of the packing whose count ``optimal_consignment_packing`` reports."""
    result = pack_optimal(_items(spark, tables_dir, "consignment"), CRATE, ["consignment"])
    result.assignments.withColumnRenamed("item_id", "parcel_id").write.mode("errorifexists").parquet(path)


def optimal_global_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest crates of 130 for all parcels at once: bounds, first fit decreasing and proof flag.

    The weight histogram (at most one row per weight up to the capacity, plus
    one for all heavier parcels) is all the search needs: it gives patterns of
    filled crates and a bound on the crates of any packing, which
    proves the packing when the two meet.  Per-parcel crates come from ``sharded_any_fit_packing``.
    """
    items = _items(spark, tables_dir)
    hist = items.groupBy(
        F.when(F.col("weight") > CRATE, F.lit(CRATE + 1)).otherwise(F.col("weight")).alias("weight")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("weight").cast("long").alias("w_sum"),
    )
    schema = T.StructType(
        [
            T.StructField("n_items", T.LongType()),
            T.StructField("total_weight", T.LongType()),
            T.StructField("oversize_items", T.LongType()),
            T.StructField("min_bins", T.LongType()),
            T.StructField("l2_bound", T.LongType()),
            T.StructField("ffd_bins", T.LongType()),
            T.StructField("opt_bins", T.LongType()),
            T.StructField("proven", T.BooleanType()),
        ]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        w = pdf["weight"].astype("int64").tolist()
        n = pdf["n"].astype("int64").tolist()
        over = sum(c for x, c in zip(w, n) if x > CRATE)
        fit = sorted(((x, c) for x, c in zip(w, n) if x <= CRATE), reverse=True)
        fit_weight = sum(x * c for x, c in fit)
        ffd = over + ffd_bin_count(fit, CRATE)
        l2 = over + lower_bound_l2_histogram(fit, CRATE)
        l1 = over + -(-fit_weight // CRATE)
        _, best, bound = fewest_bins(fit, CRATE)
        return pd.DataFrame(
            {
                "n_items": [int(sum(n))],
                "total_weight": [int(pdf["w_sum"].sum())],
                "oversize_items": [over],
                "min_bins": [l1],
                "l2_bound": [l2],
                "ffd_bins": [ffd],
                "opt_bins": [over + best],
                "proven": [best == bound],
            }
        )

    return grouped_scan(hist, [], [F.col("weight").desc()], solve, schema)


def sharded_any_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A valid packing of all parcels into crates of 130, close to the lower bound.

    First fit decreasing over the whole feed as one group.  The plan comes
    from the weight histogram and each parcel finds its crate from its rank
    among parcels of equal weight, so the work spreads over all tasks and the
    result does not depend on input order or cluster size.
    """
    out = pack_first_fit_decreasing(_items(spark, tables_dir), CRATE, [])
    return out.select(
        F.col("item_id").alias("parcel_id"), "weight", F.col("bin_no").cast("long").alias("bin_id"), "status"
    )



def container_type_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per depot and container type: containers, how many the stock packing used, capacity, load, fill.

    Shows which container sizes a depot's parcels actually fill, to guide
    which types to buy or retire.
    """
    summary = stock_bin_summary(spark, tables_dir)
    types = read_table(spark, tables_dir, "containers").select("container_id", "container_type")
    joined = summary.join(types, "container_id")
    return joined.groupBy("depot_code", "container_type").agg(
        F.count(F.lit(1)).alias("n_containers"),
        F.count_if(F.col("n_items") > 0).cast("long").alias("n_used"),
        F.sum("capacity").cast("long").alias("capacity"),
        F.sum("load").cast("long").alias("load"),
        (F.sum("load") / F.sum("capacity")).cast("double").alias("utilization"),
    )

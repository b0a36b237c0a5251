"""First fit decreasing for groups of any size.

First fit decreasing takes items by weight descending (ties by id) and puts
each into the earliest bin where it fits (``load + w <= capacity``).  Items of
equal weight arrive together, so the whole packing follows from the weight
histogram of a group: the plan is computed once per group from at most
``capacity + 1`` histogram rows, whatever the number of items, and each item
then finds its bin from its rank among the items of its weight.

The plan: ``groupBy(keys, weight).count()`` (map-side combined), one small
Python call per group that returns lookup segments, and an equi-join of items
with segments on (keys, weight, rank bucket).  Ranks come from
``positions_within``, which splits large keys over many tasks, so a group
holding a third of all rows never lands in one task.

Items heavier than the capacity open their own bins first (they come first
in descending order and nothing fits beside them): bins 0..k-1 in
(weight desc, id) order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratewise.operators.kernels import ffd_bin_count, ffd_segments, first_fit
from cratewise.operators.scans import grouped_scan, positions_within
from cratewise.session import ensure_checkpoint_dir

STATUS_PACKED = "packed"
STATUS_OVERSIZE = "oversize"
SEGMENT_COLUMNS = ["weight", "rank_lo", "rank_hi", "bin_lo", "per_bin", "slot0", "seg_load"]


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner", also=()) -> DataFrame:
    """Join on ``keys`` treating null keys as equal; right key columns are dropped."""
    keys = list(keys)
    also = list(also)
    renamed = right
    for k in keys + also:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys + also:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    if cond is None:
        raise ValueError("null_safe_join needs at least one key")
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys + also])


def _capacity_column(items: DataFrame, capacity):
    if isinstance(capacity, str):
        return F.col(capacity).cast("long")
    if capacity is None or int(capacity) <= 0:
        raise ValueError("capacity must be a positive integer or a column name")
    return F.lit(int(capacity)).cast("long")


def _prepare(items: DataFrame, capacity, keys, id_col, weight_col):
    cap = _capacity_column(items, capacity)
    return items.select(
        *[F.col(k) for k in keys],
        F.col(id_col).cast("long").alias("item_id"),
        F.col(weight_col).cast("long").alias("weight"),
        cap.alias("capacity"),
    )


def _histograms(it: DataFrame, keys) -> DataFrame:
    """Per group: counts of each fitting weight, with the group's capacity and oversize count."""
    fit = it.filter(F.col("weight") <= F.col("capacity"))
    hist = fit.groupBy(*keys, "capacity", "weight").agg(F.count(F.lit(1)).alias("n"))
    heavy = it.filter(F.col("weight") > F.col("capacity"))
    if not keys:
        return hist.withColumn("n_over", heavy.agg(F.count(F.lit(1))).scalar().cast("long"))
    n_over = heavy.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_over"))
    return null_safe_join(hist, n_over, keys, "left").withColumn(
        "n_over", F.coalesce(F.col("n_over"), F.lit(0)).cast("long")
    )


def segment_schema(it: DataFrame, keys) -> T.StructType:
    return T.StructType(
        [it.schema[k] for k in keys] + [T.StructField(c, T.LongType()) for c in SEGMENT_COLUMNS]
    )


def ffd_plan(items_prepared: DataFrame, keys) -> DataFrame:
    """Lookup segments of the first-fit-decreasing packing of every group."""
    keys = list(keys)
    hist = _histograms(items_prepared, keys)
    schema = segment_schema(items_prepared, keys)
    names = [f.name for f in schema.fields]

    def plan(pdf: pd.DataFrame, bounds) -> pd.DataFrame:
        w = pdf["weight"].tolist()
        n = pdf["n"].tolist()
        cap = pdf["capacity"].tolist()
        over = pdf["n_over"].tolist()
        key_vals = {k: pdf[k].tolist() for k in keys}
        cols = {c: [] for c in names}
        for lo, hi in bounds:
            segs, _ = ffd_segments(list(zip(w[lo:hi], n[lo:hi])), int(cap[lo]), first_bin=int(over[lo]))
            for k in keys:
                cols[k].extend([key_vals[k][lo]] * len(segs))
            for i, c in enumerate(SEGMENT_COLUMNS):
                cols[c].extend(seg[i] for seg in segs)
        return pd.DataFrame(cols)

    return grouped_scan(hist, keys, [F.col("weight").desc()], plan, schema, batched=True)


def _direct_schema(it: DataFrame, keys) -> T.StructType:
    return T.StructType(
        [it.schema[k] for k in keys]
        + [
            T.StructField("item_id", T.LongType()),
            T.StructField("weight", T.LongType()),
            T.StructField("capacity", T.LongType()),
            T.StructField("bin_no", T.IntegerType()),
            T.StructField("slot", T.IntegerType()),
            T.StructField("load", T.LongType()),
            T.StructField("status", T.StringType()),
        ]
    )


def _direct_ffd(it: DataFrame, keys) -> DataFrame:
    """First fit decreasing of groups small enough for one task, item by item."""
    schema = _direct_schema(it, keys)

    def place(pdf: pd.DataFrame, bounds) -> pd.DataFrame:
        w = pdf["weight"].to_numpy(dtype=np.int64)
        caps = pdf["capacity"].to_numpy(dtype=np.int64)
        bins = np.zeros(len(w), dtype=np.int32)
        slots = np.zeros(len(w), dtype=np.int32)
        loads = np.zeros(len(w), dtype=np.int64)
        for lo, hi in bounds:
            b, sl, ld = first_fit(w[lo:hi], int(caps[lo]), strict=False)
            bins[lo:hi] = b
            slots[lo:hi] = sl
            loads[lo:hi] = np.asarray(ld, dtype=np.int64)[b]
        out = pdf[[*keys, "item_id", "weight", "capacity"]].copy()
        out["bin_no"] = bins
        out["slot"] = slots
        out["load"] = loads
        out["status"] = np.where(w > caps, STATUS_OVERSIZE, STATUS_PACKED)
        return out

    return grouped_scan(
        it, keys, [F.col("weight").desc(), F.col("item_id")], place, schema, batched=True
    )


def pack_first_fit_decreasing(
    items: DataFrame,
    capacity,
    keys=(),
    *,
    id_col: str = "item_id",
    weight_col: str = "weight",
    rank_bucket: int = 4096,
    small_group_rows: int = 20_000,
) -> DataFrame:
    """First fit decreasing of every group of ``keys``.

    ``capacity`` is a positive integer or the name of a column constant within
    a group.  Output, one row per item: keys…, item_id, weight, capacity,
    bin_no and slot (0-based opening and placement order in the group), load
    (final load of the bin), status (``oversize`` when weight > capacity).
    Zero weights are packed like any other item.  The result depends only on
    the rows, not on their order or on the cluster.

    Groups of at most ``small_group_rows`` items are packed item by item in
    one task each (their size is checked by a grouped count).  Larger groups,
    and the keyless case, go through the histogram plan so that no task holds
    a whole large group.
    """
    keys = list(keys)
    it = _prepare(items, capacity, keys, id_col, weight_col)
    ensure_checkpoint_dir(it.sparkSession)
    if not keys:
        return _histogram_ffd(it.checkpoint(eager=True), keys, rank_bucket, small_group_rows)
    sizes = it.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # Several branches read the routed items; materialise them once.
    routed = null_safe_join(it, sizes, keys, "inner").checkpoint(eager=True)
    small = _direct_ffd(routed.filter(F.col("_n") <= small_group_rows).drop("_n"), keys)
    if routed.filter(F.col("_n") > small_group_rows).isEmpty():
        return small
    large = _histogram_ffd(routed.filter(F.col("_n") > small_group_rows).drop("_n"), keys, rank_bucket, small_group_rows)
    return small.unionByName(large)


def place_by_rank(items: DataFrame, segments: DataFrame, keys, rank_bucket: int = 4096, small_group_rows: int = 20_000) -> DataFrame:
    """Give each item the bin that the segments of its group name for its rank among equal weights."""
    seg = segments.withColumn(
        "_bk",
        F.explode(
            F.sequence(
                F.floor(F.col("rank_lo") / rank_bucket).cast("long"),
                F.floor((F.col("rank_hi") - 1) / rank_bucket).cast("long"),
            )
        ),
    )
    ranked = positions_within(
        items, [*keys, "weight"], ["item_id"], out_col="_rank", small_group_rows=small_group_rows
    ).withColumn("_bk", F.floor(F.col("_rank") / rank_bucket).cast("long"))
    joined = null_safe_join(ranked, seg, [*keys, "weight", "_bk"], "inner").filter(
        (F.col("_rank") >= F.col("rank_lo")) & (F.col("_rank") < F.col("rank_hi"))
    )
    offset = F.col("_rank") - F.col("rank_lo")
    return joined.select(
        *keys,
        "item_id",
        "weight",
        "capacity",
        (F.col("bin_lo") + F.floor(offset / F.col("per_bin"))).cast("int").alias("bin_no"),
        (F.col("slot0") + F.pmod(offset, F.col("per_bin"))).cast("int").alias("slot"),
        F.col("seg_load").alias("load"),
        F.lit(STATUS_PACKED).alias("status"),
    )


def _histogram_ffd(it: DataFrame, keys, rank_bucket: int, small_group_rows: int) -> DataFrame:
    """First fit decreasing of large groups from their weight histograms and item ranks."""
    fit = it.filter(F.col("weight") <= F.col("capacity"))
    packed = place_by_rank(fit, ffd_plan(it, keys), keys, rank_bucket, small_group_rows)
    over = it.filter(F.col("weight") > F.col("capacity"))
    over_ranked = positions_within(
        over, keys, [F.col("weight").desc(), F.col("item_id")], out_col="_rank", small_group_rows=small_group_rows
    ).select(
        *keys,
        "item_id",
        "weight",
        "capacity",
        F.col("_rank").cast("int").alias("bin_no"),
        F.lit(0).alias("slot"),
        F.col("weight").alias("load"),
        F.lit(STATUS_OVERSIZE).alias("status"),
    )
    return packed.unionByName(over_ranked)


def ffd_bin_counts(items: DataFrame, capacity, keys=(), *, id_col: str = "item_id", weight_col: str = "weight") -> DataFrame:
    """Bins used by first fit decreasing per group, without placing items.

    Output: keys…, capacity, ffd_bins.  Needs only the weight histogram, so
    the cost does not grow with group size.
    """
    keys = list(keys)
    it = _prepare(items, capacity, keys, id_col, weight_col)
    return ffd_bin_counts_from_histogram(
        it.groupBy(*keys, "capacity", "weight").agg(F.count(F.lit(1)).alias("n")), keys
    )


def ffd_bin_counts_from_histogram(hist: DataFrame, keys) -> DataFrame:
    """Bins used by first fit decreasing from rows ``keys…, capacity, weight, n``.

    ``capacity`` may differ between rows of one key set; every (keys,
    capacity) pair is packed on its own, which lets one histogram answer a
    sweep over capacities.
    """
    keys = list(keys)
    group = [*keys, "capacity"]
    schema = T.StructType(
        [hist.schema[k] for k in group] + [T.StructField("ffd_bins", T.LongType())]
    )

    def count(pdf: pd.DataFrame, bounds) -> pd.DataFrame:
        w = pdf["weight"].tolist()
        n = pdf["n"].tolist()
        caps = pdf["capacity"].tolist()
        key_vals = {k: pdf[k].tolist() for k in group}
        cols = {c: [] for c in [*group, "ffd_bins"]}
        for lo, hi in bounds:
            cap = int(caps[lo])
            over = sum(int(c) for x, c in zip(w[lo:hi], n[lo:hi]) if x > cap)
            classes = [(x, c) for x, c in zip(w[lo:hi], n[lo:hi]) if x <= cap]
            for k in group:
                cols[k].append(key_vals[k][lo])
            cols["ffd_bins"].append(over + ffd_bin_count(classes, cap))
        return pd.DataFrame(cols)

    return grouped_scan(hist, group, [F.col("weight").desc()], count, schema, batched=True)

"""Relational operators around packings: bounds, summaries, acceptance and audits.

All of these are plain DataFrame aggregations and joins, so Catalyst plans
them with partial aggregation and pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.functions.columns import ceil_div, manifest_line
from cratewise.operators.digests import differing_rows


def _cap(capacity):
    return F.col(capacity) if isinstance(capacity, str) else F.lit(int(capacity))


def total_weight(items: DataFrame, keys=(), weight_col: str = "weight", extra=()) -> DataFrame:
    """Item count and summed weight per group (one row when there are no keys), with ``extra`` aggregates."""
    return items.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum(weight_col), F.lit(0)).cast("long").alias("total_weight"),
        *extra,
    )


def lower_bound(items: DataFrame, capacity, keys=(), weight_col: str = "weight") -> DataFrame:
    """Bounds on the bins any packing needs, per group.

    ``fractional_bins`` = total weight / capacity.  ``min_bins`` counts every
    item above the capacity as a bin of its own and adds the ceiling of the
    remaining weight over the capacity, so it never exceeds the bins of a
    valid packing.
    """
    cap = _cap(capacity)
    w = F.col(weight_col)
    over = w > cap
    return items.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("total_weight"),
        F.count_if(over).cast("long").alias("oversize_items"),
        F.coalesce(F.sum(F.when(~over, w)), F.lit(0)).cast("long").alias("_fit_weight"),
        F.first(cap).cast("long").alias("_cap"),
    ).select(
        *keys,
        "n_items",
        "total_weight",
        "oversize_items",
        (F.col("total_weight") / F.col("_cap")).cast("double").alias("fractional_bins"),
        (F.col("oversize_items") + ceil_div(F.col("_fit_weight"), F.col("_cap"))).alias("min_bins"),
    )


def bin_summary(
    assignments: DataFrame,
    bin_key,
    *,
    id_col: str = "item_id",
    weight_col: str = "weight",
    slot_col: str = "slot",
    capacity_col: str | None = "capacity",
    capacity=None,
) -> DataFrame:
    """One row per bin: capacity, load, n_items, utilization and items in slot order.

    ``bin_key`` lists the columns naming a bin.  ``items`` is an array of
    ``(slot, <id_col>, weight)`` structs sorted by slot.
    """
    cap = F.first(F.col(capacity_col)) if capacity_col else F.lit(int(capacity))
    item = F.struct(
        F.col(slot_col).cast("int").alias("slot"),
        F.col(id_col).alias(id_col),
        F.col(weight_col).cast("long").alias("weight"),
    )
    return assignments.groupBy(*bin_key).agg(
        cap.cast("long").alias("capacity"),
        F.sum(weight_col).cast("long").alias("load"),
        F.count(F.lit(1)).alias("n_items"),
        F.sort_array(F.collect_list(item)).alias("items"),
    ).withColumn("utilization", (F.col("load") / F.col("capacity")).cast("double"))


def accept_bins(bins: DataFrame, min_pct, load_col: str = "load", capacity_col: str = "capacity") -> DataFrame:
    """Bins whose load is at least ``min_pct`` percent of their capacity."""
    pct = min_pct if not isinstance(min_pct, (int, float)) else F.lit(min_pct)
    return bins.filter(F.lit(100) * F.col(load_col) >= pct * F.col(capacity_col))


def explode_bins(bins: DataFrame, bin_key, items_col: str = "items") -> DataFrame:
    """The items inside the given bins, one row each, beside the bin key."""
    return bins.select(*bin_key, F.inline(F.col(items_col)))


def residual_items(items: DataFrame, decided: DataFrame, keys=(), id_col: str = "item_id") -> DataFrame:
    """Items that no decided row mentions (an anti join on keys and id, null keys being equal)."""
    decided = decided.select(*[F.col(k).alias(f"_r_{k}") for k in [*keys, id_col]]).distinct()
    same = F.col(id_col) == F.col(f"_r_{id_col}")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    return items.join(decided, same, "left_anti")


def unallocated_items(assignments: DataFrame, status_col: str = "status") -> DataFrame:
    """Items that found no room in a fixed stock."""
    return assignments.filter(F.col(status_col) == "unallocated")


def bin_manifest(bins: DataFrame, bin_key, items_col: str = "items", load_col: str = "load") -> DataFrame:
    """One printable line per bin such as ``Bin(sum=100, items=[60, 40])``."""
    weights = F.transform(F.col(items_col), lambda x: x["weight"])
    return bins.select(*bin_key, manifest_line(F.col(load_col), weights).alias("line"))


def packing_report(bins: DataFrame, keys=(), load_col: str = "load", capacity_col: str = "capacity", oversize_col: str = "oversize") -> DataFrame:
    """Bins used, packed weight, mean load and efficiency per group.

    Bins flagged ``oversize`` are counted apart; efficiency is
    ``100 * packed weight / (bins * capacity)`` over the others, and null
    when no other bin exists.
    """
    normal = ~F.col(oversize_col)
    out = bins.groupBy(*keys).agg(
        F.count_if(normal).cast("long").alias("bins_used"),
        F.count_if(F.col(oversize_col)).cast("long").alias("oversize_bins"),
        F.coalesce(F.sum(F.when(normal, F.col(load_col))), F.lit(0)).cast("long").alias("packed_weight"),
        F.coalesce(F.sum(F.when(normal, F.col(capacity_col))), F.lit(0)).cast("long").alias("_cap_sum"),
    )
    return out.select(
        *keys,
        "bins_used",
        "oversize_bins",
        "packed_weight",
        F.when(F.col("bins_used") > 0, F.col("packed_weight") / F.col("bins_used")).cast("double").alias("mean_load"),
        F.when(F.col("bins_used") > 0, F.lit(100.0) * F.col("packed_weight") / F.col("_cap_sum"))
        .cast("double")
        .alias("efficiency"),
    )


def round_report(
    assignments: DataFrame,
    keys=(),
    *,
    start_pct: int = 90,
    step_pct: int = 5,
    round_col: str = "round",
    bin_key=("shard", "bin_no"),
) -> DataFrame:
    """Per round that kept a bin: threshold, bins, items and weight kept, items left.

    The running total is a window over the per-round result, which has at most
    one row per round, so it is tiny whatever the input size.
    """
    per_round = assignments.groupBy(*keys, round_col).agg(
        F.count_distinct(*[F.col(c) for c in bin_key]).alias("bins_kept"),
        F.count(F.lit(1)).alias("items_kept"),
        F.sum("weight").cast("long").alias("weight_kept"),
    )
    totals = Window.partitionBy(*keys)
    running = Window.partitionBy(*keys).orderBy(round_col).rowsBetween(Window.unboundedPreceding, 0)
    return per_round.select(
        *keys,
        F.col(round_col).cast("int").alias("round"),
        F.greatest(F.lit(0), F.lit(start_pct) - F.lit(step_pct) * (F.col(round_col) - 1)).cast("int").alias("threshold_pct"),
        "bins_kept",
        "items_kept",
        "weight_kept",
        (F.sum("items_kept").over(totals) - F.sum("items_kept").over(running)).cast("long").alias("items_left"),
    )


def validate_packing(
    items: DataFrame,
    assignments: DataFrame,
    capacity,
    *,
    bin_key,
    id_col: str = "item_id",
    weight_col: str = "weight",
) -> DataFrame:
    """Audit a packing against its items; one row of counts.

    n_items, n_assigned, missing (items never assigned), repeated (ids
    assigned more than once), unknown (assigned ids that are not items),
    wrong_weight (assignments whose weight differs from the item's) and
    overfull (bins holding two or more items whose load exceeds the capacity).

    No id may occur twice among the items.  Items and assignments are compared by digests first, so
    only rows near a fault are joined.
    """
    different = differing_rows(items.select(id_col, weight_col), assignments.select(id_col, weight_col), id_col)
    a = different.right.select(F.col(id_col), F.col(weight_col).alias("_aw"), F.lit(True).alias("_a"))
    it = different.left.select(F.col(id_col), F.col(weight_col).alias("_iw"), F.lit(True).alias("_i"))
    per_id = (
        a.join(it, id_col, "full_outer")
        .groupBy(id_col)
        .agg(
            F.count_if(F.col("_a").isNotNull()).alias("_times"),
            F.max("_i").alias("_known"),
            F.count_if(F.col("_a") & F.col("_i") & ~F.col("_aw").eqNullSafe(F.col("_iw"))).alias("_wrong"),
        )
    )
    item_counts = per_id.agg(
        F.count_if(F.col("_known")).cast("long").alias("n_items"),
        F.coalesce(F.sum("_times"), F.lit(0)).cast("long").alias("n_assigned"),
        F.count_if(F.col("_known") & (F.col("_times") == 0)).cast("long").alias("missing"),
        F.count_if(F.col("_times") > 1).cast("long").alias("repeated"),
        F.count_if(F.col("_known").isNull()).cast("long").alias("unknown"),
        F.coalesce(F.sum("_wrong"), F.lit(0)).cast("long").alias("wrong_weight"),
        F.lit(0).cast("long").alias("overfull"),
    )
    cap = _cap(capacity)
    bins = assignments.groupBy(*bin_key).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(weight_col).alias("_load"), F.first(cap).alias("_cap")
    )
    names = ["n_items", "n_assigned", "missing", "repeated", "unknown", "wrong_weight", "overfull"]
    bin_counts = bins.agg(
        *[F.lit(0).cast("long").alias(c) for c in names[:-1]],
        F.count_if((F.col("_n") >= 2) & (F.col("_load") > F.col("_cap"))).cast("long").alias("overfull"),
    )
    sound = different.equal_rows.select(*[(F.col("n") if c in ("n_items", "n_assigned") else F.lit(0)).cast("long").alias(c) for c in names])
    return item_counts.unionByName(bin_counts).unionByName(sound).agg(*[F.sum(c).cast("long").alias(c) for c in names])

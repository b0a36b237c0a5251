"""Packing short lists into a fixed number of equal bins, entirely in the JVM.

Each list (a chunk of items or a submitted batch of weights) is packed on its
own into ``n_bins`` bins: an element goes to the lowest-numbered bin whose
remaining room is at least its weight, and that room shrinks; otherwise it is
unallocated.  The placement is a fold (``aggregate``) over the array with the
bin rooms as state, so no Python worker is involved and each list is handled
inside the row that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.operators.sharding import chunk_items


def first_fit_fold(weights: Column, n_bins: int, capacity: Column) -> Column:
    """Array of 0-based bin numbers, one per element of ``weights``.

    Null for an element that fits no bin, and for null or negative elements,
    which take no room.  The rooms of the ``n_bins`` bins are scalar fields of
    the fold state, so each step is a handful of conditional expressions.
    """
    if n_bins < 1:
        raise ValueError("n_bins must be >= 1")
    cap = capacity.cast("long")
    init = F.struct(
        *[cap.alias(f"r{j}") for j in range(n_bins)],
        F.array().cast("array<int>").alias("bins"),
    )

    def step(acc, x):
        w = x.cast("long")
        valid = w.isNotNull() & (w >= 0)
        choice = F.lit(None).cast("int")
        for j in reversed(range(n_bins)):
            choice = F.when(acc[f"r{j}"] >= w, F.lit(j)).otherwise(choice)
        b = F.when(valid, choice)
        rooms = [
            F.when(b == j, acc[f"r{j}"] - w).otherwise(acc[f"r{j}"]).alias(f"r{j}") for j in range(n_bins)
        ]
        return F.struct(*rooms, F.concat(acc["bins"], F.array(b)).alias("bins"))

    return F.aggregate(weights, init, step, lambda acc: acc["bins"])


def pack_weight_lists(
    lists: DataFrame,
    list_key,
    weights_col: str,
    capacity,
    n_bins: int = 5,
    first_bin: int = 1,
) -> DataFrame:
    """One row per list element: key…, position, weight, bin_no, status.

    ``status`` is ``packed``, ``unallocated`` or ``invalid`` (null or negative
    element).  Bins are numbered from ``first_bin``.  Null lists give no rows.
    """
    cap = F.col(capacity) if isinstance(capacity, str) else F.lit(int(capacity))
    key = list(list_key)
    bins = first_fit_fold(F.col(weights_col), n_bins, cap)
    zipped = lists.select(
        *key,
        F.arrays_zip(F.col(weights_col).alias("w"), bins.alias("b")).alias("_z"),
    )
    exploded = zipped.select(*key, F.posexplode("_z").alias("position", "_e"))
    w = F.col("_e.w")
    b = F.col("_e.b")
    return exploded.select(
        *key,
        F.col("position").cast("int").alias("position"),
        w.alias("weight"),
        (b + F.lit(first_bin)).cast("int").alias("bin_no"),
        F.when(w.isNull() | (w < 0), F.lit("invalid"))
        .when(b.isNull(), F.lit("unallocated"))
        .otherwise(F.lit("packed"))
        .alias("status"),
    )


def pack_chunked(items: DataFrame, capacity: int, size: int = 5, keys=(), *, chunked: bool = False) -> DataFrame:
    """Cut items into chunks of ``size`` in id order and pack each chunk into ``size`` bins.

    Output: keys…, chunk_id, pos_in_chunk, item_id, weight, bin_no (0-based,
    null when unallocated), status.  A chunk holds at most ``size`` items, so
    collecting one into an array is bounded.  Pass ``chunked=True`` when the
    items already carry ``chunk_id`` and ``pos_in_chunk``.
    """
    keys = list(keys)
    ch = items if chunked else chunk_items(items, size, keys)
    lists = ch.groupBy(*keys, "chunk_id").agg(
        F.sort_array(F.collect_list(F.struct("pos_in_chunk", "item_id", "weight"))).alias("_items")
    )
    bins = first_fit_fold(F.transform("_items", lambda x: x["weight"]), size, F.lit(int(capacity)))
    z = lists.select(*keys, "chunk_id", F.arrays_zip(F.col("_items").alias("i"), bins.alias("b")).alias("_z"))
    e = z.select(*keys, "chunk_id", F.explode("_z").alias("_e"))
    return e.select(
        *keys,
        "chunk_id",
        F.col("_e.i.pos_in_chunk").alias("pos_in_chunk"),
        F.col("_e.i.item_id").alias("item_id"),
        F.col("_e.i.weight").alias("weight"),
        F.col("_e.b").alias("bin_no"),
        F.when(F.col("_e.b").isNull(), F.lit("unallocated")).otherwise(F.lit("packed")).alias("status"),
    )

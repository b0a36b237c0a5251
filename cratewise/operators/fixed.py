"""First fit into an existing stock of bins that never grows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratewise.operators.kernels import FixedStockFitter
from cratewise.operators.scans import grouped_stream

STATUS_PACKED = "packed"
STATUS_UNALLOCATED = "unallocated"


def pack_fixed_bins(
    items: DataFrame,
    stock: DataFrame,
    keys=(),
    *,
    item_order=("item_id",),
) -> DataFrame:
    """Place items into the stock of their group by first fit; never open a bin.

    ``items`` has ``keys…, item_id, weight``; ``stock`` has ``keys…, bin_id,
    capacity``.  Within a group, items are taken in ``item_order`` (item_id by
    default); each goes to the bin with the lowest ``bin_id`` whose remaining
    room is at least its weight, and that room shrinks.  Items that fit
    nowhere, or whose group has no stock, are ``unallocated`` with null
    ``bin_id`` and ``slot``.

    Output: keys…, item_id, weight, bin_id, slot, capacity, status.

    Items and stock are unioned and sorted so that each task reads a group's
    stock before its items.  Items stream past in packed blocks; of the stock,
    ids, capacities and free room stay in memory.
    """
    keys = list(keys)
    order = list(item_order)
    it = items.select(
        *keys,
        F.lit(1).alias("_kind"),
        F.col("item_id").cast("long").alias("item_id"),
        F.col("weight").cast("long").alias("weight"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
    )
    st = stock.select(
        *keys,
        F.lit(0).alias("_kind"),
        F.col("bin_id").cast("long").alias("item_id"),
        F.col("capacity").cast("long").alias("weight"),
        *[F.col("bin_id").cast(it.schema[f"_o{i}"].dataType).alias(f"_o{i}") for i in range(len(order))],
    )
    both = it.unionByName(st)
    schema = T.StructType(
        [items.schema[k] for k in keys]
        + [
            T.StructField("item_id", T.LongType()),
            T.StructField("weight", T.LongType()),
            T.StructField("bin_id", T.LongType()),
            T.StructField("slot", T.IntegerType()),
            T.StructField("capacity", T.LongType()),
            T.StructField("status", T.StringType()),
        ]
    )
    names = [f.name for f in schema.fields]

    class StockGroup:
        """One group: collect its stock rows, then place its items as they stream past."""

        def __init__(self):
            self.bin_ids = [np.zeros(0, np.int64)]
            self.caps = [np.zeros(0, np.int64)]
            self.fitter = None

        def feed(self, pdf: pd.DataFrame):
            kind = pdf["_kind"].to_numpy()
            stock = pdf[kind == 0]
            if len(stock):
                self.bin_ids.append(stock["item_id"].to_numpy(np.int64))
                self.caps.append(stock["weight"].to_numpy(np.int64))
            items_df = pdf[kind == 1]
            if len(items_df) == 0:
                return None
            if self.fitter is None:
                self.bin_arr, self.cap_arr = np.concatenate(self.bin_ids), np.concatenate(self.caps)
                self.bin_ids = self.caps = None
                self.fitter = FixedStockFitter(self.cap_arr)
            b, s = self.fitter.place(items_df["weight"].to_numpy(dtype=np.int64))
            placed = b >= 0
            safe = np.maximum(b, 0)
            out = items_df[keys + ["item_id", "weight"]].copy()
            out["bin_id"] = pd.array(np.where(placed, self.bin_arr[safe] if len(self.bin_arr) else 0, 0), dtype="Int64")
            out.loc[~placed, "bin_id"] = pd.NA
            out["slot"] = pd.array(s, dtype="Int32")
            out.loc[~placed, "slot"] = pd.NA
            out["capacity"] = pd.array(np.where(placed, self.cap_arr[safe] if len(self.cap_arr) else 0, 0), dtype="Int64")
            out.loc[~placed, "capacity"] = pd.NA
            out["status"] = np.where(placed, STATUS_PACKED, STATUS_UNALLOCATED)
            return out[names]

        def finish(self):
            return ()

    sort = ["_kind", *[f"_o{i}" for i in range(len(order))], "item_id"]
    if not keys:
        both = both.withColumn("_all", F.lit(0))
    return grouped_stream(both, keys or ["_all"], sort, StockGroup, schema, [f"_o{i}" for i in range(len(order))])

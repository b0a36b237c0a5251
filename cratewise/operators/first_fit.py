"""First fit in each shard of each group: the placement step of the multi-round method."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratewise.operators.kernels import FirstFitter
from cratewise.operators.scans import grouped_stream
from cratewise.operators.sharding import shard_items

STATUS_PACKED = "packed"
STATUS_OVERSIZE = "oversize"


def _field_of(df: DataFrame, name: str) -> T.StructField:
    return df.schema[name]


def first_fit_schema(df: DataFrame, keys, extra=()) -> T.StructType:
    fields = [_field_of(df, k) for k in keys]
    fields += [
        T.StructField("item_id", T.LongType()),
        T.StructField("weight", T.LongType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("order_key", T.LongType()),
        T.StructField("bin_no", T.IntegerType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("load", T.LongType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
    fields += [_field_of(df, c) for c in extra]
    return T.StructType(fields)


class _ShardPacker:
    """Packs one shard as its rows arrive; keeps the bins, not the items."""

    def __init__(self, capacity, strict: bool):
        self.capacity, self.strict, self.fitter = capacity, strict, None

    def feed(self, pdf: pd.DataFrame) -> pd.DataFrame:
        if self.fitter is None:
            own = pdf[self.capacity].iloc[0] if isinstance(self.capacity, str) else self.capacity
            self.fitter = FirstFitter(int(own), self.strict)
        weights = pdf["weight"].to_numpy(dtype=np.int64)
        bins, slots = self.fitter.place(weights)
        status = np.where(weights > self.fitter.capacity, STATUS_OVERSIZE, STATUS_PACKED)
        return pdf.assign(bin_no=bins, slot=slots, load=0, capacity=self.fitter.capacity, status=status)

    def finish(self) -> tuple:
        return ()


def pack_first_fit(
    items: DataFrame,
    capacity,
    keys=(),
    *,
    num_shards: int | str = 8,
    seed: int = 42,
    round_no: int = 1,
    strict: bool = True,
    extra_columns=(),
    order_by=None,
) -> DataFrame:
    """First fit of every (group, shard) in (salt, item_id) order.

    ``items`` has ``keys…, item_id, weight``; ``capacity`` is an integer or
    the name of a column that is constant within a group.  Strict fit
    (``load + w < capacity``) is the default, as in the multi-round method;
    ``strict=False`` uses ``<=``.  An item above the capacity, or one that
    fills an empty bin under strict fit, gets a bin of its own.

    ``order_by`` (column names) replaces the salt as the packing order inside
    a shard, with item_id appended so the order is total; shards are still
    dealt by the salt.

    Output, one row per item: keys…, item_id, weight, shard, order_key (the
    salt), bin_no and slot (0-based opening and placement order within the
    shard), load (final load of the bin), capacity, status.

    Each shard is packed sequentially in one task (first fit is inherently
    sequential), which holds the loads of the shard's bins and one batch of
    rows.  The shard count bounds the parallelism; choose it from the data
    size, about one shard per million rows.
    """
    keys = list(keys)
    cap_col = capacity if isinstance(capacity, str) else None
    sharded = shard_items(items, num_shards=num_shards, seed=seed, round_no=round_no).withColumnRenamed(
        "salt", "order_key"
    )
    order = [*(order_by or ["order_key"]), "item_id"]
    cols = [*keys, "item_id", "weight", "shard", "order_key", *extra_columns]
    for c in order:
        if c not in cols:
            cols.append(c)
    if cap_col and cap_col not in cols:
        cols.append(cap_col)
    sharded = sharded.select(*cols)
    schema = first_fit_schema(sharded, keys, extra_columns)
    packed = grouped_stream(sharded, [*keys, "shard"], order, lambda: _ShardPacker(capacity, strict), schema)
    # A bin's final load is known only after its shard's last item, so it is summed afterwards, bin by bin.
    of_bin = Window.partitionBy(*keys, "shard", "bin_no")
    return packed.withColumn("load", F.sum("weight").over(of_bin)).select(*schema.names)

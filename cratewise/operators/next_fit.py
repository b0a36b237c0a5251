"""Next fit: one open bin, and no way back to a closed one.

Which bin an item joins depends on all items before it, yet no task has to see them.  Items are
numbered within their group and cut into blocks.  What a block does to the open bin is a small
table: for each load that the bin may have when the block begins, how many bins the block opens and
the load it leaves.  These tables are chained along a group, after which every block knows its start and
places its own items.  Inside a block, prefix sums show where a bin that begins at an item ends, and pointer
doubling follows all such chains at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratewise.operators.first_fit import STATUS_OVERSIZE, STATUS_PACKED
from cratewise.operators.scans import grouped_stream, positions_within

BLOCK_ITEMS = 100_000


def _next_starts(sums: np.ndarray, capacity: int) -> np.ndarray:
    """For a bin that begins at each item, the item that begins the next one; ``sums`` are running sums from 0."""
    places = np.arange(len(sums) - 1)
    return np.maximum(places + 1, np.searchsorted(sums, sums[:-1] + capacity, "right") - 1)


def _first_start(sums: np.ndarray, capacity: int, load):
    """The first item that does not join an open bin of this load; a load above the capacity takes nothing."""
    return np.where(np.asarray(load) > capacity, 0, np.searchsorted(sums, capacity - np.asarray(load), "right") - 1)


def block_table(weights: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each load 0, 1, ... capacity + 1 of the open bin: bins that the weights open, and the load they leave.

    The last load stands for a bin that takes nothing more.
    """
    n = len(weights)
    sums = np.concatenate(([0], np.cumsum(weights)))
    jump = np.append(_next_starts(sums, capacity), n)
    opened, last = np.append(np.ones(n, np.int64), 0), np.arange(n + 1)
    while (jump < n).any():
        last = np.where(jump < n, last[jump], last)
        opened, jump = opened + opened[jump], jump[jump]
    loads = np.arange(capacity + 2)
    start = _first_start(sums, capacity, loads)
    left = np.where(start == n, loads, 0) + sums[n] - sums[np.where(start == n, 0, last[start])]
    return opened[start], np.minimum(left, capacity + 1)


def block_bins(weights: np.ndarray, capacity: int, load: int, bins: int) -> np.ndarray:
    """The bin of each weight, when ``bins`` are open or closed before and the last of them has this load."""
    sums = np.concatenate(([0], np.cumsum(weights)))
    following = _next_starts(sums, capacity).tolist()
    starts = np.zeros(len(weights), np.int64)
    place = int(_first_start(sums, capacity, load))
    while place < len(weights):
        starts[place] = 1
        place = following[place]
    return bins - 1 + np.cumsum(starts)


class _Chain:
    """Follows the open bin of one group from block to block."""

    def __init__(self, capacity: int):
        self.load, self.bins = capacity + 1, 0

    def feed(self, pdf: pd.DataFrame) -> pd.DataFrame:
        found = []
        for opened, left in zip(pdf["opened"], pdf["left"]):
            found.append((self.load, self.bins))
            self.bins, self.load = self.bins + int(opened[self.load]), int(left[self.load])
        loads, bins = zip(*found)
        return pdf.assign(load=loads, bins=bins)

    def finish(self) -> tuple:
        return ()


def pack_next_fit(items: DataFrame, capacity: int, keys, *, order_by=("item_id",)) -> DataFrame:
    """Pack each group's items in order, one bin at a time.

    ``items`` has ``keys…, item_id, weight`` and the columns of ``order_by``, which must order a group
    totally.  An item joins the open bin if it fits; otherwise that bin closes for good and the item begins the
    next one, even if it is heavier than the capacity.  Output, one row per item: keys…, item_id,
    weight, bin_no and slot (both from 0), load and status.

    A group of any size is spread over tasks of ``BLOCK_ITEMS`` items.  The tables that blocks exchange have
    ``capacity + 2`` entries, so capacities should be some thousands at most.
    """
    keys, order = list(keys), [c for c in order_by if c != "item_id"]
    narrow = items.select(*keys, F.col("item_id").cast("long"), F.col("weight").cast("long"), *order)
    placed = positions_within(narrow, keys, [*order_by], "pos").select(
        *keys, F.floor(F.col("pos") / BLOCK_ITEMS).alias("block"), "pos", "item_id", "weight")
    groups = [placed.schema[k] for k in keys]

    def table(key, part: pd.DataFrame) -> pd.DataFrame:
        opened, left = block_table(part.sort_values("pos")["weight"].to_numpy(np.int64), capacity)
        return pd.DataFrame([[*key, opened, left]], columns=[*keys, "block", "opened", "left"])

    def place(part: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("pos")
        load, bins = start[["load", "bins"]].iloc[0].tolist()
        return part.assign(bin_no=block_bins(part["weight"].to_numpy(np.int64), capacity, load, bins))

    block = T.StructField("block", T.LongType())
    numbers = T.ArrayType(T.LongType())
    tables = T.StructType([*groups, block]).add("opened", numbers).add("left", numbers)
    starts = T.StructType([*groups, block]).add("load", T.LongType()).add("bins", T.LongType())
    blocks = placed.groupBy(*keys, "block")
    chained = grouped_stream(blocks.applyInPandas(table, tables), keys, ["block"], lambda: _Chain(capacity), starts)
    packed = blocks.cogroup(chained.groupBy(*keys, "block")).applyInPandas(
        place, T.StructType(list(placed.schema.fields)).add("bin_no", T.IntegerType()))
    of_bin = Window.partitionBy(*keys, "bin_no")
    return packed.select(
        *keys, "item_id", "weight", "bin_no",
        (F.row_number().over(of_bin.orderBy("pos")) - 1).alias("slot"), F.sum("weight").over(of_bin).alias("load"),
        F.when(F.col("weight") > capacity, STATUS_OVERSIZE).otherwise(STATUS_PACKED).alias("status"))

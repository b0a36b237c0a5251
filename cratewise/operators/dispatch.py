"""Packing that goes on from day to day: well-filled bins leave, the rest is packed afresh tomorrow."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratewise.operators.kernels import ffd_segments
from cratewise.operators.scans import grouped_stream


def ffd_places(weights: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, slot and bin load of weights in descending order, by first fit decreasing.

    A weight above the capacity has a bin of its own.
    """
    over = int((weights > capacity).sum())
    values, counts = np.unique(weights[over:], return_counts=True)
    segments, _ = ffd_segments(list(zip(values[::-1].tolist(), counts[::-1].tolist())), capacity, over)
    _, low, high, first, per_bin, slot, load = np.array(segments, np.int64).reshape(-1, 7).T
    size = high - low
    of = np.repeat(np.arange(len(size)), size)
    rank = np.arange(len(weights) - over) - np.repeat(np.cumsum(size) - size, size)
    alone = np.arange(over)
    return (
        np.concatenate((alone, first[of] + rank // per_bin[of])),
        np.concatenate((alone * 0, slot[of] + rank % per_bin[of])),
        np.concatenate((weights[:over], load[of])),
    )


class _DayPacker:
    """Packs one group as its items arrive, ordered by day; holds the items that wait, not those that left."""

    def __init__(self, capacity: int, start_pct: int, step_pct: int):
        self.capacity, self.start_pct, self.step_pct = capacity, start_pct, step_pct
        self.today, self.waiting = None, []

    def feed(self, pdf: pd.DataFrame) -> pd.DataFrame | None:
        days = pdf["ready_day"].to_numpy(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(days)) + 1).tolist(), len(days)]
        left = []
        for start, end in zip(cuts, cuts[1:]):
            left += self._work_until(days[start])
            self.today = days[start]
            self.waiting.append(pdf.iloc[start:end])
        return pd.concat(left) if left else None

    def finish(self) -> list[pd.DataFrame]:
        return self._work_until(None)

    def _work_until(self, day: int | None) -> list[pd.DataFrame]:
        left = []
        while self.waiting and (day is None or self.today < day):
            packed, stays = self._pack(pd.concat(self.waiting))
            left.append(packed)
            self.waiting = [stays] if len(stays) else []
            self.today += 1
        return left

    def _pack(self, items: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        ids, weights = items["item_id"].to_numpy(np.int64), items["weight"].to_numpy(np.int64)
        order = np.lexsort((ids, -weights))
        items, ready = items.iloc[order], items["ready_day"].to_numpy(np.int64)[order]
        bins, slots, loads = ffd_places(weights[order], self.capacity)
        oldest = np.full(bins.max() + 1, self.today)
        np.minimum.at(oldest, bins, ready)
        wanted = np.maximum(0, self.start_pct - self.step_pct * (self.today - oldest))[bins]
        leaves = 100 * loads >= wanted * self.capacity
        packed = items[leaves].assign(
            left_day=self.today, bin_no=bins[leaves], slot=slots[leaves], load=loads[leaves])
        return packed, items[~leaves]


def pack_daily(
    items: DataFrame, capacity: int, keys, *, day_col: str = "ready_day", start_pct: int = 90, step_pct: int = 5
) -> DataFrame:
    """Pack what waits in each group on every day, and let bins leave by their age and fill.

    ``items`` has ``keys…, item_id, weight`` and the date on which each item is ready.  Every day the
    items of a group that are ready and have not left are packed by first fit decreasing.  A bin
    leaves that day if it is filled to ``start_pct`` percent, less ``step_pct`` for each day that its
    oldest item has waited; the items of all others wait.  So nothing waits longer than
    ``start_pct / step_pct`` days.

    Output, one row per item: keys…, item_id, weight, the ready date, ``left_day``, bin_no (opening
    order among the group's bins of that day), slot and load.

    A group's days follow from each other, so one task takes them in turn: it reads the group as a stream and holds
    what waits.
    """
    keys = list(keys)
    days = items.select(
        *keys, F.col("item_id").cast("long"), F.col("weight").cast("long"), F.unix_date(day_col).alias("ready_day"))
    schema = T.StructType(list(days.schema.fields))
    for name in ("left_day", "bin_no", "slot"):
        schema.add(name, T.IntegerType())
    schema.add("load", T.LongType())
    packed = grouped_stream(days, keys, ["ready_day", "item_id"], lambda: _DayPacker(capacity, start_pct, step_pct), schema)
    return packed.withColumn("left_day", F.date_from_unix_date("left_day")).withColumn(
        day_col, F.date_from_unix_date("ready_day")).select(*keys, "item_id", "weight", day_col, "left_day", "bin_no", "slot", "load")

"""Send spare bins to groups whose items found no room.

Items go by weight, the heaviest of all groups first.  One that fits no bin sent to its group so far gets the
smallest spare bin of another group that holds it.  So an item is left out only if no bin within reach has room, and no two
bins of a group could have been one.  Bins of equal capacity and home are alike, as are items of equal weight, so the
plan is made from counts; items and bins are then numbered and find their part of it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratewise.operators.ffd import SEGMENT_COLUMNS, place_by_rank
from cratewise.operators.scans import grouped_scan, positions_within

PLAN_COLUMNS = SEGMENT_COLUMNS[:5]  # the slots and loads of bins are not planned


def plan_transfers(spares: list[tuple[int, str, int]], classes: list[tuple[int, str, int]]) -> list[tuple]:
    """Rows ``(group, weight, rank_lo, rank_hi, bin_lo, per_bin)`` that say where items go.

    ``spares`` holds ``(capacity, home, count)`` and ``classes`` ``(weight, group, count)``.  Bins are numbered from 0 in ascending
    order of capacity and home, and items from 0 within their class.
    """
    free, first = [], 0  # [capacity, home, first bin, count]
    for capacity, home, count in sorted(spares):
        free.append([capacity, home, first, count])
        first += count
    sent: dict[str, list[list[int]]] = {}  # per group, runs [room, first bin, count] in the order of sending
    rows = []
    for weight, group, count in sorted(classes, key=lambda c: (-c[0], c[1])):
        rank, runs = 0, []

        def fill(room: int, start: int, bins: int) -> int:
            """Fill bins that are alike one after the other; return how many got an item."""
            nonlocal rank
            each, used = room // weight if weight else count, 0
            for per_bin in (each, (count - rank) % each if each else 0):
                n = min(bins - used, (count - rank) // per_bin) if per_bin else 0
                if n:
                    rows.append((group, weight, rank, rank + n * per_bin, start + used, per_bin))
                    runs.append([room - per_bin * weight, start + used, n])
                    rank += n * per_bin
                    used += n
            return used

        for room, start, bins in sent.get(group, []):
            used = fill(room, start, bins) if rank < count else 0
            if used < bins:
                runs.append([room, start + used, bins - used])
        for kind in free:
            if rank == count:
                break
            capacity, home, start, bins = kind
            if capacity >= weight and home != group and bins:
                used = fill(capacity, start, bins)
                kind[2:] = start + used, bins - used
        sent[group] = runs
    return rows


def transfer_bins(items: DataFrame, spares: DataFrame, key: str) -> DataFrame:
    """Place the items of groups without room into spare bins of other groups.

    ``items`` has ``key, item_id, weight`` and ``spares`` ``key, bin_id, capacity``, the key never null.  Each bin goes to one group.
    Output, one row per item: key, item_id, weight, bin_id and ``from_<key>``, the bin's home; both null if the item found no bin.
    """
    home = f"from_{key}"
    items = items.select(key, F.col("item_id").cast("long"), F.col("weight").cast("long"))
    spares = spares.select(F.col(key).alias(home), "bin_id", F.col("capacity").cast("long"))
    # Heavier items than the largest bin stay out of the plan, which bounds its rows.
    largest = spares.agg(F.max("capacity")).scalar()
    fitting = items.where(F.col("weight") <= largest)
    kinds = spares.groupBy(F.lit(True).alias("spare"), F.col("capacity").alias("size"), F.col(home).alias("of"))
    classes = fitting.groupBy(F.lit(False).alias("spare"), F.col("weight").alias("size"), F.col(key).alias("of"))
    counts = kinds.agg(F.count("*").alias("n")).unionByName(classes.agg(F.count("*").alias("n")))
    schema = T.StructType([items.schema[key], *(T.StructField(c, T.LongType()) for c in PLAN_COLUMNS)])

    def plan(part: pd.DataFrame) -> pd.DataFrame:
        kinds, classes = (part.loc[part["spare"] == spare, ["size", "of", "n"]].itertuples(index=False, name=None) for spare in (True, False))
        return pd.DataFrame(plan_transfers(list(kinds), list(classes)), columns=schema.names)

    segments = grouped_scan(counts, [], ["spare", "size", "of"], plan, schema)
    segments = segments.select("*", *(F.lit(0).cast("long").alias(c) for c in SEGMENT_COLUMNS[5:]))
    placed = place_by_rank(fitting.withColumn("capacity", F.lit(None).cast("long")), segments, [key])
    numbered = positions_within(spares, [], ["capacity", home, "bin_id"], "bin_no")
    placed = placed.select("item_id", "bin_no").join(numbered.select("bin_no", "bin_id", home), "bin_no").drop("bin_no")
    return items.join(placed, "item_id", "left").select(key, "item_id", "weight", "bin_id", home)

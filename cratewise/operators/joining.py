"""Join half-empty bins: move the whole contents of one bin into another until no two fit together.

The plan is made from a histogram.  Bins of equal capacity and load are alike, so a group is planned from
the number of bins of each kind, which is bounded by its capacities and loads however many bins it
has.  Bins are then numbered within their kind and find their part of the plan by a join.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratewise.operators.ffd import null_safe_join
from cratewise.operators.scans import positions_within


class Run(NamedTuple):
    """``n`` staying bins that are alike.

    Each of ``parts`` names a kind, a first number in it and how many bins of that kind each of the ``n`` has
    taken; the first part is the bins themselves.
    """

    load: int
    capacity: int
    n: int
    parts: tuple[tuple[int, int, int], ...]

    def cut(self, n: int) -> tuple[Run, Run]:
        """The first ``n`` bins and the others."""
        rest = tuple((kind, first + n * each, each) for kind, first, each in self.parts)
        return self._replace(n=n), self._replace(n=self.n - n, parts=rest)


def join_kinds(kinds: list[tuple[int, int, int]]) -> list[Run]:
    """Plan for ``(capacity, load, count)`` of each kind of bin: the runs that stay.

    The emptiest bin is joined with the one that it fills best.  If it fits with none, no other two do.
    """
    runs = [Run(load, capacity, n, ((i, 0, 1),)) for i, (capacity, load, n) in enumerate(kinds)]
    while runs:
        runs.sort()
        least = runs[0]
        pairs = [
            ((stays.load + moves.load) / stays.capacity, -k, stays is least)
            for k, other in enumerate(runs) if k or least.n > 1
            for stays, moves in ((least, other), (other, least)) if stays.load + moves.load <= stays.capacity
        ]
        if not pairs:
            break
        _, k, least_stays = max(pairs)
        other = runs.pop(-k)
        if k:
            runs.pop(0)
            stays, moves = (least, other) if least_stays else (other, least)
        else:
            stays, moves = other.cut(other.n - other.n // 2)
        # Where there are more bins to empty than to fill, each takes as many as it has room for.
        room = (stays.capacity - stays.load) // moves.load if moves.load else moves.n
        each = max(1, min(room, moves.n // stays.n))
        n = min(stays.n, moves.n // each)
        (stays, left), (moves, right) = stays.cut(n), moves.cut(n * each)
        taken = tuple((kind, first, size * each) for kind, first, size in moves.parts)
        runs += [r for r in (left, right) if r.n]
        runs.append(Run(stays.load + each * moves.load, stays.capacity, n, stays.parts + taken))
    return runs


def join_bins(bins: DataFrame, keys) -> DataFrame:
    """Choose the bins of each group whose whole contents move into another bin of the group.

    ``bins`` has ``keys…, bin_id, capacity, load``, with no load above its capacity.  Adds ``into_bin``,
    the bin that takes the contents (or the bin itself if it stays), and ``planned_load``, 0 for emptied
    bins.  No two bins that stay could still be joined.
    """
    keys = list(keys)
    kind = ["capacity", "load"]
    fields = T.StructType([bins.schema[k] for k in keys])
    for name in (*kind, "low", "size", "each", "to_capacity", "to_load", "to_low", "planned_load"):
        fields.add(name, T.LongType())

    def plan(key, part: pd.DataFrame) -> pd.DataFrame:
        kinds = sorted(zip(part["capacity"].tolist(), part["load"].tolist(), part["n"].tolist()))
        rows = [
            (*key, *kinds[i][:2], low, run.n * each, each, *kinds[run.parts[0][0]][:2], run.parts[0][1], run.load)
            for run in join_kinds(kinds) for i, low, each in run.parts
        ]
        return pd.DataFrame(rows, columns=fields.names)

    bins = bins.select(*keys, "bin_id", *(F.col(c).cast("long").alias(c) for c in kind))
    numbered = positions_within(bins, [*keys, *kind], ["bin_id"], "pos", small_group_rows=20_000)
    plans = bins.groupBy(*keys, *kind).agg(F.count("*").alias("n")).groupBy(*keys).applyInPandas(plan, fields)
    placed = null_safe_join(numbered, plans, [*keys, *kind]).where("pos >= low and pos < low + size")
    placed = placed.withColumn("to_pos", F.col("to_low") + F.floor((F.col("pos") - F.col("low")) / F.col("each")))
    targets = numbered.select(
        *keys, F.col("capacity").alias("to_capacity"), F.col("load").alias("to_load"), F.col("pos").alias("to_pos"), F.col("bin_id").alias("into_bin"))
    found = null_safe_join(placed, targets, [*keys, "to_capacity", "to_load", "to_pos"])
    stays = F.col("into_bin") == F.col("bin_id")
    return found.select(*keys, "bin_id", *kind, "into_bin", F.when(stays, F.col("planned_load")).otherwise(0).alias("planned_load"))

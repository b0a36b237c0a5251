"""Multi-round packing under a falling acceptance threshold.

Round r deals the remaining items into shards by H(seed, r, id), packs each
shard by first fit in (salt, id) order, keeps every bin whose load reaches
``max(0, start - step * (r - 1))`` percent of the capacity and dissolves the
others into the next round.  The round whose threshold is 0 keeps everything,
so every item ends up in exactly one kept bin.

Each round's packing is written to the job's work folder before the next
round reads its leftovers, which cuts the lineage and lets a stopped job
resume from the last finished round with the same result.  The first round always
runs with one task per shard.  Once the
leftovers are few (their count is checked against ``local_finish_rows``), the
remaining rounds of each group run in one task, which saves a Spark job per
round without changing any placement.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratewise.operators.first_fit import STATUS_OVERSIZE, STATUS_PACKED, pack_first_fit
from cratewise.operators.kernels import first_fit
from cratewise.operators.scans import grouped_scan
from cratewise.session import finished_attempts, fresh_work_dir, new_attempt


def last_round(start_pct: int, step_pct: int) -> int:
    """Number of the first round whose threshold is 0."""
    if step_pct <= 0 or start_pct < 0:
        raise ValueError("start_pct must be >= 0 and step_pct > 0")
    return 1 + -(-start_pct // step_pct)


def round_threshold(r: int, start_pct: int, step_pct: int) -> int:
    return max(0, start_pct - step_pct * (r - 1))


def _salt(seed: int, r: int, item_id: int) -> int:
    return int(hashlib.md5(f"{seed}:{r}:{item_id}".encode()).hexdigest()[:8], 16)


def _output_schema(items: DataFrame, keys) -> T.StructType:
    return T.StructType(
        [items.schema[k] for k in keys]
        + [
            T.StructField("item_id", T.LongType()),
            T.StructField("weight", T.LongType()),
            T.StructField("round", T.IntegerType()),
            T.StructField("shard", T.IntegerType()),
            T.StructField("order_key", T.LongType()),
            T.StructField("bin_no", T.IntegerType()),
            T.StructField("slot", T.IntegerType()),
            T.StructField("load", T.LongType()),
            T.StructField("capacity", T.LongType()),
            T.StructField("status", T.StringType()),
        ]
    )


def _finish_rounds(keys, capacity, num_shards, seed, first, final, start_pct, step_pct, strict, names):
    """Kernel: run rounds ``first..final`` on the leftovers of one group."""

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = pdf["item_id"].to_numpy(dtype=np.int64)
        ws = pdf["weight"].to_numpy(dtype=np.int64)
        alive = np.ones(len(ids), dtype=bool)
        shard_count = int(pdf[num_shards].iloc[0]) if isinstance(num_shards, str) else num_shards
        pieces = []
        for r in range(first, final + 1):
            idx = np.flatnonzero(alive)
            if len(idx) == 0:
                break
            t = round_threshold(r, start_pct, step_pct)
            salts = np.array([_salt(seed, r, int(i)) for i in ids[idx]], dtype=np.int64)
            shards = salts % shard_count
            for s in np.unique(shards):
                sel = idx[shards == s]
                ssalt = salts[shards == s]
                order = np.lexsort((ids[sel], ssalt))
                sel = sel[order]
                ssalt = ssalt[order]
                bins, slots, loads = first_fit(ws[sel], capacity, strict)
                load_arr = np.asarray(loads, dtype=np.int64)[bins]
                keep = 100 * load_arr >= t * capacity
                if not keep.any():
                    continue
                kept = sel[keep]
                piece = pd.DataFrame(
                    {
                        "item_id": ids[kept],
                        "weight": ws[kept],
                        "round": r,
                        "shard": int(s),
                        "order_key": ssalt[keep],
                        "bin_no": bins[keep],
                        "slot": slots[keep],
                        "load": load_arr[keep],
                    }
                )
                pieces.append(piece)
                alive[kept] = False
        if not pieces:
            return pd.DataFrame(columns=names)
        out = pd.concat(pieces, ignore_index=True)
        for k in keys:
            out[k] = pdf[k].iloc[0]
        out["capacity"] = capacity
        out["status"] = np.where(out["weight"].to_numpy() > capacity, STATUS_OVERSIZE, STATUS_PACKED)
        return out[names]

    return apply


def pack_iterative(
    items: DataFrame,
    capacity: int = 130,
    keys=(),
    *,
    num_shards: int | str = 8,
    seed: int = 42,
    start_pct: int = 90,
    step_pct: int = 5,
    strict: bool = True,
    work_dir: str | None = None,
    local_finish_rows: int = 20_000,
    first_round: DataFrame | None = None,
) -> DataFrame:
    """Pack ``items`` (keys…, item_id, weight) over falling-threshold rounds.

    Returns one row per item: keys…, item_id, weight, round (the round that
    kept its bin), shard, order_key, bin_no, slot, load, capacity, status.
    Items of different keys never share a bin.  ``num_shards`` may name one of the
    keys, so that each group has its own number of shards.  With ``work_dir`` given, a
    rerun over the same items and settings resumes from the rounds already
    written there; any other run gets a folder of its own (a round that a
    stopped run left unfinished is written again beside it); otherwise a fresh
    folder under the session's checkpoint directory is used.  ``first_round`` may hold what
    ``pack_first_fit`` gave for the same items and settings, so that they are not packed again.

    The work is eager: rounds run when this function is called.
    """
    keys = list(keys)
    capacity = int(capacity)
    if capacity <= 0:
        raise ValueError("capacity must be positive")
    spark = items.sparkSession
    work = work_dir or fresh_work_dir(spark, "iterative")
    final = last_round(start_pct, step_pct)
    base = items.select(*keys, F.col("item_id").cast("long"), F.col("weight").cast("long"))
    if work_dir:
        settings = (capacity, keys, num_shards, seed, start_pct, step_pct, strict)
        rows = base.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*base.columns)), F.sum("weight")).first()
        work = os.path.join(work, hashlib.sha256(repr((settings, tuple(rows))).encode()).hexdigest()[:16])
    schema = _output_schema(base, keys)
    names = [f.name for f in schema.fields]

    done = finished_attempts(spark, os.path.join(work, "*"))

    def written(df: DataFrame, name: str) -> str:
        path = new_attempt(spark, os.path.join(work, name))
        df.write.parquet(path)
        return path

    remaining = spark.read.parquet(done.get("items") or written(base, "items"))
    kept_paths = []
    for r in range(1, final + 1):
        if f"tail_{r:02d}" in done:
            kept_paths.append(done[f"tail_{r:02d}"])
            break
        round_path = done.get(f"round_{r:02d}")
        if not round_path:
            n_left = remaining.count()
            if n_left == 0:
                break
            if r > 1 and n_left <= local_finish_rows:
                func = _finish_rounds(
                    keys, capacity, num_shards, seed, r, final, start_pct, step_pct, strict, names
                )
                tail = grouped_scan(remaining, keys, ["item_id"], func, schema)
                kept_paths.append(written(tail, f"tail_{r:02d}"))
                break
            t = round_threshold(r, start_pct, step_pct)
            packed = first_round if r == 1 and first_round is not None else pack_first_fit(
                remaining, capacity, keys, num_shards=num_shards, seed=seed, round_no=r, strict=strict
            )
            packed = packed.withColumn("round", F.lit(r)).withColumn(
                "kept", F.lit(100) * F.col("load") >= F.lit(t) * F.col("capacity")
            )
            round_path = written(packed.select(*names, "kept"), f"round_{r:02d}")
        kept_paths.append(round_path)
        remaining = spark.read.parquet(round_path).filter(~F.col("kept")).select(*keys, "item_id", "weight")

    parts = []
    for p in kept_paths:
        df = spark.read.parquet(p)
        if "kept" in df.columns:
            df = df.filter(F.col("kept")).drop("kept")
        parts.append(df.select(*names))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

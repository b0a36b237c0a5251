"""Dealing items into shards and cutting them into chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.functions.hashing import portable_hash, shard_of
from cratewise.operators.ffd import null_safe_join
from cratewise.operators.scans import positions_within


def shard_items(
    items: DataFrame,
    num_shards: int | str = 8,
    seed: int = 42,
    round_no=1,
    id_col: str = "item_id",
) -> DataFrame:
    """Add ``salt`` = H(seed, round, id) and ``shard`` = salt mod num_shards.

    The salt depends only on the seed, the round and the item id, so the same
    items land in the same shard whatever the input order, partitioning or
    cluster size, and a new round deals leftovers to new neighbours.  The
    salt also serves as the packing order inside a shard.  ``num_shards`` may name
    a column, so that groups are dealt into different numbers of shards.
    """
    if not isinstance(num_shards, str) and num_shards < 1:
        raise ValueError("num_shards must be >= 1")
    salt = portable_hash(seed, round_no, id_col)
    return items.withColumn("salt", salt).withColumn("shard", shard_of(F.col("salt"), num_shards))


def chunk_items(
    items: DataFrame,
    size: int = 5,
    keys=(),
    id_col: str = "item_id",
    drop_partial: bool = False,
) -> DataFrame:
    """Cut items, in id order within each key, into consecutive chunks of ``size``.

    Adds ``chunk_id`` = (position) div size and ``pos_in_chunk`` = position mod
    size, positions counted from 0.  A final partial chunk is kept unless
    ``drop_partial``.  Positions come from a range-partitioned numbering, so
    no single task sees the whole table.
    """
    if size < 1:
        raise ValueError("size must be >= 1")
    keys = list(keys)
    numbered = positions_within(items, keys, [id_col], out_col="_pos")
    out = numbered.withColumn("chunk_id", F.floor(F.col("_pos") / size).cast("long")).withColumn(
        "pos_in_chunk", F.pmod(F.col("_pos"), F.lit(size)).cast("int")
    )
    if drop_partial:
        sizes = out.groupBy(*keys, "chunk_id").agg(F.count(F.lit(1)).alias("_chunk_n"))
        whole = sizes.filter(F.col("_chunk_n") == size).drop("_chunk_n")
        out = null_safe_join(out, whole, [*keys, "chunk_id"])
    return out.drop("_pos")

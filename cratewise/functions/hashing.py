"""A hash that gives the same value on any engine, cluster and input layout.

``H(seed, tag, id)`` is the first eight hex digits of
``md5("<seed>:<tag>:<id>")`` read as a non-negative integer.  Spark computes it
with ``md5`` and ``conv``; any SQL engine with ``md5`` can compute the same
number, so sharding decisions can be checked outside Spark.  ``rand()`` and
``spark_partition_id()`` are avoided because they depend on physical layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def portable_hash(seed: int, tag, item_id) -> Column:
    """Return H(seed, tag, id) as a bigint in [0, 2**32).

    ``tag`` may be a literal (such as a round number or ``"w"``) or a column;
    ``item_id`` is a column name or column.
    """
    tag_col = tag if isinstance(tag, Column) else F.lit(str(tag))
    key = F.concat_ws(
        ":", F.lit(str(seed)), tag_col.cast("string"), _as_col(item_id).cast("string")
    )
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def shard_of(salt: Column, num_shards: int | str) -> Column:
    """Shard number in [0, num_shards) of a non-negative salt; the count may be a column's name."""
    return F.pmod(salt, _as_col(num_shards)).cast("int")

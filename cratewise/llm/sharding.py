"""Shards of bounded size by extendible hashing.

A directory of ``2**depth`` slots, indexed by the first bits of a row's hash, points to
shards.  A shard over its byte limit is split on the next bit, the others stay whole, so
shards differ in depth but never exceed the limit unless a single row does.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.llm.tables import read, stored

LIMIT_BYTES = 64 << 20
SPARE_BITS = 4  # slots are this many halvings smaller than the limit on average
LEVELS = 10  # depths weighed at once


def _prefix(address: Column, depth: int) -> Column:
    return F.shiftrightunsigned(address, 64 - depth) if depth else F.lit(0).cast("bigint")


def _leaves(cells: DataFrame, base: int, depth: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """Shards between two depths from the sizes of the slots at ``depth``, and the slots still too large."""
    level = F.explode(F.sequence(F.lit(base), F.lit(depth))).alias("depth")
    sizes = (
        cells.select(level, "slot", "shard_bytes", "shard_rows")
        .withColumn("slot", F.expr(f"shiftrightunsigned(slot, {depth} - depth)"))
        .groupBy("depth", "slot").agg(F.sum("shard_bytes").alias("shard_bytes"), F.sum("shard_rows").alias("shard_rows"))
        .withColumn("fits", (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") >= 63))
    )
    split = sizes.where("not fits").select((F.col("depth") + 1).alias("depth"), F.col("slot").alias("parent"))
    leaves = sizes.where("fits").withColumn("parent", F.shiftrightunsigned("slot", 1)).join(
        split.withColumn("split", F.lit(True)), ["depth", "parent"], "left").where(f"split or depth = {base}")
    return leaves.drop("parent", "split", "fits"), sizes.where(f"not fits and depth = {depth}").select("slot")


def assign_shards(rows: DataFrame, limit: int = LIMIT_BYTES) -> DataFrame:
    """Give each row ``(doc_id, n_bytes)`` its ``shard``, ``shard_bytes`` and ``shard_rows``.

    ``shard`` is the hash prefix that all rows of a shard share, in binary digits.  Equal ids lie together
    as long as their bytes are at most an eighth of the limit; beyond that their rows are dealt singly, so
    that neither null ids nor repeated ones can overfill a shard.  A row larger than the limit is a shard of its
    own.  No rows give no shards.
    """
    rows = stored(rows.select(
        "doc_id", F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
        F.xxhash64("doc_id").alias("address"), F.monotonically_increasing_id().alias("row")), "shard-rows")
    heavy = rows.groupBy("address").agg(F.count("*").alias("n"), F.sum("n_bytes").alias("bytes"))
    heavy = stored(heavy.where((F.col("n") > 1) & (F.col("bytes") * 8 > limit)).select("address", F.lit(True).alias("heavy")), "heavy-ids")
    rows = rows.join(heavy, "address", "left").select(
        "doc_id", "n_bytes", F.when(F.col("heavy"), F.xxhash64("address", "row")).otherwise(F.col("address")).alias("address"))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    base, depth, found = 0, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS, []
    base = max(0, depth - LEVELS)
    while True:
        slotted = rows.withColumn("slot", _prefix(F.col("address"), depth))
        cells = slotted.groupBy("slot").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"))
        leaves, crowded = _leaves(stored(cells, "slot-bytes"), base, depth, limit)
        # A shard above the deepest level fills several slots of the directory.
        span = F.expr(f"sequence(shiftleft(slot, {depth} - depth), shiftleft(slot + 1, {depth} - depth) - 1)")
        name = F.when(F.col("depth") > 0, F.expr("lpad(bin(slot), depth, '0')")).otherwise("")
        directory = stored(leaves.select(F.explode(span).alias("slot"), name.alias("shard"), "shard_bytes", "shard_rows"), "directory")
        found.append(slotted.join(directory, "slot").select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_rows"))
        crowded = stored(crowded, "crowded-slots")
        if crowded.isEmpty():
            break
        rows = slotted.join(crowded, "slot", "left_semi").drop("slot")
        base, depth = depth + 1, min(63, depth + LEVELS)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def document_shards(spark: SparkSession, tables_dir: str, limit: int = LIMIT_BYTES) -> DataFrame:
    """Shards of at most ``limit`` bytes of text for all documents."""
    docs = read(spark, tables_dir, "documents")
    return assign_shards(docs.select("doc_id", F.octet_length("text").alias("n_bytes")), limit)

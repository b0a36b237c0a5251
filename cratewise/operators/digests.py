"""Compare two tables of which most rows are equal, and look only where they differ.

Rows fall into groups by a hash of their id.  Each table is first reduced to a digest per group that does not depend on the
order of rows: their number and the sums of both halves of a 64-bit hash.  Equal digests mean equal rows, so only the rows of the other
groups have to meet.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.session import ensure_checkpoint_dir

GROUPS = 4096


class Difference(NamedTuple):
    """``equal_rows`` is a table of one number; the others are the tables without the groups that are equal."""

    left: DataFrame
    right: DataFrame
    equal_rows: DataFrame


def _group(id_col: str, groups: int):
    # A null id equals no other, so rows without one are always compared.
    return F.when(F.col(id_col).isNull(), -1).otherwise(F.pmod(F.xxhash64(id_col), F.lit(groups))).cast("int")


def _digests(df: DataFrame, id_col: str, groups: int, side: str) -> DataFrame:
    hashed = df.select(_group(id_col, groups).alias("group"), F.xxhash64(*df.columns).alias("hash"))
    return hashed.groupBy("group").agg(
        F.struct(
            F.count("*").alias("n"),
            F.sum(F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
            F.sum(F.shiftrightunsigned("hash", 32)).alias("high"),
        ).alias(side)
    )


def differing_rows(left: DataFrame, right: DataFrame, id_col: str, groups: int = GROUPS) -> Difference:
    """The rows of two tables with the same columns, in the same order, without groups in which both hold the same rows.

    The digests are computed when this is called; there are at most ``groups + 1`` of them, so they are broadcast.
    """
    ensure_checkpoint_dir(left.sparkSession)
    digests = _digests(left, id_col, groups, "left").join(_digests(right, id_col, groups, "right"), "group", "full_outer")
    same = (F.col("group") >= 0) & F.col("left").eqNullSafe(F.col("right"))
    digests = digests.select("group", same.alias("same"), F.col("left.n").alias("n")).checkpoint()
    differ = F.broadcast(digests.where("not same").select("group"))

    def compared(df: DataFrame) -> DataFrame:
        return df.withColumn("group", _group(id_col, groups)).join(differ, "group", "left_semi").drop("group")

    return Difference(compared(left), compared(right), digests.where("same").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")))

"""Item and stock tables: typed projections, generated weights and uniform stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.functions.hashing import portable_hash


def items_from_table(
    df: DataFrame,
    id_col: str,
    weight_col: str,
    keys=(),
    *,
    invalid: str = "drop",
    extra_columns=(),
) -> DataFrame:
    """Project a table onto the item schema ``keys…, item_id long, weight long``.

    ``invalid`` decides what happens to rows whose weight is null, negative or
    not whole: ``"drop"`` leaves them out, ``"error"`` fails the job with a clear
    message (``raise_error`` runs inside the scan, not on the driver).
    """
    w = F.col(weight_col)
    bad = w.isNull() | (w < 0) | (w.cast("double") != F.floor(w.cast("double")))
    out = df.select(
        *[F.col(k) for k in keys],
        F.col(id_col).cast("long").alias("item_id"),
        F.col(weight_col).alias("_w"),
        *[F.col(c) for c in extra_columns],
    )
    if invalid == "error":
        out = out.withColumn(
            "_w",
            F.when(
                F.col("item_id").isNull() | bad,
                F.raise_error(F.lit(f"invalid item: null id, or null, negative or fractional {weight_col}")),
            ).otherwise(F.col("_w")),
        )
    elif invalid == "drop":
        out = out.filter(F.col("item_id").isNotNull() & ~bad)
    else:
        raise ValueError("invalid must be 'drop' or 'error'")
    return out.withColumn("weight", F.col("_w").cast("long")).drop("_w").select(
        *keys, "item_id", "weight", *extra_columns
    )


def generate_items(
    spark: SparkSession, n: int, low: int, high: int, seed: int = 42, num_partitions: int | None = None
) -> DataFrame:
    """``n`` items with uniform whole weights in [low, high], both inclusive.

    Weight i is ``low + H(seed, "w", i) mod (high - low + 1)``, so the same
    arguments give the same items on any cluster.
    """
    if high < low:
        raise ValueError("high must be >= low")
    span = high - low + 1
    df = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(n)
    return df.select(
        F.col("id").alias("item_id"),
        (F.lit(low) + F.pmod(portable_hash(seed, "w", "id"), F.lit(span))).cast("long").alias("weight"),
    )


def uniform_bins(groups: DataFrame, n: int, capacity) -> DataFrame:
    """``n`` equal empty bins numbered 0..n-1 for every row of ``groups``.

    ``capacity`` is a literal or a column of ``groups``.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    cap = F.col(capacity) if isinstance(capacity, str) else F.lit(capacity)
    return groups.withColumn("capacity", cap.cast("long")).withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    )

"""Small column expressions used across operators and jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a weight cannot be packed, in the order they are tested.
WEIGHT_REASONS = ("null_weight", "not_finite", "negative_weight", "fractional_weight")


def normalized_code(col) -> Column:
    """Trim white space, upper-case, and turn an empty code into null."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def weight_reason(col) -> Column:
    """Why a stored double weight cannot be packed, or null when it can."""
    w = F.col(col) if isinstance(col, str) else col
    finite = ~F.isnan(w) & (F.abs(w) != F.lit(float("inf")))
    return (
        F.when(w.isNull(), F.lit(WEIGHT_REASONS[0]))
        .when(~finite, F.lit(WEIGHT_REASONS[1]))
        .when(w < 0, F.lit(WEIGHT_REASONS[2]))
        .when(w != F.floor(w), F.lit(WEIGHT_REASONS[3]))
    )


def is_whole_weight(col) -> Column:
    """True when a stored weight is non-null, finite, non-negative and whole."""
    w = F.col(col) if isinstance(col, str) else col
    return weight_reason(w).isNull() & w.try_cast("bigint").isNotNull()


def whole_weight(col) -> Column:
    """The weight as bigint; only meaningful where ``is_whole_weight`` holds."""
    w = F.col(col) if isinstance(col, str) else col
    return w.try_cast("bigint")


def ceil_div(num: Column, den) -> Column:
    """Ceiling of a non-negative integer division, staying in bigint."""
    d = den if isinstance(den, Column) else F.lit(den)
    return F.ceil(num / d).cast("bigint")


def threshold_pct(round_col: Column, start_pct: int = 90, step_pct: int = 5) -> Column:
    """Acceptance threshold of a round in whole percent: max(0, start - step*(round-1))."""
    return F.greatest(F.lit(0), F.lit(start_pct) - F.lit(step_pct) * (round_col - 1)).cast("int")


def manifest_line(load: Column, weights: Column) -> Column:
    """Printable bin line such as ``Bin(sum=100, items=[60, 40])``."""
    joined = F.array_join(F.transform(weights, lambda x: x.cast("string")), ", ")
    return F.concat(
        F.lit("Bin(sum="), load.cast("string"), F.lit(", items=["), joined, F.lit("])")
    )

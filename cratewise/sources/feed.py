"""The parcel feed: distinct records, current records and the packable item table.

The feed repeats records (redeliveries are identical copies of a
``(parcel_id, version)``) and corrects them (a higher version replaces a lower
one whatever the arrival order).  Every packing job starts from the same item
table: the highest version of each parcel, kept only when its weight is a
non-negative whole number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.functions.columns import normalized_code, weight_reason, whole_weight

FEED_COLUMNS = [
    "parcel_id",
    "consignment",
    "line_no",
    "depot_code",
    "weight",
    "salt",
    "version",
    "created_at",
    "received_at",
    "description",
]


def distinct_records(parcels: DataFrame, columns=None) -> DataFrame:
    """One row per (parcel_id, version); copies are identical so any one is kept."""
    df = parcels if columns is None else parcels.select(*columns)
    return df.dropDuplicates(["parcel_id", "version"])


def current_records(parcels: DataFrame, columns=None) -> DataFrame:
    """One row per parcel_id holding every requested column of its highest version.

    Written as a hash aggregate with ``max_by`` so that map-side partial
    aggregation collapses copies and old versions before the shuffle; no sort
    or window over the feed is needed.
    """
    cols = [c for c in (columns or FEED_COLUMNS) if c != "parcel_id"]
    if "version" not in cols:
        cols = cols + ["version"]
    rec = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("version"))
    return parcels.groupBy("parcel_id").agg(rec.alias("_r")).select("parcel_id", "_r.*")


def packable_parcels(
    parcels: DataFrame,
    extra_columns=(),
    normalize_depot: bool = True,
    columns=("consignment", "depot_code"),
) -> DataFrame:
    """Current parcels whose weight is valid, with ``weight`` as bigint.

    Columns: parcel_id, version, weight, the requested ``columns`` (depot_code
    normalised unless ``normalize_depot`` is false), plus ``extra_columns``.
    Asking only for the columns a job needs keeps the others out of the scan:
    Catalyst cannot prune fields inside the aggregated record.
    """
    base = [*columns, "weight", "version", *extra_columns]
    seen = []
    for c in base:
        if c not in seen:
            seen.append(c)
    cur = current_records(parcels, seen)
    out = cur.filter(weight_reason("weight").isNull() & whole_weight("weight").isNotNull())
    out = out.withColumn("weight", whole_weight("weight"))
    if normalize_depot and "depot_code" in out.columns:
        out = out.withColumn("depot_code", normalized_code("depot_code"))
    return out


def quarantined_records(parcels: DataFrame) -> DataFrame:
    """Distinct records whose weight is missing or malformed, with the first failing reason.

    A whole weight beyond 2**63 is not malformed, though no item table can hold it.
    """
    recs = distinct_records(parcels, ["parcel_id", "version", "weight", "received_at"])
    return (
        recs.withColumn("reason", weight_reason("weight"))
        .filter(F.col("reason").isNotNull())
        .select("parcel_id", "version", "weight", "received_at", "reason")
    )

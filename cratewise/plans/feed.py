"""Jobs over the raw parcel feed: intake, quarantine, corrections and per-depot figures.

Every job here is a short DataFrame plan: a typed scan with column pruning,
the ``max_by`` aggregation that picks each parcel's current record, and
grouped aggregates with map-side combining.  None of them sorts or windows
the feed as a whole.

SQL constants beside the jobs state the same results for DuckDB over the
raw tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratewise.functions.columns import ceil_div, normalized_code, weight_reason
from cratewise.operators.reports import lower_bound, total_weight
from cratewise.operators.sharding import chunk_items, shard_items
from cratewise.sources.feed import (
    FEED_COLUMNS,
    current_records,
    distinct_records,
    packable_parcels,
    quarantined_records,
)
from cratewise.sources.tables import read_table

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000

# Packable current parcels, shared by the reference SQL below.
PACKABLE_PARCELS_CTE = r"""
current_rec AS (
  SELECT * FROM parcels
  QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY version DESC) = 1
),
items AS (
  SELECT parcel_id, version, consignment,
         nullif(upper(regexp_replace(depot_code, '^\s+|\s+$', '', 'g')), '') AS depot_code,
         CAST(weight AS BIGINT) AS weight, created_at, received_at
  FROM current_rec
  WHERE weight IS NOT NULL AND isfinite(weight) AND weight >= 0 AND weight = floor(weight)
)
"""


def parcels_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parcels")


def parcel_items(
    spark: SparkSession, tables_dir: str, extra_columns=(), columns=("consignment", "depot_code")
) -> DataFrame:
    """Packable current parcels: parcel_id, version, weight and the requested columns
    (depot_code normalised)."""
    return packable_parcels(parcels_table(spark, tables_dir), extra_columns=extra_columns, columns=columns)


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_MICROS).cast("int"))


def utc_hour(ts) -> F.Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / HOUR_MICROS) * HOUR_MICROS).cast("long"))


# --- intake -----------------------------------------------------------------


def current_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per parcel with every column of its highest version, unchanged."""
    return current_records(parcels_table(spark, tables_dir)).select(*FEED_COLUMNS)


CURRENT_PARCELS_SQL = """
SELECT parcel_id, consignment, line_no, depot_code, weight, salt, version, created_at, received_at, description
FROM parcels
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY version DESC) = 1
"""


def parcel_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated item table: current record per parcel, clean depot, whole weight."""
    return parcel_items(spark, tables_dir, extra_columns=("created_at", "received_at")).select(
        "parcel_id", "version", "consignment", "depot_code", "weight", "created_at", "received_at"
    )


PARCEL_INTAKE_SQL = f"""
WITH {PACKABLE_PARCELS_CTE}
SELECT parcel_id, version, consignment, depot_code, weight, created_at, received_at FROM items
"""


def parcel_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records that cannot be packed, with the first reason that applies."""
    return quarantined_records(parcels_table(spark, tables_dir))


PARCEL_QUARANTINE_SQL = """
WITH rec AS (SELECT DISTINCT parcel_id, version, weight, received_at FROM parcels)
SELECT parcel_id, version, weight, received_at,
  CASE WHEN weight IS NULL THEN 'null_weight'
       WHEN NOT isfinite(weight) THEN 'not_finite'
       WHEN weight < 0 THEN 'negative_weight'
       WHEN weight <> floor(weight) THEN 'fractional_weight' END AS reason
FROM rec
WHERE weight IS NULL OR NOT isfinite(weight) OR weight < 0 OR weight <> floor(weight)
"""


def write_intake(spark: SparkSession, tables_dir: str, items_path: str, quarantine_path: str) -> None:
    """Write the validated item table and the quarantine table."""
    parcel_intake(spark, tables_dir).write.mode("errorifexists").parquet(items_path)
    parcel_quarantine(spark, tables_dir).write.mode("errorifexists").parquet(quarantine_path)


# --- feed quality -------------------------------------------------------------


def _delay_hours() -> F.Column:
    return (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(float(HOUR_MICROS))


def late_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than 24 hours after the parcel was registered."""
    recs = distinct_records(
        parcels_table(spark, tables_dir), ["parcel_id", "version", "depot_code", "created_at", "received_at"]
    )
    late = (F.unix_micros("received_at") - F.unix_micros("created_at")) > F.lit(24 * HOUR_MICROS)
    return recs.filter(late).select(
        "parcel_id", "version", "depot_code", "created_at", "received_at", _delay_hours().alias("delay_hours")
    )


LATE_PARCELS_SQL = """
WITH rec AS (SELECT DISTINCT parcel_id, version, depot_code, created_at, received_at FROM parcels)
SELECT parcel_id, version, depot_code, created_at, received_at,
       (epoch_us(received_at) - epoch_us(created_at)) / 3600000000.0 AS delay_hours
FROM rec WHERE epoch_us(received_at) - epoch_us(created_at) > 86400000000
"""


def weight_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels with two or more versions: first and current weight, and whether it changed."""
    recs = distinct_records(parcels_table(spark, tables_dir), ["parcel_id", "version", "weight", "consignment"])
    agg = recs.groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct("version", "weight"), "version").alias("_first"),
        F.max_by(F.struct("version", "weight", "consignment"), "version").alias("_cur"),
    )
    return agg.filter(F.col("_n") >= 2).select(
        "parcel_id",
        F.col("_cur.consignment").alias("consignment"),
        F.col("_first.version").alias("first_version"),
        F.col("_first.weight").alias("first_weight"),
        F.col("_cur.version").alias("current_version"),
        F.col("_cur.weight").alias("current_weight"),
        (~F.col("_first.weight").eqNullSafe(F.col("_cur.weight"))).alias("changed"),
    )


WEIGHT_CORRECTIONS_SQL = """
WITH rec AS (SELECT DISTINCT parcel_id, version, weight, consignment FROM parcels),
g AS (
  SELECT parcel_id, count(*) AS n,
         min(version) AS first_version, max(version) AS current_version
  FROM rec GROUP BY parcel_id HAVING count(*) >= 2
)
SELECT g.parcel_id, c.consignment, g.first_version, f.weight AS first_weight,
       g.current_version, c.weight AS current_weight,
       (f.weight IS DISTINCT FROM c.weight) AS changed
FROM g
JOIN rec f ON f.parcel_id = g.parcel_id AND f.version = g.first_version
JOIN rec c ON c.parcel_id = g.parcel_id AND c.version = g.current_version
"""


def feed_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of arrival: rows, distinct records, copies, corrections, late and bad weights."""
    p = parcels_table(spark, tables_dir).select("parcel_id", "version", "weight", "created_at", "received_at")
    p = p.withColumn("day", utc_day(F.col("received_at")))
    rows = p.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    recs = p.dropDuplicates(["parcel_id", "version"])
    late = (F.unix_micros("received_at") - F.unix_micros("created_at")) > F.lit(24 * HOUR_MICROS)
    per_rec = recs.groupBy("day").agg(
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("version") >= 2).cast("long").alias("corrections"),
        F.count_if(late).cast("long").alias("late"),
        F.count_if(weight_reason("weight").isNotNull()).cast("long").alias("bad_weight"),
    )
    return rows.join(per_rec, "day").select(
        "day",
        "rows",
        "distinct_records",
        (F.col("rows") - F.col("distinct_records")).alias("redelivered"),
        "corrections",
        "late",
        "bad_weight",
    )


FEED_QUALITY_BY_DAY_SQL = """
WITH p AS (SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS day FROM parcels),
rows_ AS (SELECT day, count(*) AS n FROM p GROUP BY day),
rec AS (SELECT DISTINCT parcel_id, version, weight, created_at, received_at, day FROM p),
r AS (
  SELECT day, count(*) AS distinct_records,
    count(*) FILTER (WHERE version >= 2) AS corrections,
    count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 86400000000) AS late,
    count(*) FILTER (WHERE weight IS NULL OR NOT isfinite(weight) OR weight < 0 OR weight <> floor(weight)) AS bad_weight
  FROM rec GROUP BY day
)
SELECT rows_.day, rows_.n AS rows, r.distinct_records, rows_.n - r.distinct_records AS redelivered,
       r.corrections, r.late, r.bad_weight
FROM rows_ JOIN r ON rows_.day = r.day
"""


# --- per-depot and per-consignment figures -----------------------------------


def depot_total_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised depot: packable parcels, their weight, zero weights and weights above 130."""
    items = parcel_items(spark, tables_dir, columns=("depot_code",))
    extra = [
        F.count_if(F.col("weight") == 0).cast("long").alias("n_zero"),
        F.count_if(F.col("weight") > 130).cast("long").alias("n_over_130"),
    ]
    return total_weight(items, ["depot_code"], extra=extra)


DEPOT_TOTAL_WEIGHT_SQL = f"""
WITH {PACKABLE_PARCELS_CTE}
SELECT depot_code, count(*) AS n_items, CAST(sum(weight) AS BIGINT) AS total_weight,
       count(*) FILTER (WHERE weight = 0) AS n_zero, count(*) FILTER (WHERE weight > 130) AS n_over_130
FROM items GROUP BY depot_code
"""


def _depot_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "depots").select("depot_code", "crate_capacity")


def oversize_parcels_by_depot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per depot, parcels heavier than the depot's standard crate (130 when unlisted)."""
    items = parcel_items(spark, tables_dir, columns=("depot_code",)).select("depot_code", "weight")
    limits = _depot_limits(spark, tables_dir).withColumnRenamed("depot_code", "_d")
    joined = items.join(limits, items["depot_code"] == limits["_d"], "left").withColumn(
        "crate_capacity", F.coalesce(F.col("crate_capacity"), F.lit(130)).cast("long")
    )
    return (
        joined.filter(F.col("weight") > F.col("crate_capacity"))
        .groupBy("depot_code", "crate_capacity")
        .agg(
            F.count(F.lit(1)).alias("n_oversize"),
            F.sum("weight").cast("long").alias("oversize_weight"),
            F.max("weight").cast("long").alias("max_weight"),
        )
    )


OVERSIZE_PARCELS_BY_DEPOT_SQL = f"""
WITH {PACKABLE_PARCELS_CTE},
j AS (
  SELECT i.depot_code, i.weight, CAST(coalesce(d.crate_capacity, 130) AS BIGINT) AS crate_capacity
  FROM items i LEFT JOIN depots d ON i.depot_code = d.depot_code
)
SELECT depot_code, crate_capacity, count(*) AS n_oversize, CAST(sum(weight) AS BIGINT) AS oversize_weight,
       max(weight) AS max_weight
FROM j WHERE weight > crate_capacity GROUP BY depot_code, crate_capacity
"""


def usable_containers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Containers of a named depot in service with a positive capacity, depot code normalised."""
    c = read_table(spark, tables_dir, "containers").filter(normalized_code("depot_code").isNotNull())
    return c.filter(F.col("in_service") & F.col("capacity").isNotNull() & (F.col("capacity") > 0)).select(
        "container_id", normalized_code("depot_code").alias("depot_code"), "capacity"
    )


def depot_stock_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per depot: parcel weight to place against the usable capacity of its containers."""
    demand = parcel_items(spark, tables_dir, columns=("depot_code",)).groupBy("depot_code").agg(
        F.count(F.lit(1)).alias("demand_items"), F.sum("weight").cast("long").alias("demand_weight")
    )
    stock = (
        usable_containers(spark, tables_dir)
        .groupBy(F.col("depot_code").alias("_sd"))
        .agg(F.count(F.lit(1)).alias("stock_containers"), F.sum("capacity").cast("long").alias("stock_capacity"))
    )
    both = demand.join(stock, demand["depot_code"].eqNullSafe(stock["_sd"]), "full_outer")
    dw = F.coalesce(F.col("demand_weight"), F.lit(0)).cast("long")
    sc = F.coalesce(F.col("stock_capacity"), F.lit(0)).cast("long")
    return both.select(
        F.when(F.col("demand_items").isNotNull(), F.col("depot_code")).otherwise(F.col("_sd")).alias("depot_code"),
        F.coalesce(F.col("demand_items"), F.lit(0)).cast("long").alias("demand_items"),
        dw.alias("demand_weight"),
        F.coalesce(F.col("stock_containers"), F.lit(0)).cast("long").alias("stock_containers"),
        sc.alias("stock_capacity"),
        F.greatest(F.lit(0), dw - sc).cast("long").alias("shortfall"),
    )


DEPOT_STOCK_SHORTFALL_SQL = f"""
WITH {PACKABLE_PARCELS_CTE},
d AS (SELECT depot_code, count(*) AS demand_items, CAST(sum(weight) AS BIGINT) AS demand_weight FROM items GROUP BY depot_code),
s AS (
  SELECT nullif(upper(regexp_replace(depot_code, '^\\s+|\\s+$', '', 'g')), '') AS depot_code,
         count(*) AS stock_containers, CAST(sum(capacity) AS BIGINT) AS stock_capacity
  FROM containers WHERE in_service AND capacity IS NOT NULL AND capacity > 0 GROUP BY 1
)
SELECT CASE WHEN d.demand_items IS NOT NULL THEN d.depot_code ELSE s.depot_code END AS depot_code,
       coalesce(d.demand_items, 0) AS demand_items, coalesce(d.demand_weight, 0) AS demand_weight,
       coalesce(s.stock_containers, 0) AS stock_containers, coalesce(s.stock_capacity, 0) AS stock_capacity,
       CAST(greatest(0, coalesce(d.demand_weight, 0) - coalesce(s.stock_capacity, 0)) AS BIGINT) AS shortfall
FROM d FULL OUTER JOIN s ON d.depot_code IS NOT DISTINCT FROM s.depot_code
"""


def weight_histogram_by_depot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per depot, packable parcels and weight in buckets of ten."""
    items = parcel_items(spark, tables_dir, columns=("depot_code",))
    return items.groupBy("depot_code", (F.floor(F.col("weight") / 10) * 10).cast("long").alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("weight").cast("long").alias("total_weight")
    )


WEIGHT_HISTOGRAM_BY_DEPOT_SQL = f"""
WITH {PACKABLE_PARCELS_CTE}
SELECT depot_code, CAST(10 * (weight // 10) AS BIGINT) AS bucket_low, count(*) AS n_items,
       CAST(sum(weight) AS BIGINT) AS total_weight
FROM items GROUP BY 1, 2
"""


def approx_weight_quantiles_by_depot(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile weight per depot (rank error about 1/accuracy)."""
    items = parcel_items(spark, tables_dir, columns=("depot_code",))
    q = F.percentile_approx(F.col("weight").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return items.groupBy("depot_code").agg(F.count(F.lit(1)).alias("n_items"), q.alias("_q")).select(
        "depot_code",
        "n_items",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_consignments_by_depot(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct consignments per depot with HyperLogLog++ (relative error ``rsd``)."""
    items = parcel_items(spark, tables_dir)
    return items.groupBy("depot_code").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.approx_count_distinct("consignment", rsd).cast("long").alias("approx_consignments"),
    )


def consignment_lower_bounds(spark: SparkSession, tables_dir: str, capacity: int = 130) -> DataFrame:
    """Fractional and whole lower bounds on crates per consignment (null consignment is one group)."""
    items = parcel_items(spark, tables_dir, columns=("consignment",))
    return lower_bound(items, capacity, ["consignment"]).select(
        "consignment", "n_items", "total_weight", "oversize_items", "fractional_bins", "min_bins"
    )


CONSIGNMENT_LOWER_BOUNDS_SQL = f"""
WITH {PACKABLE_PARCELS_CTE}
SELECT consignment, count(*) AS n_items, CAST(sum(weight) AS BIGINT) AS total_weight,
       count(*) FILTER (WHERE weight > 130) AS oversize_items,
       sum(weight) / 130.0 AS fractional_bins,
       CAST(count(*) FILTER (WHERE weight > 130) + ceil(coalesce(sum(weight) FILTER (WHERE weight <= 130), 0) / 130.0) AS BIGINT) AS min_bins
FROM items GROUP BY consignment
"""


def largest_consignments(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` consignments with most packable parcels, ties by consignment.

    The top-k is a ``TakeOrderedAndProject``: each partition keeps its best
    ``top`` rows, so only ``top`` rows per partition meet in the final step.
    """
    items = parcel_items(spark, tables_dir, columns=("consignment",))
    per = items.filter(F.col("consignment").isNotNull()).groupBy("consignment").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("weight").cast("long").alias("total_weight")
    )
    total = items.agg(F.count(F.lit(1))).scalar()
    best = per.orderBy(F.col("n_items").desc(), F.col("consignment").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("n_items").desc(), F.col("consignment").asc()))
    return best.select(
        rank.cast("int").alias("rank"),
        "consignment",
        "n_items",
        "total_weight",
        (F.col("n_items") / total).cast("double").alias("share"),
    )


LARGEST_CONSIGNMENTS_SQL = f"""
WITH {PACKABLE_PARCELS_CTE},
per AS (SELECT consignment, count(*) AS n_items, CAST(sum(weight) AS BIGINT) AS total_weight
        FROM items WHERE consignment IS NOT NULL GROUP BY consignment),
tot AS (SELECT count(*) AS n FROM items)
SELECT CAST(row_number() OVER (ORDER BY n_items DESC, consignment) AS INTEGER) AS rank,
       consignment, n_items, total_weight, n_items / tot.n AS share
FROM per, tot
ORDER BY n_items DESC, consignment LIMIT 20
"""


# --- dealing and chunking -----------------------------------------------------


def shard_parcels(spark: SparkSession, tables_dir: str, num_shards: int = 8, seed: int = 42, round_no: int = 1) -> DataFrame:
    """Reproducible dealing of packable parcels into shards: salt = H(seed, round, parcel_id)."""
    items = parcel_items(spark, tables_dir, columns=()).select("parcel_id")
    return shard_items(items, num_shards, seed, round_no, id_col="parcel_id").select("parcel_id", "salt", "shard")


SHARD_PARCELS_SQL = f"""
WITH {PACKABLE_PARCELS_CTE},
s AS (SELECT parcel_id, CAST(('0x' || substr(md5('42:1:' || CAST(parcel_id AS VARCHAR)), 1, 8)) AS BIGINT) AS salt FROM items)
SELECT parcel_id, salt, CAST(salt % 8 AS INTEGER) AS shard FROM s
"""


def shard_balance_report(spark: SparkSession, tables_dir: str, num_shards: int = 8, seed: int = 42) -> DataFrame:
    """Parcels, weight and share per shard of the first round's dealing."""
    items = parcel_items(spark, tables_dir, columns=()).select("parcel_id", "weight")
    dealt = shard_items(items, num_shards, seed, 1, id_col="parcel_id")
    total = items.agg(F.count(F.lit(1))).scalar()
    return dealt.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("weight").cast("long").alias("total_weight")
    ).select("shard", "n_items", "total_weight", (F.col("n_items") / total).cast("double").alias("share"))


SHARD_BALANCE_REPORT_SQL = f"""
WITH {PACKABLE_PARCELS_CTE},
s AS (SELECT parcel_id, weight, CAST(CAST(('0x' || substr(md5('42:1:' || CAST(parcel_id AS VARCHAR)), 1, 8)) AS BIGINT) % 8 AS INTEGER) AS shard FROM items),
tot AS (SELECT count(*) AS n FROM items)
SELECT shard, count(*) AS n_items, CAST(sum(weight) AS BIGINT) AS total_weight, count(*) / any_value(tot.n) AS share
FROM s, tot GROUP BY shard
"""


def chunk_parcels(spark: SparkSession, tables_dir: str, size: int = 5) -> DataFrame:
    """Packable parcels numbered by parcel_id over the whole table and cut into chunks of ``size``."""
    items = parcel_items(spark, tables_dir, columns=()).select(F.col("parcel_id").alias("item_id"), "weight")
    return chunk_items(items, size).select(
        F.col("item_id").alias("parcel_id"), "weight", "chunk_id", "pos_in_chunk"
    )


CHUNK_PARCELS_SQL = f"""
WITH {PACKABLE_PARCELS_CTE},
n AS (SELECT parcel_id, weight, row_number() OVER (ORDER BY parcel_id) - 1 AS k FROM items)
SELECT parcel_id, weight, CAST(k // 5 AS BIGINT) AS chunk_id, CAST(k % 5 AS INTEGER) AS pos_in_chunk FROM n
"""


def min_bins_agg(capacity: int = 130) -> F.Column:
    """Aggregate expression: items above ``capacity`` plus ceil(other weight / capacity)."""
    over = F.count_if(F.col("weight") > capacity)
    rest = F.coalesce(F.sum(F.when(F.col("weight") <= capacity, F.col("weight"))), F.lit(0))
    return (over + ceil_div(rest, capacity)).cast("long")



def merge_current_parcels(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Upsert arriving feed records into a current-parcels table keyed by parcel_id.

    New parcels are inserted and lower versions replaced; a version never
    replaces a higher one.  Applying the same records again, in another order
    or in several loads gives the same table, because the result is the
    highest version per parcel over the union.
    """
    both = current.select(*FEED_COLUMNS).unionByName(arriving.select(*FEED_COLUMNS))
    return current_records(both).select(*FEED_COLUMNS)


def write_merged_current_parcels(spark: SparkSession, tables_dir: str, table_path: str | None, out_path: str) -> None:
    """Merge the feed into the table at ``table_path`` (if any) and write the new version to ``out_path``."""
    arriving = parcels_table(spark, tables_dir)
    current = spark.read.schema(arriving.schema).parquet(table_path) if table_path else arriving.limit(0)
    merge_current_parcels(current, arriving).write.mode("errorifexists").parquet(out_path)

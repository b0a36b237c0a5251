"""Audits of recorded loadings: what staff put into which container, against the feed.

A placement is a distinct (container_id, parcel_id) pair of the loadings
table; repeated scans of one placement count once except where a job counts
scans.  Weights come from the packable current parcel records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratewise.functions.columns import manifest_line
from cratewise.operators.reports import residual_items
from cratewise.plans.feed import PACKABLE_PARCELS_CTE, parcel_items, utc_day
from cratewise.sources.feed import current_records
from cratewise.sources.tables import read_table


# Scanned weights are added as decimals with ten places: exact and order-free.
EXACT = "decimal(38,10)"


def _loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loadings")


def _containers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "containers").select("container_id", "depot_code", "capacity")


def placements(loadings: DataFrame) -> DataFrame:
    """Distinct (container_id, parcel_id) with scan count, first scan time and latest scanned weight."""
    latest = F.max_by(F.col("scanned_weight"), F.struct("loaded_at", "loading_id"))
    return loadings.groupBy("container_id", "parcel_id").agg(
        F.count(F.lit(1)).alias("n_scans"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.coalesce(latest, F.lit(0.0)).alias("scanned_weight"),
    )


def unloaded_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packable parcels of partly loaded consignments that no loading mentions."""
    items = parcel_items(spark, tables_dir).select("parcel_id", "consignment", "depot_code", "weight")
    loaded_ids = _loadings(spark, tables_dir).select("parcel_id").distinct()
    loaded_items = items.join(loaded_ids, "parcel_id", "left_semi")
    partly = loaded_items.filter(F.col("consignment").isNotNull()).select("consignment").distinct()
    return (
        residual_items(items.join(partly, "consignment", "left_semi"), loaded_ids, id_col="parcel_id")
        .select("parcel_id", "consignment", "depot_code", "weight")
    )


UNLOADED_PARCELS_SQL = f"""
WITH {PACKABLE_PARCELS_CTE},
loaded AS (SELECT DISTINCT parcel_id FROM loadings),
partly AS (SELECT DISTINCT i.consignment FROM items i JOIN loaded l USING (parcel_id) WHERE i.consignment IS NOT NULL)
SELECT parcel_id, consignment, depot_code, weight FROM items
WHERE consignment IN (SELECT consignment FROM partly) AND parcel_id NOT IN (SELECT parcel_id FROM loaded)
"""


def repeated_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels scanned more than once: rescanned into one container or moved between several."""
    per = _loadings(spark, tables_dir).groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("n_scans"),
        F.count_distinct("container_id").alias("n_containers"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per.filter(F.col("n_scans") >= 2).select(
        "parcel_id",
        "n_scans",
        "n_containers",
        "first_loaded_at",
        "last_loaded_at",
        F.when(F.col("n_containers") > 1, F.lit("moved")).otherwise(F.lit("rescanned")).alias("kind"),
    )


REPEATED_LOADINGS_SQL = """
SELECT parcel_id, count(*) AS n_scans, count(DISTINCT container_id) AS n_containers,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       CASE WHEN count(DISTINCT container_id) > 1 THEN 'moved' ELSE 'rescanned' END AS kind
FROM loadings GROUP BY parcel_id HAVING count(*) >= 2
"""


def _container_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded container: placements, matched parcels, registered load and scanned load."""
    items = parcel_items(spark, tables_dir, columns=()).select("parcel_id", F.col("weight").alias("_w"))
    pl = placements(_loadings(spark, tables_dir)).join(items, "parcel_id", "left")
    return pl.groupBy("container_id").agg(
        F.count_if(F.col("_w").isNotNull()).cast("long").alias("n_parcels"),
        F.count_if(F.col("_w").isNull()).cast("long").alias("n_unmatched"),
        F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("load"),
        # Summed as exact decimals, so the total and the capacity test do not
        # depend on the order in which floating-point weights are added.
        F.sum(F.col("scanned_weight").cast(EXACT)).alias("scanned_load"),
    )


def overfull_containers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known containers loaded beyond capacity by registered or by scanned weights."""
    loads = _container_loads(spark, tables_dir)
    known = _containers(spark, tables_dir).filter(F.col("capacity").isNotNull())
    j = loads.join(known, "container_id")
    return j.filter((F.col("load") > F.col("capacity")) | (F.col("scanned_load") > F.col("capacity"))).select(
        "container_id",
        "depot_code",
        "capacity",
        "load",
        F.col("scanned_load").cast("double").alias("scanned_load"),
        (F.col("load") - F.col("capacity")).alias("excess"),
    )


_PLACEMENTS_CTE = """
pl AS (
  SELECT container_id, parcel_id, count(*) AS n_scans, min(loaded_at) AS first_loaded_at,
         coalesce(arg_max(scanned_weight, (loaded_at, loading_id)), 0.0) AS scanned_weight
  FROM loadings GROUP BY container_id, parcel_id
)
"""

OVERFULL_CONTAINERS_SQL = f"""
WITH {PACKABLE_PARCELS_CTE}, {_PLACEMENTS_CTE},
c AS (
  SELECT pl.container_id, CAST(coalesce(sum(i.weight), 0) AS BIGINT) AS load,
         sum(CAST(pl.scanned_weight AS DECIMAL(38, 10))) AS scanned_load
  FROM pl LEFT JOIN items i USING (parcel_id) GROUP BY pl.container_id
)
SELECT c.container_id, k.depot_code, k.capacity, c.load, CAST(c.scanned_load AS DOUBLE) AS scanned_load,
       c.load - k.capacity AS excess
FROM c JOIN containers k USING (container_id)
WHERE k.capacity IS NOT NULL AND (c.load > k.capacity OR c.scanned_load > k.capacity)
"""


def container_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded container: matched and unmatched parcels, registered load and utilization."""
    loads = _container_loads(spark, tables_dir)
    j = loads.join(_containers(spark, tables_dir), "container_id", "left")
    cap = F.col("capacity")
    return j.select(
        "container_id",
        "depot_code",
        "capacity",
        "n_parcels",
        "n_unmatched",
        "load",
        F.when(cap.isNull() | (cap == 0), F.lit(None)).otherwise(F.col("load") / cap).cast("double").alias("utilization"),
        F.when(cap.isNull(), F.lit(None)).otherwise(F.col("load") > cap).cast("boolean").alias("overfull"),
    )


CONTAINER_FILL_SQL = f"""
WITH {PACKABLE_PARCELS_CTE}, {_PLACEMENTS_CTE},
c AS (
  SELECT pl.container_id, count(i.weight) AS n_parcels, count(*) - count(i.weight) AS n_unmatched,
         CAST(coalesce(sum(i.weight), 0) AS BIGINT) AS load
  FROM pl LEFT JOIN items i USING (parcel_id) GROUP BY pl.container_id
)
SELECT c.container_id, k.depot_code, k.capacity, c.n_parcels, c.n_unmatched, c.load,
       CASE WHEN k.capacity IS NULL OR k.capacity = 0 THEN NULL ELSE c.load / k.capacity END AS utilization,
       CASE WHEN k.capacity IS NULL THEN NULL ELSE c.load > k.capacity END AS overfull
FROM c LEFT JOIN containers k USING (container_id)
"""


def loading_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One printable line per loaded container: registered weights by first scan, then parcel_id."""
    items = parcel_items(spark, tables_dir, columns=()).select("parcel_id", "weight")
    pl = placements(_loadings(spark, tables_dir)).join(items, "parcel_id")
    per = pl.groupBy("container_id").agg(
        F.sum("weight").cast("long").alias("_load"),
        F.sort_array(F.collect_list(F.struct("first_loaded_at", "parcel_id", "weight"))).alias("_items"),
    )
    return per.select(
        "container_id", manifest_line(F.col("_load"), F.transform("_items", lambda x: x["weight"])).alias("line")
    )


LOADING_MANIFEST_SQL = f"""
WITH {PACKABLE_PARCELS_CTE}, {_PLACEMENTS_CTE}
SELECT pl.container_id,
       'Bin(sum=' || CAST(sum(i.weight) AS VARCHAR) || ', items=[' ||
       string_agg(CAST(i.weight AS VARCHAR), ', ' ORDER BY pl.first_loaded_at, pl.parcel_id) || '])' AS line
FROM pl JOIN items i USING (parcel_id) GROUP BY pl.container_id
"""


def write_loading_manifest_text(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the loading manifest as text files, one line per container."""
    loading_manifest(spark, tables_dir).select("line").write.mode("errorifexists").text(path)


def loaded_weight_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per container depot and UTC day of first scan: containers, parcels and registered weight."""
    items = parcel_items(spark, tables_dir, columns=()).select("parcel_id", F.col("weight").alias("_w"))
    pl = placements(_loadings(spark, tables_dir)).join(items, "parcel_id", "left")
    pl = pl.join(_containers(spark, tables_dir).select("container_id", "depot_code"), "container_id", "left")
    return pl.groupBy("depot_code", utc_day(F.col("first_loaded_at")).alias("day")).agg(
        F.count_distinct("container_id").alias("containers"),
        F.count_distinct("parcel_id").alias("parcels"),
        F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("weight"),
    )


LOADED_WEIGHT_BY_DAY_SQL = f"""
WITH {PACKABLE_PARCELS_CTE}, {_PLACEMENTS_CTE}
SELECT k.depot_code, CAST(timezone('UTC', pl.first_loaded_at) AS DATE) AS day,
       count(DISTINCT pl.container_id) AS containers, count(DISTINCT pl.parcel_id) AS parcels,
       CAST(coalesce(sum(i.weight), 0) AS BIGINT) AS weight
FROM pl LEFT JOIN items i USING (parcel_id) LEFT JOIN containers k USING (container_id)
GROUP BY 1, 2
"""


def loading_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts: loadings, placements, unknown, repeated and missing parcels, unknown and overfull containers."""
    loadings = _loadings(spark, tables_dir)
    items = parcel_items(spark, tables_dir, columns=("consignment",)).select("parcel_id", "consignment", "weight")
    all_ids = read_table(spark, tables_dir, "parcels").select("parcel_id").distinct()
    containers = _containers(spark, tables_dir)
    pl = loadings.select("container_id", "parcel_id").distinct()

    n_loadings = loadings.agg(F.count(F.lit(1))).scalar()
    n_placements = pl.agg(F.count(F.lit(1))).scalar()
    loaded_ids = pl.select("parcel_id").distinct()
    unknown_parcels = loaded_ids.join(all_ids, "parcel_id", "left_anti").agg(F.count(F.lit(1))).scalar()
    unknown_containers = (
        pl.select("container_id").distinct().join(containers, "container_id", "left_anti").agg(F.count(F.lit(1))).scalar()
    )
    repeated = (
        pl.groupBy("parcel_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).agg(F.count(F.lit(1))).scalar()
    )
    # A loaded parcel counts for its consignment even if its own weight cannot be packed.
    records = current_records(read_table(spark, tables_dir, "parcels"), ["consignment"])
    partly = records.where("consignment is not null").join(loaded_ids, "parcel_id", "left_semi").select("consignment").distinct()
    missing = (
        residual_items(items.join(partly, "consignment", "left_semi"), loaded_ids, id_col="parcel_id")
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    loads = pl.join(items.select("parcel_id", "weight"), "parcel_id", "left").groupBy("container_id").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).alias("_load")
    )
    cap = F.col("capacity")
    overfull = (
        containers.join(loads, "container_id", "left")
        .filter(cap.isNull() | (cap == 0) | (cap < F.coalesce("_load", F.lit(0))))
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    return spark.range(1).select(
        n_loadings.cast("long").alias("n_loadings"),
        n_placements.cast("long").alias("n_placements"),
        unknown_parcels.cast("long").alias("unknown_parcels"),
        unknown_containers.cast("long").alias("unknown_containers"),
        repeated.cast("long").alias("repeated_parcels"),
        missing.cast("long").alias("missing_parcels"),
        overfull.cast("long").alias("overfull_containers"),
    )


LOADING_AUDIT_SQL = f"""
WITH {PACKABLE_PARCELS_CTE},
pl AS (SELECT DISTINCT container_id, parcel_id FROM loadings),
loaded AS (SELECT DISTINCT parcel_id FROM pl),
partly AS (SELECT DISTINCT r.consignment FROM current_rec r JOIN loaded USING (parcel_id) WHERE r.consignment IS NOT NULL),
loads AS (SELECT pl.container_id, coalesce(sum(i.weight), 0) AS load FROM pl LEFT JOIN items i USING (parcel_id) GROUP BY 1)
SELECT
  (SELECT count(*) FROM loadings) AS n_loadings,
  (SELECT count(*) FROM pl) AS n_placements,
  (SELECT count(*) FROM loaded WHERE parcel_id NOT IN (SELECT parcel_id FROM parcels)) AS unknown_parcels,
  (SELECT count(DISTINCT container_id) FROM pl WHERE container_id NOT IN (SELECT container_id FROM containers)) AS unknown_containers,
  (SELECT count(*) FROM (SELECT parcel_id FROM pl GROUP BY 1 HAVING count(*) >= 2)) AS repeated_parcels,
  (SELECT count(*) FROM items WHERE consignment IN (SELECT consignment FROM partly) AND parcel_id NOT IN (SELECT parcel_id FROM loaded)) AS missing_parcels,
  (SELECT count(*) FROM containers k LEFT JOIN loads USING (container_id) WHERE k.capacity IS NULL OR k.capacity = 0 OR k.capacity < coalesce(loads.load, 0)) AS overfull_containers
"""


def offending_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loading rows with a reason code: unknown_parcel, unknown_container, repeated_scan, moved_parcel."""
    loadings = _loadings(spark, tables_dir)
    ids = read_table(spark, tables_dir, "parcels").select("parcel_id").distinct().withColumn("_known_p", F.lit(True))
    cont = _containers(spark, tables_dir).select("container_id").withColumn("_known_c", F.lit(True))
    by_placement = Window.partitionBy("container_id", "parcel_id").orderBy("loaded_at", "loading_id")
    n_cont = loadings.groupBy("parcel_id").agg(F.count_distinct("container_id").alias("_nc"))
    j = loadings.join(ids, "parcel_id", "left").join(cont, "container_id", "left").join(n_cont, "parcel_id")
    j = j.withColumn("_rank", F.row_number().over(by_placement))
    reason = (
        F.when(F.col("_known_p").isNull(), F.lit("unknown_parcel"))
        .when(F.col("_known_c").isNull(), F.lit("unknown_container"))
        .when(F.col("_rank") > 1, F.lit("repeated_scan"))
        .when(F.col("_nc") > 1, F.lit("moved_parcel"))
    )
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "loading_id", "container_id", "parcel_id", "slot", "scanned_weight", "loaded_at", "reason"
    )

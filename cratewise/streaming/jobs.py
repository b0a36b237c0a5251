"""Streaming jobs over the arriving parcel feed and loading scans.

Each job reads its source with ``readStream`` and an explicit schema.  The
per-batch logic runs in ``foreachBatch`` (or a stateful operator) and writes
batch-keyed outputs through ``BatchTables``, so a restart from the checkpoint
neither loses nor repeats a batch.  ``run_*`` functions start a query on any
streaming DataFrame; the functions named after the jobs run the stream over a
folder of tables until every file is processed (``availableNow``) and return
the final table.

Jobs:

* ``streaming_dedup_parcels`` - stores each (parcel_id, version) once.
* ``streaming_parcel_intake`` - current validated item table plus quarantine.
* ``streaming_depot_hourly_weight`` - running totals per depot and hour,
  retracting a parcel's old contribution when a correction arrives.
* ``streaming_container_fill`` - scanned load per container with alerts.
* ``streaming_first_fit_depot`` - first fit per depot in arrival order.
* ``streaming_bin_closing`` - first fit into open crates that ship once event
  time passes a lateness limit.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratewise.functions.columns import ceil_div, normalized_code, weight_reason, whole_weight
from cratewise.operators.kernels import FirstFitter
from cratewise.operators.scans import grouped_stream
from cratewise.session import fresh_work_dir
from cratewise.sources.feed import FEED_COLUMNS
from cratewise.sources.schemas import PARCELS
from cratewise.sources.tables import read_stream, read_table, with_arrival
from cratewise.streaming.tables import BatchTables

CRATE = 130
HOUR_MICROS = 3_600_000_000
# Scanned weights are summed as decimals with ten places: exact and order-free.
EXACT = "decimal(38,10)"


def _valid(w="weight") -> F.Column:
    return weight_reason(w).isNull() & whole_weight(w).isNotNull()


def _run(stream: DataFrame, func, checkpoint: str, trigger_once: bool = True):
    writer = stream.writeStream.foreachBatch(func).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or fresh_work_dir(spark, name)


COMPACT_EVERY = 50


def _latest_by(keys, order, columns):
    """Merge for snapshots: the row with the greatest ``order`` per key."""

    def merge(df: DataFrame) -> DataFrame:
        rest = [c for c in columns if c not in keys] + ["batch_id"]
        pick = F.max_by(F.struct(*rest), F.struct(*order)).alias("_m")
        return df.groupBy(*keys).agg(pick).select(*keys, "_m.*")

    return merge


def _summed(keys, sums):
    """Merge for snapshots: deltas summed per key."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], F.max("batch_id").alias("batch_id"))

    return merge


def _as_is(df: DataFrame) -> DataFrame:
    return df


def _maybe_compact(tables: BatchTables, batch_id: int, every: int, specs) -> None:
    """Every ``every`` batches, write snapshots so later batches read less history."""
    if every and (batch_id + 1) % every == 0:
        for table, schema, merge in specs:
            tables.compact(table, schema, batch_id + 1, merge)


# --- dedup ----------------------------------------------------------------------


def _dedup_batch(tables: BatchTables):
    """Write the batch's records whose (parcel_id, version) no earlier batch has stored."""
    key = ["parcel_id", "version"]

    def process(batch: DataFrame, batch_id: int) -> None:
        stored = tables.read("records", PARCELS, before=batch_id).select(*key)
        fresh = batch.select(*FEED_COLUMNS).dropDuplicates(key).join(stored, key, "left_anti")
        tables.write(fresh, "records", batch_id)

    return process


def stored_records(tables: BatchTables) -> DataFrame:
    """The distinct parcel records stored so far."""
    return tables.read("records", PARCELS).select(*FEED_COLUMNS)


def run_dedup_parcels(stream: DataFrame, root: str, checkpoint: str, trigger_once: bool = True):
    """Store each distinct (parcel_id, version) record of the feed once, under ``root``.

    Copies are recognised against the stored records themselves, so a record counts however
    late it arrives and a restart neither loses nor repeats one.
    """
    return _run(stream, _dedup_batch(BatchTables(stream.sparkSession, root)), checkpoint, trigger_once)


def streaming_dedup_parcels(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the dedup stream over the parcel feed and return the stored records."""
    work = _work(spark, "dedup", work_dir)
    _finish(run_dedup_parcels(read_stream(spark, tables_dir, "parcels"), f"{work}/tables", f"{work}/checkpoint"))
    return stored_records(BatchTables(spark, f"{work}/tables"))


# --- intake and hourly totals -----------------------------------------------------

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("parcel_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("consignment", T.StringType()),
        T.StructField("depot_code", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("parcel_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("depot_code", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("d_items", T.LongType()),
        T.StructField("d_weight", T.LongType()),
        T.StructField("d_over", T.LongType()),
        T.StructField("d_fit", T.LongType()),
    ]
)


def _latest_per_parcel(df: DataFrame) -> DataFrame:
    cols = [c for c in UPDATE_SCHEMA.names if c != "parcel_id"]
    return df.groupBy("parcel_id").agg(F.max_by(F.struct(*cols), "version").alias("_r")).select("parcel_id", "_r.*")


def _intake_specs(hourly: bool):
    specs = [
        ("updates", UPDATE_SCHEMA, _latest_by(["parcel_id"], ["version"], UPDATE_SCHEMA.names)),
        ("quarantine", QUARANTINE_SCHEMA, _latest_by(["parcel_id", "version"], ["batch_id"], QUARANTINE_SCHEMA.names)),
    ]
    if hourly:
        specs.append(("deltas", DELTA_SCHEMA, _summed(["depot_code", "hour"], DELTA_SCHEMA.names[2:])))
    return specs


def _intake_batch(tables: BatchTables, hourly: bool, compact_every: int = COMPACT_EVERY):
    def apply(batch: DataFrame, batch_id: int) -> None:
        _apply(batch, batch_id)
        _maybe_compact(tables, batch_id, compact_every, _intake_specs(hourly))

    def _apply(batch: DataFrame, batch_id: int) -> None:
        recs = batch.select(*UPDATE_SCHEMA.names).dropDuplicates(["parcel_id", "version"])
        quarantine = recs.withColumn("reason", weight_reason("weight")).filter(F.col("reason").isNotNull())
        tables.write(quarantine.select(*QUARANTINE_SCHEMA.names), "quarantine", batch_id)
        latest = _latest_per_parcel(recs)
        if not hourly:
            tables.write(latest.select(*UPDATE_SCHEMA.names), "updates", batch_id)
            return
        # Only the batch's parcels need their earlier state: filter before merging.
        earlier = tables.read("updates", UPDATE_SCHEMA, before=batch_id).drop("batch_id")
        before = _latest_per_parcel(earlier.join(latest.select("parcel_id"), "parcel_id", "left_semi"))
        old = before.select(*[F.col(c).alias(f"o_{c}") for c in UPDATE_SCHEMA.names])
        j = latest.join(old, latest["parcel_id"] == old["o_parcel_id"], "left")
        changed = j.filter(F.col("o_version").isNull() | (F.col("version") > F.col("o_version")))
        changed = changed.persist()
        tables.write(changed.select(*UPDATE_SCHEMA.names), "updates", batch_id)

        def contribution(prefix: str, sign: int) -> DataFrame:
            w = F.col(f"{prefix}weight")
            ok = F.col(f"{prefix}version").isNotNull() & _valid(w)
            wl = whole_weight(w)
            return changed.filter(ok).select(
                normalized_code(F.col(f"{prefix}depot_code")).alias("depot_code"),
                _utc_hour(F.col(f"{prefix}created_at")).alias("hour"),
                F.lit(sign).cast("long").alias("d_items"),
                (F.lit(sign) * wl).cast("long").alias("d_weight"),
                F.when(wl > CRATE, F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("d_over"),
                F.when(wl > CRATE, F.lit(0)).otherwise(F.lit(sign) * wl).cast("long").alias("d_fit"),
            )

        deltas = contribution("", 1).unionByName(contribution("o_", -1))
        agg = deltas.groupBy("depot_code", "hour").agg(*[F.sum(c).cast("long").alias(c) for c in DELTA_SCHEMA.names[2:]])
        tables.write(agg, "deltas", batch_id)
        changed.unpersist()

    return apply


def _utc_hour(ts) -> F.Column:
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / HOUR_MICROS) * HOUR_MICROS).cast("long"))


def current_items(tables: BatchTables) -> DataFrame:
    """Merge-on-read view of the item table: latest version per parcel, kept if its weight is valid."""
    latest = _latest_per_parcel(tables.read("updates", UPDATE_SCHEMA).drop("batch_id"))
    return latest.filter(_valid("weight")).select(
        "parcel_id",
        "version",
        "consignment",
        normalized_code("depot_code").alias("depot_code"),
        whole_weight("weight").alias("weight"),
        "created_at",
        "received_at",
    )


def quarantine_table(tables: BatchTables) -> DataFrame:
    """Rejected records, each distinct record once."""
    return tables.read("quarantine", QUARANTINE_SCHEMA).drop("batch_id").dropDuplicates(["parcel_id", "version"])


def run_parcel_intake(stream: DataFrame, root: str, checkpoint: str, trigger_once: bool = True, compact_every: int = COMPACT_EVERY):
    """Start the intake stream writing batch-keyed updates and quarantine rows under ``root``."""
    tables = BatchTables(stream.sparkSession, root)
    return _run(stream, _intake_batch(tables, hourly=False, compact_every=compact_every), checkpoint, trigger_once)


def streaming_parcel_intake(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the intake stream over the feed and return the current validated item table."""
    work = _work(spark, "intake", work_dir)
    _finish(run_parcel_intake(read_stream(spark, tables_dir, "parcels"), f"{work}/tables", f"{work}/checkpoint"))
    return current_items(BatchTables(spark, f"{work}/tables"))


def hourly_totals(tables: BatchTables) -> DataFrame:
    """Totals per depot and hour from the summed batch deltas."""
    d = tables.read("deltas", DELTA_SCHEMA).drop("batch_id")
    agg = d.groupBy("depot_code", "hour").agg(*[F.sum(c).cast("long").alias(c) for c in DELTA_SCHEMA.names[2:]])
    return agg.filter(F.col("d_items") > 0).select(
        "depot_code",
        "hour",
        F.col("d_items").alias("n_items"),
        F.col("d_weight").alias("total_weight"),
        (F.col("d_over") + ceil_div(F.col("d_fit"), CRATE)).cast("long").alias("min_bins"),
    )


def run_depot_hourly_weight(stream: DataFrame, root: str, checkpoint: str, trigger_once: bool = True, compact_every: int = COMPACT_EVERY):
    """Start the hourly totals stream; a correction retracts the parcel's previous contribution."""
    tables = BatchTables(stream.sparkSession, root)
    return _run(stream, _intake_batch(tables, hourly=True, compact_every=compact_every), checkpoint, trigger_once)


def streaming_depot_hourly_weight(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the hourly totals stream over the feed and return the totals table."""
    work = _work(spark, "hourly", work_dir)
    _finish(run_depot_hourly_weight(read_stream(spark, tables_dir, "parcels"), f"{work}/tables", f"{work}/checkpoint"))
    return hourly_totals(BatchTables(spark, f"{work}/tables"))


# --- container fill ------------------------------------------------------------------

PLACEMENT_SCHEMA = T.StructType(
    [
        T.StructField("container_id", T.LongType()),
        T.StructField("parcel_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("loading_id", T.LongType()),
        T.StructField("scanned_weight", T.DoubleType()),
    ]
)

FILL_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("container_id", T.LongType()),
        T.StructField("d_scans", T.LongType()),
        T.StructField("d_parcels", T.LongType()),
        T.StructField("d_load", T.DecimalType(38, 10)),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("container_id", T.LongType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("scanned_load", T.DoubleType()),
    ]
)


def _latest_scan(df: DataFrame) -> DataFrame:
    return df.groupBy("container_id", "parcel_id").agg(
        F.max_by(F.struct("loaded_at", "loading_id", "scanned_weight"), F.struct("loaded_at", "loading_id")).alias("_s")
    ).select("container_id", "parcel_id", "_s.*")


def _fill_totals(tables: BatchTables, before: int | None = None) -> DataFrame:
    d = tables.read("deltas", FILL_DELTA_SCHEMA, before=before).drop("batch_id")
    return d.groupBy("container_id").agg(
        F.sum("d_scans").cast("long").alias("n_scans"),
        F.sum("d_parcels").cast("long").alias("n_parcels"),
        F.sum("d_load").alias("scanned_load"),
    )


def _fill_batch(tables: BatchTables, containers: DataFrame, compact_every: int = COMPACT_EVERY):
    specs = [
        ("placements", PLACEMENT_SCHEMA, _latest_by(["container_id", "parcel_id"], ["loaded_at", "loading_id"], PLACEMENT_SCHEMA.names)),
        ("deltas", FILL_DELTA_SCHEMA, _summed(["container_id"], FILL_DELTA_SCHEMA.names[1:])),
        ("alerts", ALERT_SCHEMA, _as_is),
    ]

    def apply(batch: DataFrame, batch_id: int) -> None:
        _apply(batch, batch_id)
        _maybe_compact(tables, batch_id, compact_every, specs)

    def _apply(batch: DataFrame, batch_id: int) -> None:
        scans = batch.groupBy("container_id").agg(F.count(F.lit(1)).alias("d_scans"))
        latest = _latest_scan(batch)
        earlier = tables.read("placements", PLACEMENT_SCHEMA, before=batch_id).drop("batch_id")
        earlier = earlier.join(latest.select("container_id", "parcel_id"), ["container_id", "parcel_id"], "left_semi")
        old = _latest_scan(earlier).select(
            F.col("container_id").alias("o_c"),
            F.col("parcel_id").alias("o_p"),
            F.col("loaded_at").alias("o_at"),
            F.col("loading_id").alias("o_id"),
            F.col("scanned_weight").alias("o_w"),
        )
        j = latest.join(old, (latest["container_id"] == old["o_c"]) & (latest["parcel_id"] == old["o_p"]), "left")
        newer = F.col("o_at").isNull() | (F.struct("loaded_at", "loading_id") > F.struct("o_at", "o_id"))
        changed = j.filter(newer).persist()
        tables.write(changed.select(*PLACEMENT_SCHEMA.names), "placements", batch_id)
        per = changed.groupBy("container_id").agg(
            F.count_if(F.col("o_c").isNull()).cast("long").alias("d_parcels"),
            F.sum(
                F.coalesce(F.col("scanned_weight").cast(EXACT), F.lit(0).cast(EXACT))
                - F.coalesce(F.col("o_w").cast(EXACT), F.lit(0).cast(EXACT))
            ).cast(EXACT).alias("d_load"),
        )
        deltas = scans.join(per, "container_id", "full_outer").select(
            "container_id",
            F.coalesce("d_scans", F.lit(0)).cast("long").alias("d_scans"),
            F.coalesce("d_parcels", F.lit(0)).cast("long").alias("d_parcels"),
            F.coalesce(F.col("d_load"), F.lit(0).cast(EXACT)).cast(EXACT).alias("d_load"),
        )
        tables.write(deltas, "deltas", batch_id)
        changed.unpersist()
        touched_ids = deltas.select("container_id")
        after_rows = tables.read("deltas", FILL_DELTA_SCHEMA, before=batch_id + 1).join(touched_ids, "container_id", "left_semi")
        after = after_rows.groupBy("container_id").agg(F.sum("d_load").alias("scanned_load"))
        alerted = tables.read("alerts", ALERT_SCHEMA, before=batch_id).select("container_id")
        alerts = (
            after.join(containers, "container_id")
            .filter(F.col("capacity").isNotNull() & (F.col("scanned_load") > F.col("capacity")))
            .join(alerted, "container_id", "left_anti")
            .select("container_id", "capacity", F.col("scanned_load").cast("double").alias("scanned_load"))
        )
        tables.write(alerts, "alerts", batch_id)

    return apply


def run_container_fill(stream: DataFrame, containers: DataFrame, root: str, checkpoint: str, trigger_once: bool = True, compact_every: int = COMPACT_EVERY):
    """Start the container fill stream over loading scans; alerts go to the ``alerts`` table."""
    tables = BatchTables(stream.sparkSession, root)
    return _run(stream, _fill_batch(tables, containers.select("container_id", "capacity"), compact_every), checkpoint, trigger_once)


def container_fill_table(tables: BatchTables, containers: DataFrame) -> DataFrame:
    t = _fill_totals(tables)
    return t.join(containers.select("container_id", "capacity"), "container_id", "left").select(
        "container_id",
        "n_scans",
        "n_parcels",
        F.col("scanned_load").cast("double").alias("scanned_load"),
        "capacity",
        F.when(F.col("capacity").isNull(), F.lit(None)).otherwise(F.col("scanned_load") > F.col("capacity")).cast("boolean").alias("over_capacity"),
    )


def streaming_container_fill(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the container fill stream over the loadings and return per-container totals."""
    work = _work(spark, "fill", work_dir)
    containers = read_table(spark, tables_dir, "containers")
    _finish(
        run_container_fill(read_stream(spark, tables_dir, "loadings"), containers, f"{work}/tables", f"{work}/checkpoint")
    )
    return container_fill_table(BatchTables(spark, f"{work}/tables"), containers)


# --- first fit as parcels arrive -------------------------------------------------------

PACKING_SCHEMA = T.StructType(
    [
        T.StructField("depot_code", T.StringType()),
        T.StructField("parcel_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("weight", T.LongType()),
        T.StructField("bin_no", T.IntegerType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

# Times are microseconds.  A crate closes once its depot's clock, the latest registration time
# among the depot's parcels so far, reaches ``closes_at``; null means never.
BIN_SCHEMA = T.StructType(
    [
        T.StructField("depot_code", T.StringType()),
        T.StructField("bin_no", T.IntegerType()),
        T.StructField("load", T.LongType()),
        T.StructField("n_items", T.LongType()),
        T.StructField("opened_at", T.LongType()),
        T.StructField("closes_at", T.LongType()),
        T.StructField("clock", T.LongType()),
    ]
)

# Placements have no load, crates have no parcel.
_PACKED_SCHEMA = T.StructType(
    PACKING_SCHEMA.fields[:-1] + [f for f in BIN_SCHEMA.fields if f.name not in PACKING_SCHEMA.names]
)


class _OpenCrates:
    """One depot: takes its open crates, then places its new parcels as they stream past in arrival order.

    The clock moves with each parcel, and crates it has passed close before that parcel is
    placed, so it doesn't matter how the parcels are cut into batches.
    """

    def __init__(self, capacity: int, lateness: int | None):
        self.capacity, self.lateness = capacity, lateness
        self.fitter, self.bins = None, []
        self.opened = array("q")  # when each crate opened, from crate number ``base`` on
        self.touched = bytearray()
        self.base, self.clock = 0, np.iinfo(np.int64).min

    def feed(self, pdf: pd.DataFrame) -> pd.DataFrame | None:
        n_old = int(pdf["load"].count())  # crates come before parcels
        if n_old:
            self.bins.append(pdf.loc[: n_old - 1, ["bin_no", "load", "n_items", "opened_at", "clock"]].astype("int64"))
        items = pdf[n_old:]
        if items.empty:
            return None
        if self.fitter is None:
            self._start(items["depot_code"].iloc[0])
        weights = items["weight"].to_numpy(dtype=np.int64)
        clocks = np.maximum(np.maximum.accumulate(items["created"].to_numpy(dtype=np.int64)), self.clock)
        self.clock = int(clocks[-1])
        placed, start = [], 0
        while start < len(weights):
            end, closed = len(weights), None
            if self.lateness is not None:
                # Up to here, only crates that are open at the start can close.
                end = int(np.searchsorted(clocks, clocks[start] + self.lateness))
                end = max(end, start + 1)
                closed = np.searchsorted(np.asarray(self.opened), clocks[start:end] - self.lateness, "right")
            bin_no, slot = self.fitter.place(weights[start:end], closed)
            self.opened.frombytes(clocks[start:end][slot == 0].tobytes())
            placed.append((bin_no, slot))
            start = end
        bin_no, slot = map(np.concatenate, zip(*placed))
        self.touched.extend(bytes(len(self.opened) - len(self.touched)))
        np.frombuffer(self.touched, np.uint8)[bin_no] = 1
        return items[["depot_code", "parcel_id", "version", "weight"]].assign(
            bin_no=bin_no + self.base, slot=slot).reindex(columns=_PACKED_SCHEMA.names)

    def _start(self, depot: str | None) -> None:
        self.depot = depot
        loads, counts = [], []
        if self.bins:
            # Crates close in the order in which they opened, so the open ones are numbered without gaps.
            bins = pd.concat(self.bins)
            self.base, self.clock = int(bins["bin_no"].iloc[0]), int(bins["clock"].max())
            self.opened.frombytes(bins["opened_at"].to_numpy().tobytes())
            loads, counts = bins["load"].tolist(), bins["n_items"].tolist()
        self.bins = None
        self.fitter = FirstFitter(self.capacity, False, loads, counts)

    def finish(self) -> Iterator[pd.DataFrame]:
        """The crates that got a parcel."""
        changed = np.flatnonzero(np.frombuffer(self.touched, np.uint8))
        for i in range(0, len(changed), 100_000):
            bins = changed[i : i + 100_000]
            opened_at = np.asarray(self.opened)[bins]
            yield pd.DataFrame(
                {
                    "bin_no": bins + self.base,
                    "load": [self.fitter.loads[b] for b in bins.tolist()],
                    "n_items": [self.fitter.counts[b] for b in bins.tolist()],
                    "opened_at": opened_at,
                    "closes_at": None if self.lateness is None else opened_at + self.lateness,
                    "clock": self.clock,
                }
            ).assign(depot_code=self.depot).reindex(columns=_PACKED_SCHEMA.names)


def _latest_bins(tables: BatchTables, before: int | None = None) -> DataFrame:
    """Every crate as last written, with its depot's clock as ``now``."""
    latest = _latest_by(["depot_code", "bin_no"], ["batch_id"], BIN_SCHEMA.names)(
        tables.read("bins", BIN_SCHEMA, before=before)
    ).drop("batch_id")
    clocks = latest.groupBy(F.col("depot_code").alias("_depot")).agg(F.max("clock").alias("now"))
    return latest.join(clocks, F.col("depot_code").eqNullSafe(F.col("_depot"))).drop("_depot")


def _arrival(columns: list[str]) -> list[str]:
    """Columns that say when a record arrived."""
    return [c for c in ("file_time", "file_name") if c in columns] + ["received_at"]


def _packable(stream: DataFrame) -> DataFrame:
    """The usable records of a stream, with no more than the packers need.

    Each batch is read several times, and always with all columns of its stream.
    """
    return stream.filter(_valid("weight")).select(
        "parcel_id",
        *_arrival(stream.columns),
        "version",
        normalized_code("depot_code").alias("depot_code"),
        whole_weight("weight").alias("weight"),
        F.unix_micros("created_at").alias("created"),
    )


def _packing_batch(tables: BatchTables, capacity: int, lateness: int | None, compact_every: int):
    specs = [
        ("placements", PACKING_SCHEMA, _as_is),
        ("bins", BIN_SCHEMA, _latest_by(["depot_code", "bin_no"], ["batch_id"], BIN_SCHEMA.names)),
    ]

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrival = _arrival(batch.columns)
        # Few parcels have several records, so rows are dealt by parcel before they are sorted, not sorted on both sides.
        record = F.struct(*[c for c in batch.columns if c != "parcel_id"])
        first = batch.repartition("parcel_id").groupBy("parcel_id").agg(F.min(record).alias("_r"))
        placed_before = tables.read("placements", PACKING_SCHEMA, before=batch_id).select("parcel_id")
        new = first.select("parcel_id", "_r.*").join(placed_before, "parcel_id", "left_anti")
        open_bins = _latest_bins(tables, before=batch_id).filter("closes_at is null or closes_at > now").drop("now")
        out = grouped_stream(
            new.unionByName(open_bins, allowMissingColumns=True),
            ["depot_code"],
            [F.col("bin_no").asc_nulls_last(), *arrival, "parcel_id", "version"],
            lambda: _OpenCrates(capacity, lateness),
            _PACKED_SCHEMA,
            arrival,
        ).persist()
        status = F.when(F.col("weight") > capacity, "oversize").otherwise("packed").alias("status")
        tables.write(out.filter("load is null").select(*PACKING_SCHEMA.names[:-1], status), "placements", batch_id)
        tables.write(out.filter("load is not null").select(*BIN_SCHEMA.names), "bins", batch_id)
        out.unpersist()
        _maybe_compact(tables, batch_id, compact_every, specs)

    return apply


def run_first_fit_depot(stream: DataFrame, root: str, checkpoint: str, capacity: int = CRATE, trigger_once: bool = True, compact_every: int = COMPACT_EVERY):
    """Start first fit per depot over arriving parcels (inclusive fit, bins never close).

    A parcel is placed at its first usable record.  Records count in the order of their files, if the
    stream has the columns of ``with_arrival``, then by received_at, parcel_id and version.
    """
    tables = BatchTables(stream.sparkSession, root)
    return _run(_packable(stream), _packing_batch(tables, capacity, None, compact_every), checkpoint, trigger_once)


def streaming_first_fit_depot(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the arrival-order first fit over the feed and return all placements."""
    work = _work(spark, "ffstream", work_dir)
    stream = with_arrival(read_stream(spark, tables_dir, "parcels"))
    _finish(run_first_fit_depot(stream, f"{work}/tables", f"{work}/checkpoint"))
    return BatchTables(spark, f"{work}/tables").read("placements", PACKING_SCHEMA).drop("batch_id")


# --- crates that ship --------------------------------------------------------------------


def run_bin_closing(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    capacity: int = CRATE,
    lateness_hours: int = 24,
    trigger_once: bool = True,
    compact_every: int = COMPACT_EVERY,
):
    """Start first fit per depot into open crates that ship after ``lateness_hours`` of event time.

    Each depot has a clock, the latest registration among its parcels so far.  A crate opens at the
    clock's time and takes no parcel once the clock is ``lateness_hours`` further.  A parcel that
    arrives late goes to a crate that is still open.  Parcels are taken as in ``run_first_fit_depot``.
    """
    tables = BatchTables(stream.sparkSession, root)
    return _run(_packable(stream), _packing_batch(tables, capacity, lateness_hours * HOUR_MICROS, compact_every), checkpoint, trigger_once)


def shipped_bins(tables: BatchTables) -> DataFrame:
    """One row per crate: depot, opening number, load, items, opening time and status (shipped or open)."""
    return _latest_bins(tables).select(
        "depot_code",
        "bin_no",
        "load",
        "n_items",
        F.timestamp_micros("opened_at").alias("opened_at"),
        F.when(F.col("closes_at") <= F.col("now"), "shipped").otherwise("open").alias("status"),
    )


def streaming_bin_closing(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the crate-closing stream over the feed and return every crate with its status."""
    work = _work(spark, "closing", work_dir)
    stream = with_arrival(read_stream(spark, tables_dir, "parcels"))
    _finish(run_bin_closing(stream, f"{work}/tables", f"{work}/checkpoint"))
    return shipped_bins(BatchTables(spark, f"{work}/tables"))

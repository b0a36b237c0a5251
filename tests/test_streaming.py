"""Streaming jobs fed file by file, stopped and restarted, against the batch results."""

import os
import shutil
import tempfile
import time

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratewise.functions import is_whole_weight, normalized_code
from cratewise.operators.kernels import first_fit
from cratewise.operators.scans import grouped_stream
from cratewise.plans import feed
from cratewise.sources import read_table
from cratewise.sources.schemas import LOADINGS, PARCELS
from cratewise.sources.tables import read_stream, with_arrival
from cratewise.streaming import jobs
from cratewise.streaming.tables import BatchTables
from tests.conftest import data_dir

N_FILES = 4


def same_rows(a, b) -> bool:
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.select(*a.columns).collect()), key=key)


def _split(table: str, order: str, source_dir: str, out_dir: str) -> list:
    """Cut a table into N_FILES Parquet files in arrival order; returns their paths."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    src = os.path.join(source_dir, f"{table}.parquet")
    paths = []
    for i in range(N_FILES):
        path = os.path.join(out_dir, f"part-{i}.parquet")
        con.execute(
            f"""COPY (SELECT * EXCLUDE (_b) FROM (SELECT *, ntile({N_FILES}) OVER (ORDER BY {order}) - 1 AS _b
                      FROM read_parquet('{src}')) WHERE _b = {i}) TO '{path}' (FORMAT PARQUET)"""
        )
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def feed_files():
    d = data_dir("sf0.001")
    staging = tempfile.mkdtemp(prefix="feed-")
    files = _split("parcels", "received_at, parcel_id, version", d, staging)
    loads = tempfile.mkdtemp(prefix="loads-")
    load_files = _split("loadings", "loaded_at, loading_id", d, loads)
    return d, files, load_files


def _stream_in_two_runs(spark, files, schema, start, root):
    """Feed the first half of the files, stop, add the rest and restart from the checkpoint."""
    src = tempfile.mkdtemp(prefix="src-")
    checkpoint = os.path.join(root, "checkpoint")
    base = time.time() - 1000

    def deliver(i):
        # The file source takes files by modification time: stamp them in arrival order.
        target = shutil.copy(files[i], src)
        os.utime(target, (base + i, base + i))

    for i in range(len(files) // 2):
        deliver(i)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    start(stream, checkpoint).awaitTermination()
    for i in range(len(files) // 2, len(files)):
        deliver(i)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = start(stream, checkpoint)
    q.awaitTermination()
    assert q.exception() is None


def test_intake_after_restart_equals_batch(spark, feed_files):
    d, files, _ = feed_files
    root = tempfile.mkdtemp(prefix="intake-")
    _stream_in_two_runs(
        spark, files, PARCELS, lambda s, c: jobs.run_parcel_intake(s, f"{root}/tables", c, compact_every=1), root
    )
    tables = BatchTables(spark, f"{root}/tables")
    got = jobs.current_items(tables)
    want = feed.parcel_intake(spark, d)
    assert same_rows(got, want)
    assert same_rows(jobs.quarantine_table(tables), feed.parcel_quarantine(spark, d))


def test_hourly_totals_after_restart_equal_batch(spark, feed_files):
    d, files, _ = feed_files
    root = tempfile.mkdtemp(prefix="hourly-")
    _stream_in_two_runs(
        spark, files, PARCELS, lambda s, c: jobs.run_depot_hourly_weight(s, f"{root}/tables", c, compact_every=3), root
    )
    got = jobs.hourly_totals(BatchTables(spark, f"{root}/tables"))
    items = feed.parcel_items(spark, d, extra_columns=("created_at",))
    want = items.groupBy("depot_code", feed.utc_hour(F.col("created_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("weight").cast("long").alias("total_weight"),
        feed.min_bins_agg(130).alias("min_bins"),
    )
    assert same_rows(got, want)


def test_dedup_stores_late_records_too(spark, feed_files):
    """The second oldest file arrives last, after a restart, with records many days behind."""
    d, files, _ = feed_files
    root = tempfile.mkdtemp(prefix="dedup-")
    late_last = [files[0], files[2], files[3], files[1]]
    _stream_in_two_runs(spark, late_last, PARCELS, lambda s, c: jobs.run_dedup_parcels(s, f"{root}/tables", c), root)
    got = jobs.stored_records(BatchTables(spark, f"{root}/tables"))
    assert same_rows(got, feed.parcels_table(spark, d).dropDuplicates(["parcel_id", "version"]).select(*got.columns))


def test_container_fill_after_restart_equals_batch(spark, feed_files):
    d, _, load_files = feed_files
    root = tempfile.mkdtemp(prefix="fill-")
    containers = read_table(spark, d, "containers")
    _stream_in_two_runs(
        spark,
        load_files,
        LOADINGS,
        lambda s, c: jobs.run_container_fill(s, containers, f"{root}/tables", c, compact_every=2),
        root,
    )
    tables = BatchTables(spark, f"{root}/tables")
    got = {r["container_id"]: (r["n_scans"], r["n_parcels"], round(r["scanned_load"], 6)) for r in jobs.container_fill_table(tables, containers).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"""WITH l AS (SELECT * FROM read_parquet('{os.path.join(d, "loadings.parquet")}')),
            p AS (SELECT container_id, parcel_id, coalesce(arg_max(scanned_weight, (loaded_at, loading_id)), 0) AS w
                  FROM l GROUP BY 1, 2),
            s AS (SELECT container_id, count(*) AS n FROM l GROUP BY 1)
            SELECT s.container_id, s.n, count(*), sum(p.w) FROM s JOIN p USING (container_id) GROUP BY 1, 2"""
    ).fetchall()
    want = {c: (n, k, round(w, 6)) for c, n, k, w in rows}
    assert got == want
    alerts = tables.read("alerts", jobs.ALERT_SCHEMA)
    assert alerts.count() == alerts.select("container_id").distinct().count()


def test_first_fit_in_arrival_order(spark, feed_files):
    d, files, _ = feed_files
    root = tempfile.mkdtemp(prefix="ffs-")
    _stream_in_two_runs(
        spark, files, PARCELS, lambda s, c: jobs.run_first_fit_depot(s, f"{root}/tables", c, compact_every=2), root
    )
    got = {
        r["parcel_id"]: (r["depot_code"], r["bin_no"], r["slot"])
        for r in BatchTables(spark, f"{root}/tables").read("placements", jobs.PACKING_SCHEMA).collect()
    }
    recs = feed.parcels_table(spark, d).filter(is_whole_weight("weight")).select(
        "parcel_id", "version", "received_at", normalized_code("depot_code").alias("depot_code"), F.col("weight").cast("long").alias("weight")
    ).collect()
    recs.sort(key=lambda r: (r["received_at"], r["parcel_id"], r["version"]))
    seen, per_depot = set(), {}
    for r in recs:
        if r["parcel_id"] in seen:
            continue
        seen.add(r["parcel_id"])
        per_depot.setdefault(r["depot_code"], []).append(r)
    want = {}
    for depot, rows in per_depot.items():
        bins, slots, _ = first_fit([r["weight"] for r in rows], 130, strict=False)
        for r, b, s in zip(rows, bins, slots):
            want[r["parcel_id"]] = (depot, int(b), int(s))
    assert got == want


def test_bin_closing_places_every_parcel_once(spark, feed_files):
    d, files, _ = feed_files
    root = tempfile.mkdtemp(prefix="close-")
    _stream_in_two_runs(
        spark, files, PARCELS, lambda s, c: jobs.run_bin_closing(s, f"{root}/tables", c, compact_every=1), root
    )
    tables = BatchTables(spark, f"{root}/tables")
    bins = jobs.shipped_bins(tables)
    assert bins.filter(F.col("load") > 130).filter(F.col("n_items") > 1).count() == 0
    placed = tables.read("placements", T.StructType([T.StructField("parcel_id", T.LongType())]))
    assert placed.count() == placed.select("parcel_id").distinct().count()
    assert bins.agg(F.sum("n_items")).collect()[0][0] == placed.count()


def _packed_from(spark, files, start, files_per_batch):
    """Deliver the files in an order unlike that of received_at; returns the tables written."""
    src, root = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="packed-")
    base = time.time() - 1000
    for position, i in enumerate((2, 0, 3, 1)):
        os.utime(shutil.copy(files[i], src), (base + position, base + position))
    stream = spark.readStream.schema(PARCELS).option("maxFilesPerTrigger", files_per_batch).parquet(src)
    start(with_arrival(stream), f"{root}/tables", f"{root}/checkpoint").awaitTermination()
    return BatchTables(spark, f"{root}/tables")


@pytest.mark.parametrize("start", [jobs.run_first_fit_depot, jobs.run_bin_closing])
def test_packing_does_not_depend_on_batches(spark, feed_files, start):
    d, files, _ = feed_files
    one = _packed_from(spark, files, start, 100)
    many = _packed_from(spark, files, start, 1)
    placed = one.read("placements", jobs.PACKING_SCHEMA).drop("batch_id")
    usable = feed.parcels_table(spark, d).filter(is_whole_weight("weight"))
    assert placed.count() == usable.select("parcel_id").distinct().count()
    assert same_rows(placed, many.read("placements", jobs.PACKING_SCHEMA))
    assert same_rows(jobs.shipped_bins(one), jobs.shipped_bins(many))


def test_no_parcel_joins_a_crate_past_its_limit(spark, feed_files):
    d, files, _ = feed_files
    tables = _packed_from(spark, files, jobs.run_bin_closing, 100)
    bins = jobs.shipped_bins(tables)
    assert {r.status for r in bins.select("status").distinct().collect()} == {"shipped", "open"}
    records = feed.parcels_table(spark, d).select("parcel_id", "version", "created_at").distinct()
    placed = tables.read("placements", jobs.PACKING_SCHEMA).join(records, ["parcel_id", "version"])
    crates = bins.select(F.col("depot_code").alias("depot"), F.col("bin_no").alias("no"), "opened_at")
    joined = placed.join(crates, F.col("depot_code").eqNullSafe(F.col("depot")) & (F.col("bin_no") == F.col("no")))
    assert joined.count() == placed.count()
    assert joined.filter("created_at >= opened_at + interval 24 hours").isEmpty()


@pytest.mark.parametrize("lateness", [None, 50])
def test_a_depot_is_packed_piece_by_piece(lateness):
    """A depot's parcels may reach its packer in pieces of any size; crates and clock go on from piece to piece."""
    rng = np.random.default_rng(3)
    parcels = pd.DataFrame({"depot_code": "DP-01", "parcel_id": range(500), "version": 1, "weight": rng.integers(0, 140, 500)})
    parcels = parcels.assign(created=np.arange(500) + rng.integers(-20, 20, 500), load=None, bin_no=None)

    def packed(size):
        packer = jobs._OpenCrates(130, lateness)
        rows = [packer.feed(parcels[i : i + size]) for i in range(0, 500, size)]
        return [pd.concat(x)[["parcel_id", "bin_no", "slot", "load", "n_items", "clock"]].astype(float).to_numpy() for x in (rows, [*packer.finish()])]

    crates, clock, expected = [], -1000, []  # [opened, load]
    for created, weight in zip(parcels["created"], parcels["weight"]):
        clock = max(clock, created)
        free = (i for i, (opened, load) in enumerate(crates) if load + weight <= 130 and (lateness is None or opened + lateness > clock))
        b = next(free, len(crates))
        if b == len(crates):
            crates.append([clock, 0])
        crates[b][1] += weight
        expected.append(b)
    for size in (500, 7):
        rows, bins = packed(size)
        assert rows[:, 1].tolist() == expected
        assert bins[:, 3].tolist() == [load for _, load in crates]


def test_packers_get_no_more_than_they_need(spark, feed_files):
    """Neither texts of the feed nor, once sorted, file names travel to the task that packs a depot."""
    d, _, _ = feed_files
    stream = jobs._packable(with_arrival(read_stream(spark, d, "parcels")))
    assert set(stream.columns) == {"parcel_id", "version", "depot_code", "weight", "created", "file_time", "file_name", "received_at"}

    class Columns:
        def feed(self, pdf):
            return pd.DataFrame({"names": [",".join(pdf.columns)], "first": [pdf["item"].iloc[0]]})

        def finish(self):
            return ()

    rows = spark.createDataFrame([("a", 1, "z"), ("a", 2, "y"), ("b", 3, "x")], "depot string, item long, arrived string")
    got = grouped_stream(rows, ["depot"], ["arrived"], Columns, T.StructType().add("names", "string").add("first", "long"), ["arrived"])
    assert {tuple(r) for r in got.collect()} == {("depot,item", 2), ("depot,item", 3)}

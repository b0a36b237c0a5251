"""Resuming the multi-round packer, idempotent upserts and the command-line runner."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from cratewise import cli
from cratewise.operators import pack_iterative
from cratewise.plans import feed, packing
from cratewise.sources import items_from_table, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_iterative_resumes_from_finished_rounds(spark, sf001):
    items = items_from_table(read_table(spark, sf001, "part"), "p_partkey", "p_size")
    first = tempfile.mkdtemp(prefix="rounds-")
    full = _rows(pack_iterative(items, 130, work_dir=first, local_finish_rows=0))
    # A run stopped after round 2: only the item table and two rounds are on disk.
    stopped = tempfile.mkdtemp(prefix="stopped-")
    (run,) = os.listdir(first)
    for sub in ("items", "round_01", "round_02"):
        shutil.copytree(os.path.join(first, run, sub), os.path.join(stopped, run, sub))
    resumed = _rows(pack_iterative(items, 130, work_dir=stopped, local_finish_rows=0))
    assert resumed == full
    again = _rows(pack_iterative(items, 130, work_dir=stopped, local_finish_rows=0))
    assert again == full
    # Another capacity is another run: it neither uses nor replaces the rounds of this one.
    larger = pack_iterative(items, 200, work_dir=stopped, local_finish_rows=0)
    assert {r.capacity for r in larger.select("capacity").distinct().collect()} == {200}
    assert len(os.listdir(stopped)) == 2


def test_current_parcels_merge_is_idempotent_and_order_free(spark, odd):
    arriving = feed.parcels_table(spark, odd)
    empty = arriving.limit(0)
    once = feed.merge_current_parcels(empty, arriving)
    twice = feed.merge_current_parcels(once, arriving)
    assert _rows(once) == _rows(twice)
    cut = arriving.agg(F.percentile_approx("received_at", 0.5)).collect()[0][0]
    late_first = feed.merge_current_parcels(
        feed.merge_current_parcels(empty, arriving.filter(F.col("received_at") > cut)),
        arriving.filter(F.col("received_at") <= cut),
    )
    assert _rows(late_first) == _rows(once)
    assert _rows(once) == _rows(feed.current_parcels(spark, odd))


def test_restated_rows_replace_without_changing_a_rerun(spark, sf001):
    stored = packing.ffd_consignment_packing(spark, sf001)
    touched = packing._touched_consignments(spark, sf001)
    repacked = packing.restated_consignment_repack(spark, sf001)
    once = packing.replace_consignment_rows(stored, repacked, touched)
    twice = packing.replace_consignment_rows(once, repacked, touched)
    assert _rows(once) == _rows(twice) == _rows(stored)


def test_cli_writes_side_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-")
    cli.run(spark, "ffd_document_batching", sf001, out)
    assert spark.read.parquet(os.path.join(out, "ffd_document_batching")).count() == 200
    assert spark.read.parquet(os.path.join(out, "document_batches")).count() == 56
    cli.run(spark, "bin_manifest_lines", sf001, out)
    lines = spark.read.text(os.path.join(out, "manifest_text")).collect()
    assert lines and all(r["value"].startswith("Bin(sum=") for r in lines)

"""Run a packing job from the command line and write its tables.

    python -m cratewise.cli JOB TABLES_DIR OUT_DIR [--work WORK_DIR] [--stored PATH]

The main result goes to ``OUT_DIR/JOB``; the runner never replaces existing
output, so point it at a new folder for each run.  Jobs that keep side tables write
them beside it (quarantine, kept bins, unallocated items, manifests as text,
offending loadings, per-item assignments).  ``--work`` names the folder where
the multi-round packers keep finished rounds, so a rerun after a stop resumes
from the last finished round.  ``--stored`` names the consignment packing that
``restated_consignment_repack`` updates.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from cratewise.plans import batches, documents, feed, loadings, orders, packing, parts
from cratewise.streaming import jobs as streaming

MODULES = (feed, packing, parts, orders, documents, loadings, batches, streaming)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def run(spark: SparkSession, name: str, tables_dir: str, out_dir: str, work: str | None = None, stored: str | None = None) -> None:
    def out(sub: str) -> str:
        return os.path.join(out_dir, sub)

    if name == "iterative_parcel_packing":
        assignments = packing.iterative_parcel_packing(spark, tables_dir, work_dir=work)
        feed.parcel_quarantine(spark, tables_dir).write.mode("errorifexists").parquet(out("parcel_quarantine"))
        packing.write_iterative_tables(assignments, out("kept_bins"), out(name))
        return
    if name == "parcel_intake":
        feed.write_intake(spark, tables_dir, out(name), out("parcel_quarantine"))
        return
    if name == "current_parcels":
        feed.write_merged_current_parcels(spark, tables_dir, stored, out(name))
        return
    if name == "restated_consignment_repack":
        if stored:
            packing.write_restated_packing(spark, tables_dir, stored, out("consignment_packing"))
        packing.restated_consignment_repack(spark, tables_dir).write.mode("errorifexists").parquet(out(name))
        return
    kwargs = {"work_dir": work} if name in ("iterative_depot_packing", "iterative_round_report", "packer_comparison_by_depot") else {}
    result = find_job(name)(spark, tables_dir, **kwargs)
    result.write.mode("errorifexists").parquet(out(name))
    if name == "ffd_document_batching":
        documents.write_batch_lists(spark, tables_dir, out("document_batches"))
    elif name == "depot_stock_packing":
        packing.write_stock_side_table(spark, tables_dir, out("stock_unallocated"))
    elif name == "chunked_batch_packing":
        batches.write_unallocated_report(spark, tables_dir, out("batch_unallocated"))
    elif name == "bin_manifest_lines":
        packing.write_manifest_text(result, out("manifest_text"))
    elif name == "loading_manifest":
        loadings.write_loading_manifest_text(spark, tables_dir, out("loading_manifest_text"))
    elif name == "loading_audit":
        loadings.offending_loadings(spark, tables_dir).write.mode("errorifexists").parquet(out("offending_loadings"))
    elif name == "optimal_consignment_packing":
        packing.write_optimal_consignment_assignments(spark, tables_dir, out("optimal_assignments"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run one cratewise job and write its tables.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--work")
    parser.add_argument("--stored")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cratewise-{args.job}").getOrCreate()
    run(spark, args.job, args.tables_dir, args.out_dir, args.work, args.stored)


if __name__ == "__main__":
    main()

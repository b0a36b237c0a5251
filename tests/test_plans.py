"""Physical plans: pruned scans and no single-partition step over item rows in keyed jobs."""

import contextlib
import io
import re

import pytest

from cratewise.plans import feed, packing


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scan_schemas(plan: str) -> list:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_depot_jobs_read_only_needed_columns(spark, sf001):
    for job in (feed.depot_total_weight, feed.weight_histogram_by_depot, feed.oversize_parcels_by_depot):
        plan = formatted_plan(job(spark, sf001))
        parcels_scans = [s for s in scan_schemas(plan) if "parcel_id" in s]
        assert parcels_scans, job.__name__
        for s in parcels_scans:
            assert "consignment" not in s and "description" not in s and "salt" not in s, (job.__name__, s)


def test_intake_reads_no_free_text(spark, sf001):
    plan = formatted_plan(feed.parcel_intake(spark, sf001))
    assert all("description" not in s for s in scan_schemas(plan))


@pytest.mark.parametrize(
    "job",
    [packing.ffd_consignment_packing, packing.depot_crate_ffd, packing.accepted_bin_items, feed.parcel_intake],
    ids=lambda j: j.__name__,
)
def test_keyed_jobs_never_gather_items_in_one_partition(spark, sf001, job):
    plan = formatted_plan(job(spark, sf001))
    assert "SinglePartition" not in plan
    assert "RoundRobinPartitioning(1)" not in plan

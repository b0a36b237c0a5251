"""Feed jobs against their reference SQL, on a regular and on a deliberately dirty data set."""

import pytest

from cratewise.plans import feed
from tests.oracle import assert_same_rows

CASES = [
    (feed.current_parcels, feed.CURRENT_PARCELS_SQL),
    (feed.parcel_intake, feed.PARCEL_INTAKE_SQL),
    (feed.parcel_quarantine, feed.PARCEL_QUARANTINE_SQL),
    (feed.late_parcels, feed.LATE_PARCELS_SQL),
    (feed.weight_corrections, feed.WEIGHT_CORRECTIONS_SQL),
    (feed.feed_quality_by_day, feed.FEED_QUALITY_BY_DAY_SQL),
    (feed.depot_total_weight, feed.DEPOT_TOTAL_WEIGHT_SQL),
    (feed.oversize_parcels_by_depot, feed.OVERSIZE_PARCELS_BY_DEPOT_SQL),
    (feed.depot_stock_shortfall, feed.DEPOT_STOCK_SHORTFALL_SQL),
    (feed.weight_histogram_by_depot, feed.WEIGHT_HISTOGRAM_BY_DEPOT_SQL),
    (feed.consignment_lower_bounds, feed.CONSIGNMENT_LOWER_BOUNDS_SQL),
    (feed.largest_consignments, feed.LARGEST_CONSIGNMENTS_SQL),
    (feed.shard_parcels, feed.SHARD_PARCELS_SQL),
    (feed.shard_balance_report, feed.SHARD_BALANCE_REPORT_SQL),
    (feed.chunk_parcels, feed.CHUNK_PARCELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_feed_job_matches_sql(spark, job, sql, which):
    from tests.conftest import data_dir

    d = data_dir(which)
    assert_same_rows(job(spark, d), d, sql)

"""Loading, document, part and stock jobs against reference SQL or brute force, on regular and dirty data."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cratewise.plans import batches, documents, feed, loadings, packing, parts
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows

SQL_CASES = [
    (loadings.unloaded_parcels, loadings.UNLOADED_PARCELS_SQL),
    (loadings.repeated_loadings, loadings.REPEATED_LOADINGS_SQL),
    (loadings.overfull_containers, loadings.OVERFULL_CONTAINERS_SQL),
    (loadings.container_fill, loadings.CONTAINER_FILL_SQL),
    (loadings.loading_manifest, loadings.LOADING_MANIFEST_SQL),
    (loadings.loaded_weight_by_day, loadings.LOADED_WEIGHT_BY_DAY_SQL),
    (loadings.loading_audit, loadings.LOADING_AUDIT_SQL),
    (documents.document_oversize_report, documents.DOCUMENT_OVERSIZE_REPORT_SQL),
    (parts.part_lower_bound, parts.PART_LOWER_BOUND_SQL),
    (packing.uniform_depot_stock, packing.UNIFORM_DEPOT_STOCK_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_matches_sql(spark, job, sql, which):
    d = data_dir(which)
    assert_same_rows(job(spark, d), d, sql)


def _naive_lists(rows):
    out = {}
    for batch_id, weights, cap in rows:
        if weights is None:
            continue
        rooms = [cap] * 5
        for pos, w in enumerate(weights):
            if w is None or w < 0:
                out[(batch_id, pos)] = (None, "invalid")
                continue
            b = next((j for j, r in enumerate(rooms) if r >= w), None)
            if b is None:
                out[(batch_id, pos)] = (None, "unallocated")
            else:
                rooms[b] -= w
                out[(batch_id, pos)] = (b + 1, "packed")
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_batch_packing_matches_naive(spark, which):
    d = data_dir(which)
    rows = duckdb_rows(d, "SELECT batch_id, weights, bin_capacity FROM weight_batches")
    want = _naive_lists(rows)
    got = {(r["batch_id"], r["position"]): (r["bin_no"], r["status"]) for r in batches.chunked_batch_packing(spark, d).collect()}
    assert got == want
    loads = batches.batch_bin_loads(spark, d)
    n_lists = sum(1 for _, w, _ in rows if w is not None)
    assert loads.count() == 5 * n_lists
    assert loads.filter(F.col("load") > F.col("capacity")).count() == 0


def test_document_batches_match_expected_count(spark, sf001):
    assert documents.document_batch_summary(spark, sf001).count() == 56


def test_part_jobs_match_expected_values(spark, sf001):
    assert parts.part_brand_ffd(spark, sf001).select("p_brand", "bin_no").distinct().count() == 48
    assert parts.part_chunked_packing(spark, sf001).filter(F.col("bin_no").isNotNull()).select("chunk_id", "bin_no").distinct().count() == 69
    row = parts.part_crate_first_fit(spark, sf001).collect()[0]
    assert (row["n_items"], row["total_weight"], row["min_bins"], row["bins_used"]) == (200, 4652, 36, 41)


def test_stock_packing_respects_capacity(spark, sf001):
    summary = packing.stock_bin_summary(spark, sf001)
    assert summary.filter(F.col("load") > F.col("capacity")).count() == 0
    placed = packing.depot_stock_packing(spark, sf001)
    assert placed.count() == placed.select("parcel_id").distinct().count()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_consignment_packing_is_valid(spark, which):
    d = data_dir(which)
    row = packing.packing_validation(spark, d).collect()[0]
    assert row["n_items"] == row["n_assigned"]
    assert (row["missing"], row["repeated"], row["unknown"], row["wrong_weight"], row["overfull"]) == (0, 0, 0, 0, 0)
    accepted = packing.accepted_bin_items(spark, d).count()
    residual = packing.residual_parcels(spark, d).count()
    assert accepted + residual == row["n_items"]


def test_threshold_curve_is_monotone(spark, sf001):
    rows = sorted(packing.threshold_acceptance_curve(spark, sf001).collect(), key=lambda r: -r["threshold_pct"])
    assert len(rows) == 19
    for a, b in zip(rows, rows[1:]):
        assert a["bins"] <= b["bins"] and a["items"] <= b["items"] and a["weight"] <= b["weight"]


def test_optimal_consignments_bounds(spark, sf001):
    rows = packing.optimal_consignment_packing(spark, sf001).collect()
    for r in rows:
        if r["status"] == "ok":
            assert r["min_bins"] <= r["opt_bins"] <= r["ffd_bins"]
            if r["n_items"] <= 20:
                assert r["proven"]
        else:
            assert r["opt_bins"] is None and not r["proven"]


def test_hot_split_equals_plain_packing_for_small_groups(spark, sf001):
    split = packing.hot_consignment_split_packing(spark, sf001).drop("shard")
    plain = packing.ffd_consignment_packing(spark, sf001).drop("load")
    assert split.exceptAll(plain.select(*split.columns)).count() == 0


def test_capacity_sweep_bounds(spark, sf001):
    sweep = packing.capacity_sweep(spark, sf001)
    assert sweep.filter(F.col("min_bins") > F.col("ffd_bins")).count() == 0
    at130 = {r["depot_code"]: r["ffd_bins"] for r in sweep.filter(F.col("capacity") == 130).collect()}
    comp = {r["depot_code"]: r["ffd_bins"] for r in packing.packer_comparison_by_depot(spark, sf001).collect()}
    assert at130 == comp


def test_any_fit_close_to_bound(spark, sf001):
    out = packing.sharded_any_fit_packing(spark, sf001)
    bins = out.select("bin_id").distinct().count()
    glob = packing.optimal_global_packing(spark, sf001).collect()[0]
    assert bins == glob["ffd_bins"]
    assert bins <= 1.10 * glob["min_bins"] + 64


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_stock_packing_matches_naive(spark, which):
    d = data_dir(which)
    got = {r["parcel_id"]: (r["container_id"], r["slot"], r["status"]) for r in packing.depot_stock_packing(spark, d).collect()}
    stock = {}
    for r in sorted(feed.usable_containers(spark, d).collect(), key=lambda r: r["container_id"]):
        stock.setdefault(r["depot_code"], []).append([r["container_id"], r["capacity"], 0])
    want = {}
    items = sorted(feed.parcel_items(spark, d, columns=("depot_code",)).collect(), key=lambda r: r["parcel_id"])
    for r in items:
        bins = stock.get(r["depot_code"], []) if r["depot_code"] is not None else []
        spot = next((b for b in bins if b[1] >= r["weight"]), None)
        if spot is None:
            want[r["parcel_id"]] = (None, None, "unallocated")
        else:
            spot[1] -= r["weight"]
            want[r["parcel_id"]] = (spot[0], spot[2], "packed")
            spot[2] += 1
    assert got == want


def test_container_type_utilization_adds_up(spark, sf001):
    per_type = packing.container_type_utilization(spark, sf001)
    per_box = packing.stock_bin_summary(spark, sf001)
    a = per_type.agg(F.sum("n_containers"), F.sum("capacity"), F.sum("load")).collect()[0]
    b = per_box.agg(F.count(F.lit(1)), F.sum("capacity"), F.sum("load")).collect()[0]
    assert tuple(a) == tuple(b)
    assert per_type.filter(F.col("utilization") > 1).count() == 0


def test_hot_consignment_split_into_shards(spark, sf001):
    # A small split size forces the largest consignment to be dealt into shards.
    out = packing.hot_consignment_split_packing(spark, sf001, max_group=50).collect()
    sizes = defaultdict(int)
    for r in out:
        sizes[r["consignment"]] += 1
    shards = defaultdict(list)
    for r in out:
        shards[(r["consignment"], r["shard"])].append(r)
    for (cons, shard), members in shards.items():
        n = sizes[cons]
        assert shard < max(1, -(-n // 50))
        members.sort(key=lambda r: (-r["weight"], r["parcel_id"]))
        loads = []
        for r in members:
            b = next((i for i, load in enumerate(loads) if load + r["weight"] <= 130), None)
            if b is None:
                loads.append(r["weight"])
                b = len(loads) - 1
            else:
                loads[b] += r["weight"]
            assert r["bin_no"] == b
    big = max(sizes, key=lambda c: sizes[c])
    assert len({s for (c, s) in shards if c == big}) == -(-sizes[big] // 50)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_offending_loadings_agree_with_audit(spark, which):
    d = data_dir(which)
    audit = loadings.loading_audit(spark, d).collect()[0]
    rows = loadings.offending_loadings(spark, d).collect()
    assert {r["reason"] for r in rows} <= {"unknown_parcel", "unknown_container", "repeated_scan", "moved_parcel"}
    unknown = {r["parcel_id"] for r in rows if r["reason"] == "unknown_parcel"}
    assert len(unknown) == audit["unknown_parcels"]
    assert len({r["loading_id"] for r in rows}) == len(rows)

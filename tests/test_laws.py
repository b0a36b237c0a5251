"""Laws the packing jobs promise, checked on the smallest data set and on the dirty copy."""

import math
from collections import defaultdict

import pytest

from cratewise.plans import feed, packing
from tests.conftest import data_dir


def naive_fit(weights, cap, strict):
    loads, out = [], []
    for w in weights:
        for b, load in enumerate(loads):
            if (load + w < cap) if strict else (load + w <= cap):
                loads[b] += w
                out.append((b, 0))
                break
        else:
            loads.append(w)
            out.append((len(loads) - 1, 0))
    counts = defaultdict(int)
    result = []
    for b, _ in out:
        result.append((b, counts[b]))
        counts[b] += 1
    return result


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_first_fit_depot_follows_rule(spark, which):
    rows = packing.first_fit_depot_packing(spark, data_dir(which)).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r["depot_code"], r["shard"])].append(r)
    for members in groups.values():
        members.sort(key=lambda r: (r["order_key"], r["parcel_id"]))
        want = naive_fit([r["weight"] for r in members], 130, True)
        assert [(r["bin_no"], r["slot"]) for r in members] == want


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_depot_crate_ffd_follows_rule(spark, which):
    rows = packing.depot_crate_ffd(spark, data_dir(which)).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["depot_code"]].append(r)
    for members in groups.values():
        members.sort(key=lambda r: (-r["weight"], r["parcel_id"]))
        want = naive_fit([r["weight"] for r in members], members[0]["capacity"], False)
        assert [(r["bin_no"], r["slot"]) for r in members] == want


@pytest.mark.parametrize("job", [packing.iterative_parcel_packing, packing.iterative_depot_packing])
def test_iterative_laws(spark, job):
    d = data_dir("odd")
    rows = job(spark, d).collect()
    n_items = feed.parcel_items(spark, d, columns=()).count()
    assert len(rows) == n_items == len({r["parcel_id"] for r in rows})
    bins = defaultdict(list)
    for r in rows:
        bins[(r.asDict().get("depot_code"), r["round"], r["shard"], r["bin_no"])].append(r["weight"])
    for (_, rnd, _, _), weights in bins.items():
        threshold = max(0, 90 - 5 * (rnd - 1))
        assert 100 * sum(weights) >= threshold * 130
        if len(weights) >= 2:
            assert sum(weights) < 130


def test_approximate_figures_within_bounds(spark, sf01):
    items = feed.parcel_items(spark, sf01).collect()
    by_depot = defaultdict(list)
    cons = defaultdict(set)
    for r in items:
        by_depot[r["depot_code"]].append(r["weight"])
        if r["consignment"] is not None:
            cons[r["depot_code"]].add(r["consignment"])
    for r in feed.approx_weight_quantiles_by_depot(spark, sf01).collect():
        ws = sorted(by_depot[r["depot_code"]])
        n = len(ws)
        assert r["n_items"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, w in enumerate(ws) if w == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1
    for r in feed.approx_distinct_consignments_by_depot(spark, sf01).collect():
        exact = len(cons[r["depot_code"]])
        assert abs(r["approx_consignments"] - exact) <= 0.05 * exact + 1e-9


def test_shard_balance(spark, sf01):
    rows = feed.shard_balance_report(spark, sf01).collect()
    assert len(rows) == 8
    assert all(0.11 <= r["share"] <= 0.14 for r in rows)

"""Spare containers sent to depots that lack room, checked against the rules of such a plan."""

import random
from collections import defaultdict

import pytest

from cratewise.operators.transfers import transfer_bins
from cratewise.plans import depots, feed, packing
from tests.conftest import data_dir


def check(items, spares, plan):
    """``items``: id to (group, weight); ``spares``: id to (home, capacity); ``plan``: id to (bin, home)."""
    assert plan.keys() == items.keys()
    sent, loads = defaultdict(set), defaultdict(int)
    for item, (found, home) in plan.items():
        if found is not None:
            assert home == spares[found][0] != items[item][0]
            sent[found].add(items[item][0])
            loads[found] += items[item][1]
    assert all(len(groups) == 1 for groups in sent.values())
    assert all(load <= spares[b][1] for b, load in loads.items())
    of_group = defaultdict(list)
    for b, (group,) in sent.items():
        of_group[group].append((spares[b][1], loads[b]))
    for item, (found, _) in plan.items():
        group, weight = items[item]
        if found is None:
            assert all(capacity < weight for b, (home, capacity) in spares.items() if b not in sent and home != group)
            assert all(capacity - load < weight for capacity, load in of_group[group])
    for bins in of_group.values():
        bins = sorted(bins, key=lambda b: b[1])[:200]  # if any two bins could be one, so could some of the emptiest
        assert all(a[1] + b[1] > min(a[0], b[0]) for i, a in enumerate(bins) for b in bins[:i])
    return len(sent)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_plan_keeps_its_rules(spark, which, tmp_path):
    folder, written = data_dir(which), str(tmp_path / "transfers")
    plan = {r["parcel_id"]: (r["container_id"], r["from_depot"]) for r in depots.stock_transfer_plan(spark, folder, written).collect()}
    packed = packing.depot_stock_packing(spark, folder).where("depot_code is not null").collect()
    used = {r["container_id"] for r in packed}
    items = {r["parcel_id"]: (r["depot_code"], r["weight"]) for r in packed if r["status"] == "unallocated"}
    spares = {r["container_id"]: (r["depot_code"], r["capacity"]) for r in feed.usable_containers(spark, folder).collect() if r["container_id"] not in used}
    assert check(items, spares, plan) == spark.read.parquet(written).count() > 0


def test_invented_groups(spark):
    draw = random.Random(2)
    for n_spares in (0, 1, 40, 200):
        items = {i: (draw.choice("abc"), draw.choice([0, 5, 30, 60, 100, 500])) for i in range(150)}
        spares = {b: (draw.choice("abcd"), draw.choice([20, 65, 130])) for b in range(n_spares)}
        found = transfer_bins(
            spark.createDataFrame([(g, i, w) for i, (g, w) in items.items()], "depot string, item_id long, weight long"),
            spark.createDataFrame([(g, b, c) for b, (g, c) in spares.items()], "depot string, bin_id long, capacity long"), "depot")
        check(items, spares, {r["item_id"]: (r["bin_id"], r["from_depot"]) for r in found.collect()})

"""Joining half-empty bins: every plan must be valid, and no two bins that stay may still fit together."""

import random
from collections import defaultdict

import pytest

from cratewise.operators.joining import join_bins
from cratewise.plans import repair
from tests.conftest import data_dir
from tests.oracle import duckdb_rows
from tests.test_depots import REPAIR, STOCK


def _check(rows):
    """Laws over ``(id, group, capacity, load, into, planned)`` rows."""
    groups = defaultdict(dict)
    for bin_id, group, *rest in rows:
        assert bin_id not in groups[group]
        groups[group][bin_id] = rest
    for bins in groups.values():
        received = defaultdict(int)
        for capacity, load, into, planned in bins.values():
            received[into] += load
        for bin_id, (capacity, load, into, planned) in bins.items():
            assert bins[into][2] == into and planned == received.get(bin_id, 0) <= capacity
            assert (into == bin_id) == (bin_id in received)
        staying = sorted((planned, capacity) for b, (capacity, _, into, planned) in bins.items() if into == b)
        for i, (load, capacity) in enumerate(staying):
            assert all(load + other > max(capacity, size) for other, size in staying[i + 1 :])


def test_plans_of_random_bins(spark):
    rng = random.Random(3)
    rows = []
    for group in range(60):
        top = rng.choice([3, 10, 200])
        for _ in range(rng.choice([1, 2, 5, 40, 300])):
            capacity = rng.choice([top, top + 1, 2 * top])
            rows.append((len(rows), group or None, capacity, rng.choice([0, 1, rng.randint(0, capacity)])))
    bins = spark.createDataFrame(rows, "bin_id long, depot int, capacity long, load long")
    found = join_bins(bins, ["depot"]).select("bin_id", "depot", "capacity", "load", "into_bin", "planned_load").collect()
    assert sorted((r[0], r[1], r[2], r[3]) for r in found) == sorted(rows)
    _check(map(tuple, found))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_consolidation_plan(spark, which):
    loads = defaultdict(int)
    held = set()
    for _, _, _, weight, container, *_ in duckdb_rows(data_dir(which), REPAIR):
        loads[container] += weight
        held.add(container)
    want = {c: (depot, capacity, loads[c]) for c, depot, capacity in duckdb_rows(data_dir(which), STOCK) if c in held and loads[c] <= capacity}
    found = repair.container_consolidation_plan(spark, data_dir(which)).collect()
    assert {r[0]: tuple(r[1:4]) for r in found} == want
    _check(map(tuple, found))

"""Daily dispatch, conveyor crates, repair plans and SQL packing against plain loops over the same tables."""

import datetime
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cratewise.functions.packers import register_packers
from cratewise.operators import next_fit
from cratewise.operators.dispatch import pack_daily
from cratewise.plans import depots, packing, repair
from cratewise.plans.feed import PACKABLE_PARCELS_CTE
from tests.conftest import data_dir
from tests.oracle import duckdb_rows

RECEIVED = f"""
WITH {PACKABLE_PARCELS_CTE}
SELECT depot_code, parcel_id, weight, received_at, CAST(timezone('UTC', received_at) AS DATE) FROM items
"""


def _by_depot(which):
    groups = defaultdict(list)
    for depot, *row in duckdb_rows(data_dir(which), RECEIVED):
        groups[depot].append(row)
    return groups


def _days(items, capacity=130):
    """Dispatch ``(id, weight, ready)`` day by day, one item at a time."""
    today, waiting, result = min(i[2] for i in items), [], []
    later = sorted(items, key=lambda i: i[2], reverse=True)
    while waiting or later:
        while later and later[-1][2] <= today:
            waiting.append(later.pop())
        bins = []
        for item in sorted(waiting, key=lambda i: (-i[1], i[0])):
            room = (b for b in bins if sum(i[1] for i in b) + item[1] <= capacity)
            found = next(room, None)
            if found is None:
                bins.append(found := [])
            found.append(item)
        waiting = []
        for no, b in enumerate(bins):
            load, oldest = sum(i[1] for i in b), min(i[2] for i in b)
            if 100 * load >= max(0, 90 - 5 * (today - oldest).days) * capacity:
                result += [(*item, today, no, slot, load) for slot, item in enumerate(b)]
            else:
                waiting += b
        today += datetime.timedelta(1)
    return result


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_daily_dispatch_equals_a_day_loop(spark, which):
    want = [
        (depot, *row) for depot, items in _by_depot(which).items()
        for row in _days([(i, w, day) for i, w, _, day in items])]
    got = depots.daily_dispatch_packing(spark, data_dir(which))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == sorted(want, key=lambda r: r[1])
    assert got.where(F.datediff("ship_day", "ready_day") > 18).isEmpty()


def test_dispatch_of_heavy_and_weightless_items_over_gaps(spark):
    day = datetime.date(2026, 3, 1)
    rows = [(None, i, w, day + datetime.timedelta(d)) for i, (w, d) in enumerate(
        [(0, 0), (200, 0), (130, 0), (0, 1), (60, 1), (60, 40), (0, 40), (131, 41), (5, 90)])]
    items = spark.createDataFrame(rows, "depot string, item_id long, weight long, ready_day date")
    got = pack_daily(items, 130, ["depot"]).drop("depot").collect()
    assert sorted(map(tuple, got)) == sorted(_days([r[1:] for r in rows]))


def _next_fit(weights, capacity=130):
    places, load, bin_no = [], None, -1
    for w in weights:
        if load is None or load + w > capacity:
            load, bin_no = 0, bin_no + 1
        load += w
        places.append(bin_no)
    return places


@pytest.mark.parametrize("block", [7, 100_000])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_conveyor_equals_one_pass(spark, which, block, monkeypatch):
    monkeypatch.setattr(next_fit, "BLOCK_ITEMS", block)
    want = []
    for depot, items in _by_depot(which).items():
        items.sort(key=lambda i: (i[2], i[0]))
        places = _next_fit([i[1] for i in items])
        loads, slots = defaultdict(int), defaultdict(int)
        for item, b in zip(items, places):
            loads[b] += item[1]
        for item, b in zip(items, places):
            want.append((depot, item[0], item[1], b, slots[b], loads[b], "oversize" if item[1] > 130 else "packed"))
            slots[b] += 1
    got = depots.conveyor_packing(spark, data_dir(which)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == sorted(want, key=lambda r: r[1])


def test_block_tables_follow_every_open_load():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.randint(1, 12)
        weights = np.array([rng.choice([0, 1, 2, 3, capacity, capacity + 1, capacity + 5]) for _ in range(rng.randint(1, 9))])
        opened, left = next_fit.block_table(weights, capacity)
        for load in range(capacity + 2):
            places = _next_fit([load, *weights.tolist()], capacity)
            last = sum(w for w, b in zip([load, *weights.tolist()], places) if b == places[-1])
            assert (opened[load], left[load]) == (places[-1], min(last, capacity + 1))
            assert next_fit.block_bins(weights, capacity, load, 1).tolist() == places[1:]


REPAIR = f"""
WITH {PACKABLE_PARCELS_CTE}, last AS (
  SELECT parcel_id, arg_max(struct_pack(c := container_id, at := loaded_at, id := loading_id), struct_pack(at := loaded_at, id := loading_id)) AS s
  FROM loadings GROUP BY parcel_id)
SELECT parcel_id, consignment, depot_code, weight, s.c, s.at, s.id FROM items LEFT JOIN last USING (parcel_id)
"""
STOCK = """
SELECT container_id, nullif(upper(trim(depot_code)), ''), capacity FROM containers WHERE in_service AND capacity > 0 ORDER BY container_id
"""


def _repair(which):
    items = duckdb_rows(data_dir(which), REPAIR)
    stock = duckdb_rows(data_dir(which), STOCK)
    room = {c: capacity for c, _, capacity in stock}
    partly = {i[1] for i in items if i[4] is not None and i[1] is not None}
    result, waiting = [], []
    for parcel, consignment, depot, weight, container, *_ in sorted((i for i in items if i[4] is not None), key=lambda i: i[5:]):
        if room.get(container, -1) >= weight:
            room[container] -= weight
            result.append((parcel, weight, "keep", container, container))
        else:
            waiting.append((parcel, weight, "move", container, depot))
    waiting += [(i[0], i[3], "add", None, i[2]) for i in items if i[4] is None and i[1] in partly]
    for parcel, weight, action, container, depot in sorted(waiting, key=lambda i: i[0]):
        to = next((c for c, of, _ in stock if of is not None and of == depot and room[c] >= weight), None)
        if to is not None:
            room[to] -= weight
        result.append((parcel, weight, action, container, to))
    return sorted(result)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_repair_plan_equals_one_pass_over_the_scans(spark, which):
    plan = repair.loading_repair_plan(spark, data_dir(which))
    assert sorted(map(tuple, plan.collect())) == _repair(which)


def test_worker_study_agrees_with_the_packers(spark, sf001):
    rows = {r["workers"]: r for r in packing.worker_count_study(spark, sf001).collect()}
    assert sorted(rows) == [4, 8, 16, 32, 64, 128]
    eight = packing.iterative_parcel_packing(spark, sf001).select("round", "shard", "bin_no").distinct().count()
    assert rows[8]["iterative_bins"] == eight
    for workers, r in rows.items():
        assert r["min_bins"] <= min(r["first_fit_bins"], r["iterative_bins"])
        assert r["first_fit_bins"] <= 2 * -(-r["total_weight"] // 130) + workers + r["n_items"]


def test_sql_packer_reports_wrong_arguments(spark):
    register_packers(spark)
    with pytest.raises(Exception, match="no column 'size'"):
        spark.sql("SELECT * FROM first_fit(TABLE(SELECT 1 AS weight), weight => 'size', capacity => 3)")
    rows = spark.sql("SELECT bin_no FROM first_fit(TABLE(SELECT 2 AS w UNION ALL SELECT 1), weight => 'w', capacity => 3, strict => false)")
    assert [r[0] for r in rows.collect()] == [0, 0]

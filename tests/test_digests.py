"""Comparing tables by digests, and the packing audit built on it, against plain loops."""

import random
from collections import Counter, defaultdict

from cratewise.operators import validate_packing
from cratewise.operators.digests import differing_rows

SCHEMA = "item_id long, weight long"


def test_only_groups_that_differ_are_compared(spark):
    rows = [(i, i % 7) for i in range(5000)]
    changed = [(i, w + (i == 77)) for i, w in reversed(rows)]
    left, right = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(changed, SCHEMA).repartition(5)
    found = differing_rows(left, right, "item_id", groups=500)
    near, other = found.left.collect(), found.right.collect()
    assert (77, 0) in near and (77, 1) in other
    assert len(near) == len(other) < 100
    assert found.equal_rows.first()[0] == 5000 - len(near)
    same = differing_rows(left, spark.createDataFrame(rows[::-1], SCHEMA), "item_id")
    assert same.left.isEmpty() and same.right.isEmpty() and same.equal_rows.first()[0] == 5000


def test_repeated_rows_and_null_ids_are_never_taken_for_equal(spark):
    once, thrice = [(1, 5)], [(1, 5)] * 3
    found = differing_rows(spark.createDataFrame(once, SCHEMA), spark.createDataFrame(thrice, SCHEMA), "item_id")
    assert found.left.count() == 1 and found.right.count() == 3
    null = spark.createDataFrame([(None, 5)], SCHEMA)
    found = differing_rows(null, null, "item_id")
    assert found.left.count() == found.right.count() == 1
    empty = spark.createDataFrame([], SCHEMA)
    assert differing_rows(empty, empty, "item_id").equal_rows.first()[0] == 0


def _counts(items, packing, capacity):
    times, loads = Counter(i for i, _, _ in packing), defaultdict(list)
    for _, weight, number in packing:
        loads[number].append(weight or 0)
    return {
        "n_items": len(items), "n_assigned": len(packing),
        "missing": sum(i not in times for i in items), "repeated": sum(n > 1 for n in times.values()), "unknown": sum(i not in items for i in times),
        "wrong_weight": sum(i in items and items[i] != w for i, w, _ in packing),
        "overfull": sum(len(ws) > 1 and sum(ws) > capacity for ws in loads.values()),
    }


def test_audit_of_damaged_packings_equals_a_plain_loop(spark):
    draw = random.Random(8)
    for faults in (0, 1, 30, 2000):
        items = {i: draw.randint(0, 50) for i in range(2000)}
        packing = [(i, w, i // 2) for i, w in items.items()]
        for _ in range(faults):  # damage made up for the test
            k = draw.randrange(len(packing))
            i, w, b = packing[k]
            packing[k] = draw.choice([(i, (w or 0) + 1, b), (i + 5000, w, b), (i, w, b + 1), (i, None, b), packing[draw.randrange(len(packing))]])
        got = validate_packing(
            spark.createDataFrame(list(items.items()), SCHEMA), spark.createDataFrame(packing, SCHEMA + ", bin_no long"), 100, bin_key=["bin_no"])
        assert got.first().asDict() == _counts(items, packing, 100)

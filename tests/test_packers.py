"""Packing operators on small hand-made inputs and against brute-force packings."""

import random

import pytest
from pyspark.sql import functions as F

from cratewise.operators import (
    chunk_items,
    lower_bound,
    pack_chunked,
    pack_first_fit,
    pack_first_fit_decreasing,
    pack_fixed_bins,
    pack_iterative,
    packing_report,
    shard_items,
    validate_packing,
)
from cratewise.sources import items_from_table, read_table


def naive_first_fit(weights, capacity, strict):
    loads, out = [], []
    for w in weights:
        for b, load in enumerate(loads):
            if (load + w < capacity) if strict else (load + w <= capacity):
                loads[b] += w
                out.append(b)
                break
        else:
            loads.append(w)
            out.append(len(loads) - 1)
    return out


def items_df(spark, weights, key=None):
    rows = [(key, i, w) for i, w in enumerate(weights)]
    return spark.createDataFrame(rows, "g string, item_id long, weight long")


def bins_of(df, order_col="item_id"):
    rows = sorted(df.collect(), key=lambda r: r[order_col])
    groups = {}
    for r in sorted(rows, key=lambda r: (r["bin_no"], r["slot"])):
        groups.setdefault(r["bin_no"], []).append(r["weight"])
    return [groups[b] for b in sorted(groups)]


EDGE_CASES = [
    # weights, capacity, strict first fit, inclusive first fit, first fit decreasing
    ([65, 65], 130, [[65], [65]], [[65, 65]], [[65, 65]]),
    ([130, 10], 130, [[130], [10]], [[130], [10]], [[130], [10]]),
    ([150, 10], 130, [[150], [10]], [[150], [10]], [[150], [10]]),
    ([50, 70, 30, 20], 100, [[50, 30], [70, 20]], [[50, 30, 20], [70]], [[70, 30], [50, 20]]),
    ([40, 40, 60, 60], 100, [[40, 40], [60], [60]], [[40, 40], [60], [60]], [[60, 40], [60, 40]]),
    ([40, 40, 30, 30, 30, 30], 100, [[40, 40], [30, 30, 30], [30]], [[40, 40], [30, 30, 30], [30]], [[40, 40], [30, 30, 30], [30]]),
    ([0, 100, 0], 100, [[0, 0], [100]], [[0, 100, 0]], [[100, 0, 0]]),
]


@pytest.mark.parametrize("weights,cap,strict_bins,incl_bins,ffd_bins", EDGE_CASES)
def test_edge_cases(spark, weights, cap, strict_bins, incl_bins, ffd_bins):
    it = items_df(spark, weights)
    # The rule itself, applied in input order, against the expected bins.
    for strict, want in ((True, strict_bins), (False, incl_bins)):
        got = naive_first_fit(weights, cap, strict)
        grouped = {}
        for w, b in zip(weights, got):
            grouped.setdefault(b, []).append(w)
        assert [grouped[b] for b in sorted(grouped)] == want
    for small in (0, 1000):
        out = pack_first_fit_decreasing(it, cap, [], small_group_rows=small)
        assert bins_of(out) == ffd_bins
        keyed = pack_first_fit_decreasing(items_df(spark, weights, "a"), cap, ["g"], small_group_rows=small)
        assert bins_of(keyed) == ffd_bins


def test_one_shard_first_fit_follows_salt_order(spark):
    random.seed(3)
    weights = [random.randint(0, 140) for _ in range(300)]
    it = items_df(spark, weights)
    out = pack_first_fit(it, 130, num_shards=1, seed=42).collect()
    ordered = sorted(out, key=lambda r: (r["order_key"], r["item_id"]))
    want = naive_first_fit([r["weight"] for r in ordered], 130, True)
    assert [r["bin_no"] for r in ordered] == want


def test_ffd_paths_agree_with_brute_force(spark, sf001):
    part = read_table(spark, sf001, "part")
    items = items_from_table(part, "p_partkey", "p_size", ["p_brand"])
    direct = pack_first_fit_decreasing(items, 60, ["p_brand"], small_group_rows=10**9).collect()
    hist = pack_first_fit_decreasing(items, 60, ["p_brand"], small_group_rows=0).collect()
    a = {r["item_id"]: (r["bin_no"], r["slot"], r["load"], r["status"]) for r in direct}
    b = {r["item_id"]: (r["bin_no"], r["slot"], r["load"], r["status"]) for r in hist}
    assert a == b
    by_brand = {}
    for r in items.collect():
        by_brand.setdefault(r["p_brand"], []).append((r["item_id"], r["weight"]))
    for brand, rows in by_brand.items():
        rows.sort(key=lambda t: (-t[1], t[0]))
        bins = naive_first_fit([w for _, w in rows], 60, False)
        for (item_id, _), bn in zip(rows, bins):
            assert a[item_id][0] == bn


def test_iterative_rounds_match_hand_values(spark):
    # One item of each weight is accepted in the round whose threshold it meets.
    for weight, round_no in ((117, 1), (116, 2), (7, 18), (6, 19)):
        out = pack_iterative(items_df(spark, [weight]), 130).collect()
        assert [r["round"] for r in out] == [round_no]


def test_iterative_part_rounds(spark, sf001):
    part = read_table(spark, sf001, "part")
    items = items_from_table(part, "p_partkey", "p_size")
    for finish in (0, 10**6):
        out = pack_iterative(items, 130, local_finish_rows=finish)
        rounds = {
            r["round"]: (r["n"], r["b"])
            for r in out.groupBy("round")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("shard", "bin_no").alias("b"))
            .collect()
        }
        assert rounds == {1: (166, 30), 2: (7, 2), 3: (15, 3), 5: (4, 1), 7: (4, 1), 15: (2, 1), 16: (1, 1), 19: (1, 1)}


def test_fixed_bins(spark):
    stock = spark.createDataFrame([("a", 0, 50), ("a", 1, 100)], "g string, bin_id long, capacity long")
    items = items_df(spark, [60, 50, 45, 40], "a")
    out = {r["item_id"]: (r["bin_id"], r["status"]) for r in pack_fixed_bins(items, stock, ["g"]).collect()}
    assert out == {0: (1, "packed"), 1: (0, "packed"), 2: (None, "unallocated"), 3: (1, "packed")}
    no_stock = items_df(spark, [5], "b")
    assert [r["status"] for r in pack_fixed_bins(no_stock, stock, ["g"]).collect()] == ["unallocated"]


def test_chunks_keep_partial(spark):
    it = items_df(spark, [1, 2, 3, 4, 5, 6, 7])
    sizes = sorted(r["n"] for r in chunk_items(it, 5).groupBy("chunk_id").agg(F.count(F.lit(1)).alias("n")).collect())
    assert sizes == [2, 5]
    assert chunk_items(it, 5, drop_partial=True).count() == 5


def test_chunked_packing_matches_naive(spark):
    random.seed(5)
    weights = [random.randint(0, 100) for _ in range(53)]
    out = {r["item_id"]: r["bin_no"] for r in pack_chunked(items_df(spark, weights), 100, 5).collect()}
    for start in range(0, len(weights), 5):
        rooms = [100] * 5
        for i in range(start, min(start + 5, len(weights))):
            w = weights[i]
            b = next((j for j, r in enumerate(rooms) if r >= w), None)
            if b is not None:
                rooms[b] -= w
            assert out[i] == b


def test_lower_bound_examples(spark):
    lb = lower_bound(items_df(spark, [60, 60, 60]), 100).collect()[0]
    assert (round(lb["fractional_bins"], 6), lb["min_bins"]) == (1.8, 2)
    lb = lower_bound(items_df(spark, [350, 10]), 100).collect()[0]
    assert (round(lb["fractional_bins"], 6), lb["min_bins"]) == (3.6, 2)


def test_packing_report_full_bins(spark):
    bins = spark.createDataFrame([(100, 100, False), (100, 100, False)], "load long, capacity long, oversize boolean")
    assert packing_report(bins).collect()[0]["efficiency"] == 100.0


def test_empty_input_gives_empty_output(spark):
    empty = spark.createDataFrame([], "g string, item_id long, weight long")
    assert pack_first_fit_decreasing(empty, 130, ["g"]).count() == 0
    assert pack_first_fit(empty, 130, ["g"]).count() == 0


def test_invalid_weights_raise(spark):
    bad = spark.createDataFrame([(1, 1.5)], "id long, w double")
    with pytest.raises(Exception):
        items_from_table(bad, "id", "w", invalid="error").collect()


def test_validation_flags_damage(spark):
    items = items_df(spark, [60, 60, 60])
    # A packing damaged on purpose for the test: a missing, a repeated, an unknown item and an overfull bin.
    damaged = spark.createDataFrame(
        [(0, 60, 0), (1, 60, 0), (1, 60, 1), (7, 5, 2)], "item_id long, weight long, bin_no int"
    )
    row = validate_packing(items, damaged, 100, bin_key=["bin_no"]).collect()[0]
    assert (row["missing"], row["repeated"], row["unknown"], row["overfull"]) == (1, 1, 1, 1)


def test_shards_are_reproducible(spark):
    it = items_df(spark, list(range(3)))
    got = {r["item_id"]: (r["salt"], r["shard"]) for r in shard_items(it).collect()}
    assert got == {0: (1650687913, 1), 1: (794974939, 3), 2: (251622353, 1)}


def test_first_fit_user_order(spark):
    weights = [50, 70, 30, 20]
    it = items_df(spark, weights).withColumn("arrival", F.col("item_id"))
    out = pack_first_fit(it, 100, num_shards=1, strict=False, order_by=["arrival"]).collect()
    got = {r["item_id"]: r["bin_no"] for r in out}
    assert [got[i] for i in range(4)] == [0, 1, 0, 0]

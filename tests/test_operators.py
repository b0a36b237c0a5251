"""Small relational operators: generation, stock, acceptance, unnesting, leftovers and manifests."""

from pyspark.sql import functions as F

from cratewise.operators import fixed
from cratewise.operators import (
    accept_bins,
    bin_manifest,
    bin_summary,
    explode_bins,
    pack_first_fit,
    residual_items,
    round_report,
    total_weight,
    unallocated_items,
)
from cratewise.sources import generate_items, uniform_bins


def test_generated_weights_are_reproducible(spark):
    items = generate_items(spark, 100, 1, 130, seed=42)
    rows = sorted(items.collect(), key=lambda r: r["item_id"])
    assert [r["weight"] for r in rows[:5]] == [70, 113, 115, 44, 62]
    assert sum(r["weight"] for r in rows) == 6587
    again = generate_items(spark, 100, 1, 130, seed=42, num_partitions=7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_uniform_bins_per_group(spark):
    groups = spark.createDataFrame([("a", 100), ("b", 130)], "g string, cap long")
    stock = uniform_bins(groups, 5, "cap").collect()
    assert len(stock) == 10
    assert {(r["g"], r["bin_no"], r["capacity"]) for r in stock if r["g"] == "b"} == {("b", i, 130) for i in range(5)}


def test_accept_explode_and_residual_compose(spark):
    items = generate_items(spark, 300, 0, 100, seed=7)
    packed = pack_first_fit(items, 130, num_shards=3)
    bins = bin_summary(packed, ["shard", "bin_no"])
    kept = accept_bins(bins, 90)
    assert kept.filter(F.col("load") * 100 < 90 * F.col("capacity")).count() == 0
    inside = explode_bins(kept, ["shard", "bin_no"])
    left = residual_items(items, inside.select("item_id"))
    assert inside.count() + left.count() == 300
    assert inside.join(left, "item_id").count() == 0
    totals = total_weight(items).collect()[0]
    assert totals["n_items"] == 300


def test_manifest_lines(spark):
    rows = [(0, 0, 1, 60), (0, 1, 2, 40), (1, 0, 3, 130)]
    packed = spark.createDataFrame(rows, "bin_no int, slot int, item_id long, weight long").withColumn(
        "capacity", F.lit(130).cast("long")
    )
    lines = {r["bin_no"]: r["line"] for r in bin_manifest(bin_summary(packed, ["bin_no"]), ["bin_no"]).collect()}
    assert lines == {0: "Bin(sum=100, items=[60, 40])", 1: "Bin(sum=130, items=[130])"}


def test_unallocated_and_round_report(spark):
    assignments = spark.createDataFrame(
        [(1, 1, 0, 0, 60, "packed"), (2, 1, 0, 0, 60, "packed"), (3, 2, 1, 0, 10, "packed"), (4, None, None, None, 5, "unallocated")],
        "item_id long, round int, shard int, bin_no int, weight long, status string",
    )
    assert [r["item_id"] for r in unallocated_items(assignments).collect()] == [4]
    report = {r["round"]: r for r in round_report(assignments.filter(F.col("round").isNotNull())).collect()}
    assert report[1]["threshold_pct"] == 90 and report[1]["items_kept"] == 2 and report[1]["items_left"] == 1
    assert report[2]["threshold_pct"] == 85 and report[2]["items_left"] == 0


def test_null_keys_form_one_group(spark):
    from cratewise.operators import chunk_items, residual_items

    items = spark.createDataFrame([(k, i, 1) for k in (None, "a") for i in range(5)], "k string, item_id long, weight long")
    whole = chunk_items(items, 2, ["k"], drop_partial=True)
    assert whole.groupBy("k").count().collect() and whole.count() == 8
    left = residual_items(items, items.filter("item_id < 3"), ["k"])
    assert left.count() == 4


def test_large_ids_beside_nulls_stay_exact(spark):
    from cratewise.operators.scans import grouped_scan

    big = 9007199254740995
    df = spark.createDataFrame([(1, big), (1, None)], "k int, item_id long")
    got = grouped_scan(df, ["k"], ["item_id"], lambda pdf: pdf, df.schema).filter("item_id is not null").first()
    assert got.item_id == big


def test_a_large_group_reaches_its_task_in_blocks(spark):
    """The task that packs a group gets sorted blocks of rows, so it has few rows to sort itself."""
    from cratewise.operators.scans import _in_blocks

    df = spark.range(50_000).selectExpr("cast(null as string) as k", "id as item_id")
    assert _in_blocks(df, ["k"], ["item_id"]).count() < 100


def test_rounds_go_on_from_a_first_round(spark):
    from cratewise.operators.first_fit import pack_first_fit
    from cratewise.operators.iterative import pack_iterative

    items = spark.range(300).selectExpr("id as item_id", "id * 37 % 120 as weight")
    first = pack_first_fit(items, 130, num_shards=2)
    got, alone = (pack_iterative(items, 130, num_shards=2, first_round=x) for x in (first, None))
    assert sorted(got.collect()) == sorted(alone.collect())


def test_a_groups_task_gets_each_value_of_an_item_once(spark, monkeypatch):
    """Copies of columns that only sort the items don't travel to the task that packs their group."""
    sent = []
    monkeypatch.setattr(fixed, "grouped_stream", lambda df, keys, order, start, schema, only_order=(): sent.extend(df.drop(*only_order).columns))
    items = spark.createDataFrame([("a", 1, 5)], "depot string, item_id long, weight long")
    fixed.pack_fixed_bins(items, spark.createDataFrame([("a", 7, 9)], "depot string, bin_id long, capacity long"), ["depot"])
    assert sent == ["depot", "_kind", "item_id", "weight"]

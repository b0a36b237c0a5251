"""Results do not depend on Arrow batch size, shuffle partitions or input order."""

from pyspark.sql import functions as F

from cratewise.operators import chunk_items, pack_first_fit, pack_first_fit_decreasing, pack_iterative
from cratewise.plans import packing
from cratewise.sources import items_from_table, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple(str(x) for x in r))


def _jobs(spark, d):
    part = read_table(spark, d, "part")
    items = items_from_table(part, "p_partkey", "p_size", ["p_brand"])
    shuffled = items.orderBy(F.rand(11))
    return {
        "ffd_direct": _rows(pack_first_fit_decreasing(shuffled, 90, ["p_brand"], small_group_rows=10**9)),
        "ffd_hist": _rows(pack_first_fit_decreasing(shuffled, 90, ["p_brand"], small_group_rows=0)),
        "ffd_global": _rows(pack_first_fit_decreasing(shuffled.drop("p_brand"), 90, [])),
        "first_fit": _rows(pack_first_fit(shuffled, 130, ["p_brand"], num_shards=3)),
        "chunks": _rows(chunk_items(shuffled, 5)),
        "iterative": _rows(pack_iterative(shuffled.drop("p_brand"), 130, local_finish_rows=0)),
        "stock": _rows(packing.depot_stock_packing(spark, d)),
    }


def test_layout_independence(spark, sf001):
    base = _jobs(spark, sf001)
    old_batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        small = _jobs(spark, sf001)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old_batch)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    for name in base:
        assert base[name] == small[name], name
    assert base["ffd_direct"] == base["ffd_hist"]

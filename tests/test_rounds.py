"""The multi-round packer gives the same rows whether its rounds run as Spark jobs or within one task."""

import pytest

from cratewise.operators import pack_iterative
from cratewise.plans.feed import parcel_items
from tests.conftest import data_dir


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_rounds_in_jobs_and_in_one_task_agree(spark, size):
    items = parcel_items(spark, data_dir(size), columns=()).selectExpr("parcel_id as item_id", "weight")
    jobs = pack_iterative(items, 130, local_finish_rows=0)
    task = pack_iterative(items, 130, local_finish_rows=10**9)
    assert jobs.count() == task.count() == items.count()
    assert jobs.exceptAll(task.select(*jobs.columns)).isEmpty()

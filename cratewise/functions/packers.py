"""Packers as SQL table functions, for analysts who write no Python.

``register_packers(spark)`` makes ``first_fit`` known to a session.  It takes any table, and grouping, order
and capacity are given in the statement::

    SELECT depot, bin_no, count(*) AS parcels, sum(weight) AS load
    FROM first_fit(TABLE(parcels) PARTITION BY depot ORDER BY parcel_id, weight => 'weight', capacity => 130)
    GROUP BY depot, bin_no
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import AnalyzeArgument, AnalyzeResult

from cratewise.operators.kernels import FirstFitter


class FirstFit:
    """Adds ``bin_no`` and ``slot`` to every row of a table, by first fit in the order given.

    Rows of one partition share bins, and one task packs them as they stream past.  The weight column must hold whole
    numbers that are not negative or null.  By default a bin is never filled to the brim by several items
    (``load + weight < capacity``); ``strict => false`` allows it.
    """

    ROWS = 4096  # placed together

    def __init__(self):
        self.fitter, self.waiting = None, []

    @staticmethod
    def analyze(
        items: AnalyzeArgument, weight: AnalyzeArgument, capacity: AnalyzeArgument, strict: AnalyzeArgument | None = None
    ) -> AnalyzeResult:
        if not items.isTable:
            raise ValueError("first_fit needs a table: first_fit(TABLE(items) PARTITION BY ..., ...)")
        if weight.value not in items.dataType.names:
            raise ValueError(f"first_fit: the table has no column {weight.value!r}")
        return AnalyzeResult(T.StructType(list(items.dataType.fields)).add("bin_no", T.IntegerType()).add("slot", T.IntegerType()))

    def eval(self, items: Row, weight: str, capacity: int, strict: bool = True) -> Iterator[tuple]:
        if self.fitter is None:
            self.fitter, self.weight = FirstFitter(capacity, strict), items.__fields__.index(weight)
        self.waiting.append(items)
        if len(self.waiting) == self.ROWS:
            yield from self.terminate()

    def terminate(self) -> Iterator[tuple]:
        """Place the rows that wait."""
        if self.waiting:
            bins, slots = self.fitter.place([row[self.weight] for row in self.waiting])
            for row, bin_no, slot in zip(self.waiting, bins.tolist(), slots.tolist()):
                yield *row, bin_no, slot
            self.waiting = []


def register_packers(spark: SparkSession) -> None:
    """Make the packers available to ``spark.sql`` in this session."""
    from pyspark.sql.functions import udtf

    spark.udtf.register("first_fit", udtf(FirstFit))

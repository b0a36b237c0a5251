"""Tables written per micro-batch, for exactly-once streaming jobs.

A streaming job's ``foreachBatch`` function writes each of its outputs to a new
folder inside ``<root>/<table>/batch_id=<k>``.  Spark replays a micro-batch
whose offsets were not committed; the replay writes another folder there, and
readers take the last finished one, so every batch counts exactly once.  A
job's state (current records, bin loads, placements) is the set of its earlier
batches, read "as of" the batch being processed, and merged on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cratewise.session import finished_attempts, new_attempt


class BatchTables:
    """Batch-partitioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.parquet(new_attempt(self.spark, f"{self.path(table)}/batch_id={int(batch_id)}"))

    def _finished(self, pattern: str) -> list[tuple[int, str]]:
        """Finished folders named ``<name>=<number>`` as (number, path), ascending."""
        found = finished_attempts(self.spark, pattern)
        return sorted((int(name.split("=")[1]), path) for name, path in found.items())

    def read(self, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Rows of all batches (or of batches before ``before``), with a ``batch_id`` column.

        When a snapshot of the table exists, its rows stand for every batch
        it covers and only later batch folders are read.
        """
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        reader = self.spark.read.schema(full)
        snapshots = [s for s in self._finished(f"{self.path(table)}_snapshot/upto=*") if before is None or s[0] <= before]
        start, parts = 0, []
        if snapshots:
            start, path = snapshots[-1]
            parts.append(reader.parquet(path))
        batches = self._finished(f"{self.path(table)}/batch_id=*")
        paths = [path for k, path in batches if k >= start and (before is None or k < before)]
        if paths:
            parts.append(self.spark.read.schema(full).option("basePath", self.path(table)).parquet(*paths))
        if not parts:
            return self.spark.createDataFrame([], full)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def compact(self, table: str, schema: T.StructType, upto: int, merge) -> None:
        """Write a snapshot standing for batches before ``upto``.

        ``merge(df)`` folds rows into the state they represent (latest record
        per key, or summed deltas) and must keep ``schema`` plus ``batch_id``;
        merging a snapshot with later batches must give the same state as
        merging all batches.
        """
        merged = merge(self.read(table, schema, before=upto))
        merged.write.parquet(new_attempt(self.spark, f"{self.path(table)}_snapshot/upto={int(upto)}"))

"""Typed readers for the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its explicit schema.

    Columns are pruned and filters pushed into the Parquet scan by Catalyst, so
    callers should select only what they need right after reading.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one table as a stream of arriving files, with its explicit schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path) or "."
    return reader.parquet(path)


def with_arrival(stream: DataFrame) -> DataFrame:
    """Add ``file_time`` and ``file_name`` to a stream of files: the order in which they arrived."""
    file = F.col("_metadata")
    return stream.select("*", file.file_modification_time.alias("file_time"), file.file_path.alias("file_name"))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over all cores when the source yields fewer partitions than that.

    Per-row work right after a scan runs one task per input split; a source
    with few, large splits would leave most cores idle.  Inputs that already
    have enough partitions are returned unchanged, so no shuffle is added.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df

"""Reading document tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.session import fresh_work_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    The planner also knows the size of a table that was read from files, so it
    broadcasts it only when it is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: str | Column) -> Column:
    """Number of words in a text as bigint; null counts as no text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def held_out(id_col: str) -> Column:
    """Whether a document belongs to the quarter held out from learning; a null id does not."""
    quarter = F.crc32(F.col(id_col).cast("string").cast("binary")) % 4
    return F.coalesce(quarter == 2, F.lit(False))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of rows sorted by the first one, cut so that no value of it is split.

    Columns must be numeric and without nulls.
    """
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if waiting:
            columns = tuple(np.concatenate(x) for x in zip(waiting, columns))
        last = np.searchsorted(columns[0], columns[0][-1])
        if last:
            yield tuple(c[:last] for c in columns)
        waiting = tuple(c[last:] for c in columns)
    if waiting:
        yield waiting

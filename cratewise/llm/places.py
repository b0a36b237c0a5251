"""Filter the rows of stored tables where they lie.

Deciding which documents stay needs only narrow rows, but a join would move all texts to apply the
decision.  Instead the chosen rows are listed by the file that holds them and their place in it, and each task
reads the lists of its own files.  No text leaves its task, and no list is sent to all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.llm.tables import stored
from cratewise.session import fresh_work_dir


def with_scheme(spark: SparkSession, path: str) -> str:
    """The same path with the scheme of the file system that Spark would use for it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return found.replace("file:/", "file:///", 1) if found.startswith("file:/") and not found.startswith("file://") else found


def in_files(docs: DataFrame) -> DataFrame:
    """``docs`` if its rows come straight from files, otherwise a stored copy."""
    try:
        docs.select(*place())
    except AnalysisException:
        return stored(docs, "documents")
    return docs


def place() -> list[Column]:
    """Where a row of a table in files lies: a number for its ``file`` and its ``row`` there."""
    return [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


class _Lists:
    """Looks rows up in written lists; remembers the list of the file read last."""

    def __init__(self, folder: str):
        self.folder, self.file, self.rows = folder, None, None

    def of(self, file: int) -> np.ndarray:
        if file != self.file:
            store, root = fs.FileSystem.from_uri(self.folder)
            parts = store.get_file_info(fs.FileSelector(f"{root}/file={file}", allow_not_found=True))
            names = [p.path for p in parts if p.path.endswith(".parquet")]
            lists = [pq.ParquetFile(store.open_input_file(n)).read()["row"].to_numpy() for n in names]
            self.file, self.rows = file, np.concatenate(lists) if lists else np.zeros(0, np.int64)
        return self.rows

    def __call__(self, files: pa.Array, rows: pa.Array) -> pa.Array:
        files, rows = files.to_numpy(), rows.to_numpy()
        found = np.zeros(len(rows), bool)
        for file in np.unique(files).tolist():
            found[files == file] = np.isin(rows[files == file], self.of(file))
        return pa.array(found)


def listed(rows: DataFrame, name: str) -> Column:
    """Write a list of ``(file, row)`` and return the condition that a row of a table in files is on it."""
    spark = rows.sparkSession
    folder = fresh_work_dir(spark, name)
    rows.select("file", "row").repartition("file").write.partitionBy("file").parquet(folder)
    lists = _Lists(with_scheme(spark, folder))

    @F.arrow_udf("boolean")
    def look_up(files: pa.Array, rows: pa.Array) -> pa.Array:
        return lists(files, rows)

    return look_up(*place())

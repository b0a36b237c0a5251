"""Session helpers: where jobs may write intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local-mode
    session without the setting gets a fresh folder under the system temp
    directory, and that folder is then registered as the session's checkpoint
    directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running packing jobs"
        )
    root = tempfile.mkdtemp(prefix="cratewise-ckpt-")
    sc.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the checkpoint root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


def new_attempt(spark: SparkSession, path: str) -> str:
    """A folder inside ``path`` that no earlier attempt at writing it has used."""
    return f"{path}/attempt-{len(_matching(spark, f'{path}/attempt-*')):06d}"


def finished_attempts(spark: SparkSession, pattern: str) -> dict[str, str]:
    """For each folder that matches ``pattern``, its last attempt that was written to the end.

    A job that is restarted writes a new attempt beside an unfinished one, so nothing is ever
    replaced or deleted.  Keys are folder names.
    """
    done = [os.path.dirname(p) for p in _matching(spark, f"{pattern}/attempt-*/_SUCCESS")]
    return {os.path.basename(os.path.dirname(p)): p for p in done}

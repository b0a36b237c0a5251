"""Placement functions reach Python workers that cannot import the package."""

import os
import subprocess
import sys
import tempfile

from tests.conftest import ROOT, data_dir

SCRIPT = """
import sys, tempfile
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", tempfile.mkdtemp()).getOrCreate())
from cratewise.plans import parts
print("bins", parts.part_brand_ffd(spark, {data!r}).select("p_brand", "bin_no").distinct().count())
"""


def test_jobs_run_without_the_package_on_worker_paths():
    workdir = tempfile.mkdtemp(prefix="elsewhere-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    code = SCRIPT.format(root=ROOT, data=data_dir("sf0.001"))
    out = subprocess.run([sys.executable, "-c", code], cwd=workdir, env=env, capture_output=True, text=True, timeout=600)
    assert "bins 48" in out.stdout, out.stderr[-2000:]

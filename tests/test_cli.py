"""The command-line runner writes a job's result."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile


def test_cli_runs_a_job(spark, data_dir):
    out = tempfile.mkdtemp(prefix="wikigraph-cli-") + "/top"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[2] pyspark-shell")
    subprocess.run([sys.executable, "-m", "wikigraph", "extraction.count_pages",
                    "--tables", f"{data_dir}/sf0.001", "--out", out], cwd=repo, env=env, check=True,
                   timeout=600, capture_output=True)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].n > 0

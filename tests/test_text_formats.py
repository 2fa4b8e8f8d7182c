"""Saved text formats: parsing, writing and round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from wikigraph.functions import lines as ln
from wikigraph.operators import rank as r
from wikigraph.sources import writers
from wikigraph.plans.saved_files import link_line_problems


def lines_df(spark, lines):
    return spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, line string")


def test_rank_text_is_shortest_round_trip(spark):
    df = spark.createDataFrame([(0.0375,), (3.75e-5,), (0.001,), (9.9e-4,), (1.0,), (0.1 + 0.2,)], "rank double")
    texts = [x.t for x in df.select(ln.rank_text(F.col("rank")).alias("t")).collect()]
    assert texts == ["0.0375", "3.75E-5", "0.001", "9.9E-4", "1.0", "0.30000000000000004"]


def test_link_line_checks(spark):
    bad = link_line_problems(lines_df(spark, ["A\tB", "B", "", "\tB", "A\tB\tC", "A\t", "A\tB\r", "A \tB"]))
    assert [(x.line_no, x.reason) for x in bad.orderBy("line_no").collect()] == [
        (3, "blank"), (4, "empty_source"), (5, "extra_fields"), (6, "empty_target"), (7, "control_char"),
        (8, "padded")]


def test_single_file_keeps_order(spark):
    out = tempfile.mkdtemp(prefix="wikigraph-single-")
    df = spark.range(0, 5000).select(F.format_string("line-%05d", "id").alias("line")).repartition(7)
    writers.write_lines(df.orderBy("line"), f"{out}/one", single_file=True)
    files = [f for f in os.listdir(f"{out}/one") if f.startswith("part-")]
    assert len(files) == 1
    with open(f"{out}/one/{files[0]}") as fh:
        got = fh.read().split("\n")
    assert got[:-1] == [f"line-{i:05d}" for i in range(5000)] and got[-1] == ""

"""Framing jobs: cut raw dump text into page records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikigraph.sources import framing
from wikigraph.sources.tables import read_table


def frame_dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page records of the dump files stored as lines in ``dump_text``."""
    return framing.frame_dump_text(read_table(spark, tables_dir, "dump_text"))

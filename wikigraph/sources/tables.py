"""Input tables of the link-graph service, stored as Parquet under one folder.

``<tables_dir>/<name>.parquet`` for each of ``dump_records``, ``dump_text``,
``link_lines``, ``adjacency_lines``, ``rank_lines``, ``run_log`` and
``wiki_namespaces``.  Column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("dump_records", "dump_text", "link_lines", "adjacency_lines",
          "rank_lines", "run_log", "wiki_namespaces")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_records")

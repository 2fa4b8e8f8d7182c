"""Shared fixtures: one local Spark session and builders for small dumps."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from wikigraph.session import build_session

RECORD_SCHEMA = "record_id bigint, dump_name string, byte_offset bigint, fetched_at timestamp, xml string"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app_name="wikigraph-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wikigraph-test-ckpt-"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def page_xml(title: str, body: str | None) -> str:
    text = "" if body is None else f'<text xml:space="preserve">{body}</text>'
    return f"<page><title>{title}</title><revision>{text}</revision></page>"


def dump(spark: SparkSession, pages: list[tuple[str, str | None]], dump_name: str = "test-20260701-pages.xml"):
    """A dump_records DataFrame with one record per (title, body) page."""
    when = datetime.datetime(2026, 7, 1, 12, 0, 0)
    rows = [(i + 1, dump_name, i * 1000, when, page_xml(t, b)) for i, (t, b) in enumerate(pages)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def raw_dump(spark: SparkSession, xmls: list[str | None]):
    """A dump_records DataFrame holding the given raw record texts."""
    when = datetime.datetime(2026, 7, 1, 12, 0, 0)
    rows = [(i + 1, "test-20260701-pages.xml", i * 1000, when, x) for i, x in enumerate(xmls)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write DataFrames as ``<folder>/<name>.parquet`` tables and return the folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder

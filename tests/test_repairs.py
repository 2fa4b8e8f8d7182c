"""Behaviour at the edges: repeated calls on one table, carriage returns, close and extreme ranks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import dump, page_xml, raw_dump, write_tables
from wikigraph.functions.metadata import page_metadata
from wikigraph.operators.order import rank_order
from wikigraph.plans import extraction, saved_files, sketches


def test_merge_out_links_keeps_carriage_returns(spark, data_dir):
    rows = saved_files.merge_out_links(spark, f"{data_dir}/sf0.1").collect()
    assert any(link.endswith("\r") for r in rows for link in r.outlinks)


def test_close_ranks_keep_their_order(spark):
    rows = spark.createDataFrame([("A", 0.100000000000001), ("B", 0.100000000000002)], "title string, rank double")
    assert [r.title for r in rows.orderBy(*rank_order()).collect()] == ["B", "A"]


def test_census_does_not_depend_on_ansi_mode(spark, data_dir):
    found = []
    before = spark.conf.get("spark.sql.ansi.enabled")
    for mode in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", mode)
        found.append(sorted(map(tuple, extraction.dropped_link_census(spark, f"{data_dir}/sf0.01").collect())))
    spark.conf.set("spark.sql.ansi.enabled", before)
    assert found[0] == found[1]


def test_heavy_targets_of_a_dump_without_links(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path), dump_records=dump(spark, [("A", "no links")]))
    assert sketches.approx_heavy_link_targets(spark, tables).collect() == []


def test_revision_without_id_does_not_take_the_contributors(spark):
    xml = page_xml("A", "x").replace("<revision>", "<revision><contributor><id>7</id></contributor>")
    assert raw_dump(spark, [xml]).select(page_metadata(F.col("xml"))["rev_id"].alias("r")).first().r is None

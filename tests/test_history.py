"""The link graph and its ranks after every dump, and scores of the current snapshot.

All pages here are made up for the tests.
"""

from __future__ import annotations

import datetime
import random
import tempfile

import pytest

from tests.conftest import RECORD_SCHEMA, write_tables
from wikigraph.operators import hubs, rank
from wikigraph.plans import history


def record(i, dump_name, title, second, *links):
    """One record; ``second`` orders its revision among those of its title, None leaves it undated."""
    stamp = "" if second is None else f"<timestamp>2026-05-01T00:00:{second:02d}Z</timestamp>"
    body = " ".join(f"[[{x}]]" for x in links)
    return (i, dump_name, i, datetime.datetime(2026, 7, 1), f"<page><title>{title}</title><revision>{stamp}<text>{body}</text></revision></page>")


def tables(spark, rows):
    return write_tables(spark, tempfile.mkdtemp(prefix="wikigraph-tables-"), dump_records=spark.createDataFrame(rows, RECORD_SCHEMA))


DAYS = [datetime.date(2026, 7, d) for d in (1, 2, 3, 4)]


def test_pages_with_very_many_links_score_alike(spark, monkeypatch):
    pages = spark.createDataFrame([(t,) for t in "ABCDEF"], "title string")
    edges = spark.createDataFrame([(s, t) for s, to in {"A": "BCDEF", "B": "AC", "C": "A", "D": "A", "E": "AB", "F": "A"}.items() for t in to],
                                  "src string, dst string")
    whole = {row.title: (row.authority, row.hub) for row in hubs.hubs_and_authorities(pages, edges).collect()}
    for module in (hubs, rank):
        monkeypatch.setattr(module, "LIST_TARGETS", 2)
    assert hubs._stored(edges)[1].select("src").distinct().collect() == [("A",)]
    split = {row.title: (row.authority, row.hub) for row in hubs.hubs_and_authorities(pages, edges).collect()}
    assert split == {t: pytest.approx(scores, abs=1e-12) for t, scores in whole.items()}


def test_a_link_that_stays_is_one_row_per_span_of_dates(spark):
    dates = [datetime.date(2026, 7, 1) + datetime.timedelta(days=7 * i) for i in range(20)]
    rows = [("stays", datetime.date(1, 1, 1), None), ("ends", dates[2], dates[17]), ("between", dates[3] + datetime.timedelta(days=1), dates[4])]
    placed = history.by_span(spark.createDataFrame(rows, "name string, since date, until date"), dates, "since", "until")
    got = {(r.name, r.span): r.present for r in placed.collect()}
    assert got == {("stays", 0): 0xFFFF, ("stays", 1): 0b1111, ("ends", 0): 0xFFFC, ("ends", 1): 0b1}

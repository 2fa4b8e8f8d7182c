"""Title, body and link parsing rules on hand-made records."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import dump, raw_dump
from wikigraph.functions import wikitext as wt
from wikigraph.operators import extract

# Body text and the links it must yield, before red-link removal.
LINK_CASES = [
    ("[[B]]", ["B"]),
    ("[[New York]] [[New_York]]", ["New_York"]),
    ("[[B|x|y]]", ["B"]),
    ("[[Category:X]]", []),
    ("[[B#s]]", []),
    ("[[B|a: b]]", []),
    ("[[B|no #1]]", []),
    ("[[]] [[ ]] [[|x]] [[\t]]", []),
    ("[[\u00a0]]", ["\u00a0"]),
    ("[[ B ]]", ["_B_"]),
    ("[[B |x]]", ["B_"]),
    ("[[b]]", ["b"]),
    ("[[A/B]]", ["A/B"]),
    ("[[File:x|see [[B]] and [[C]]]]", ["C"]),
    ("[[[B]]]", ["[B"]),
    ("[[B]] [[C", ["B"]),
    ("[[B [[C]]", ["B_[[C"]),
    ("[[B|x\ny]]", ["B"]),
    ("[[AT&amp;T]]", ["AT&amp;T"]),
    ("[[O&#39;Neil]]", []),
    ("{{t|[[B]]}} &lt;nowiki&gt;[[C]]&lt;/nowiki&gt;", ["B", "C"]),
]


@pytest.mark.parametrize("body,expected", LINK_CASES)
def test_link_extraction(spark, body, expected):
    links = extract.distinct_record_links(dump(spark, [("P", body)])).first()["links"]
    assert links == sorted(expected)


def test_unclosed_brackets_stay_linear(spark):
    body = "[[B]] " + "[[" * 20000
    start = time.time()
    links = extract.distinct_record_links(dump(spark, [("P", body)])).first()["links"]
    assert links == ["B"]
    assert time.time() - start < 20


def test_raw_spans_keep_order_and_empty_spans(spark):
    spans = extract.raw_link_spans(dump(spark, [("P", "[[]] [[File:a|[[B]] c]] [[C")]))
    assert [(r.seq, r.span) for r in spans.orderBy("seq").collect()] == [(1, ""), (2, "File:a|[[B")]


def test_titles_bodies_and_untitled_records(spark):
    records = raw_dump(spark, [
        "<page><title> </title><revision><text>[[B]]</text></revision></page>",
        "<page><revision><text>[[B]]</text></revision></page>",
        "<page><title></title><revision><text>[[B]]</text></revision></page>",
        "<page><title>Category:X</title><revision><text>[[B]]</text></revision></page>",
        "<page><title>NoText</title><revision></revision></page>",
        "<page><title>SelfClosed</title><revision><text bytes=\"0\" /></revision></page>",
        "<page><title>Comment</title><revision><comment>[[K]]</comment><text>[[C]]</text></revision></page>",
        "<page><title>Two revisions</title><revision><text>[[B]]</text></revision>"
        "<revision><text>[[C]]</text></revision></page>",
        "<page><title>Odd</title><revision><text /><comment>[[K]]</comment><text>[[C]]</text></revision></page>",
        None,
    ])
    links = {r.title: r.links for r in extract.distinct_record_links(records).collect()}
    assert links == {"_": ["B"], "Category:X": ["B"], "NoText": [], "SelfClosed": [],
                     "Comment": ["C"], "Two_revisions": ["B"], "Odd": ["C", "K"]}
    titles = {r.record_id: r.title for r in extract.record_titles(records).collect()}
    assert titles[1] == " " and titles[2] == "" and 10 not in titles


def test_title_normalization_is_idempotent(spark):
    df = spark.createDataFrame([("A B",), ("A_B",), ("a",)], "t string")
    once = df.select(wt.normalize_title(F.col("t")).alias("t"))
    twice = once.select(wt.normalize_title(F.col("t")).alias("t"))
    assert [r.t for r in once.collect()] == [r.t for r in twice.collect()] == ["A_B", "A_B", "a"]

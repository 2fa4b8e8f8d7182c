"""Redirect chains, click distances and related pages against plain Python on small graphs.

All pages here are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import RECORD_SCHEMA, dump, write_tables
from wikigraph.operators import paths, related
from wikigraph.plans import navigation, quality


def tables(spark, records):
    return write_tables(spark, tempfile.mkdtemp(prefix="wikigraph-tables-"), dump_records=records)


def redirect_dump(spark, pages):
    """Records from (title, text before the revision) rows, later rows newer."""
    when = datetime.datetime(2026, 7, 1)
    rows = [(i, "test-20260701", i, when, f"<page><title>{t}</title>{head}<revision><timestamp>2026-05-01T00:00:{i % 60:02d}Z</timestamp>"
                                          f'<text><redirect title="In text" /></text></revision></page>') for i, (t, head) in enumerate(pages)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_redirect_outcomes(spark):
    pages = [("A", '<redirect title="B b" />'), ("B b", '<redirect title="C" />'), ("C", ""), ("D", '<redirect title="Nowhere" />'),
             ("E", '<redirect title="F" />'), ("F", '<redirect kind="x" title="E"/>'), ("G", '<redirect title="E" />'),
             ("H", '<redirect title="H" />'), ("I", '<redirect title="" />'), ("J", '<redirect title="C" />'), ("J", ""),
             ("K", ""), ("K", '<redirect title="a" />')]
    rows = {tuple(r) for r in navigation.redirect_destinations(spark, tables(spark, redirect_dump(spark, pages))).collect()}
    assert rows == {("A", "B_b", "page", "C", 2), ("B_b", "C", "page", "C", 1), ("D", "Nowhere", "missing", "Nowhere", 1),
                    ("E", "F", "loop", None, None), ("F", "E", "loop", None, None), ("G", "E", "loop", None, None),
                    ("H", "H", "loop", None, None), ("K", "a", "missing", "a", 1)}


def test_long_chains_end_in_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(paths, "materialize", lambda df, real=paths.materialize: rounds.append(1) or real(df))
    steps = [(f"p{i}", f"p{i + 1}") for i in range(1000)] + [("x", "y"), ("y", "z"), ("z", "x"), ("w", "x")]
    ends = {r.title: (r.end, r.hops) for r in paths.chain_ends(spark.createDataFrame(steps, "title string, next string")).collect()}
    assert ends == {f"p{i}": ("p1000", 1000 - i) for i in range(1000)} | dict.fromkeys("xyzw", (None, None))
    assert len(rounds) <= 12


def test_chains_match_python_on_random_graphs(spark):
    rng = random.Random(4)
    steps = {str(i): str(rng.randrange(260)) for i in range(200)}
    want = {}
    for title in steps:
        at, seen = title, []
        while at in steps and at not in seen:
            seen.append(at)
            at = steps[at]
        want[title] = (None, None) if at in steps else (at, len(seen))
    got = paths.chain_ends(spark.createDataFrame(list(steps.items()), "title string, next string")).collect()
    assert {r.title: (r.end, r.hops) for r in got} == want
    assert paths.chain_ends(spark.createDataFrame([], "title string, next string")).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_distances_match_python_on_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(str(rng.randrange(80)), str(rng.randrange(80))) for _ in range(110)]
    edges += edges[:9] + [("3", "3")] + [(f"chain{i}", f"chain{i + 1}") for i in range(12)] + [("5", "chain0"), ("chain4", "5")]
    want, queue = {"5": 0}, collections.deque(["5"])
    while queue:
        at = queue.popleft()
        for s, d in edges:
            if s == at and d not in want:
                want[d] = want[at] + 1
                queue.append(d)
    df = spark.createDataFrame(edges, "src string, dst string")
    start = spark.createDataFrame([("5",), ("5",)], "title string")
    assert {(r.title, r.distance) for r in paths.distances_from(df, start).collect()} == set(want.items())


def test_click_distances(spark):
    pages = [("A", "[[B]] [[B]] [[A]] [[Red]]"), ("B", "[[C]]"), ("C", "[[A]]"), ("D", "[[A]]"), ("A", "[[E]]"), ("E", "")]
    folder = tables(spark, dump(spark, pages))
    assert {tuple(r) for r in navigation.click_distances(spark, folder, "A").collect()} == {
        ("A", 0), ("B", 1), ("C", 2), ("D", None), ("E", 1)}
    assert {r.clicks for r in navigation.click_distances(spark, folder, "Red").collect()} == {None}


def test_jobs_on_an_empty_table(spark):
    folder = tables(spark, spark.createDataFrame([], RECORD_SCHEMA))
    for job in (navigation.redirect_destinations, navigation.click_distances, navigation.related_pages,
                navigation.redirect_link_report, quality.ingest_dump_records):
        assert job(spark, folder).count() == 0


def most_related(edges, k):
    """The k most similar pages of each page, by plain counting."""
    into = collections.defaultdict(set)
    for s, d in edges:
        into[d].add(s)
    found = set()
    for a in into:
        ranked = sorted((-len(into[a] & into[b]) / len(into[a] | into[b]), -len(into[a] & into[b]), b)
                        for b in into if b != a and into[a] & into[b])
        found |= {(a, i, b, -n, -s) for i, (s, n, b) in enumerate(ranked[:k], 1)}
    return found


@pytest.mark.parametrize("piece", [2, 500])
def test_related_pages_match_counting(spark, piece):
    rng = random.Random(piece)
    edges = [(f"s{rng.randrange(30)}", f"p{rng.randrange(25)}") for _ in range(150)] + [("hub", f"p{i}") for i in range(25)]
    df = spark.createDataFrame(edges + edges[:5] + [("p1", "p1")], "src string, dst string")
    got = related.most_related(df, 4, piece).collect()
    assert {tuple(r) for r in got} == most_related(edges + [("p1", "p1")], 4) and len(got) == len({tuple(r) for r in got})


def test_long_link_lists_are_shared_out(spark):
    edges = spark.range(1000).selectExpr("0L as src", "id as dst")
    pairs = related.shared_sources(edges, piece=100)
    assert pairs.count() == 1000 * 999 // 2 and pairs.where("shared != 1 or in_a != 1").count() == 0


def test_related_pages_by_hand(spark):
    pages = [("A", "[[X]] [[Y]]"), ("B", "[[X]] [[Y]] [[Z]]"), ("C", "[[Z]]"), ("X", ""), ("Y", ""), ("Z", "[[Z]]")]
    got = {(r.title, r.position): (r.related, r.shared, r.similarity) for r in
           navigation.related_pages(spark, tables(spark, dump(spark, pages))).collect()}
    assert got == {("X", 1): ("Y", 2, 1.0), ("X", 2): ("Z", 1, 0.25), ("Y", 1): ("X", 2, 1.0), ("Y", 2): ("Z", 1, 0.25),
                   ("Z", 1): ("X", 1, 0.25), ("Z", 2): ("Y", 1, 0.25)}


def test_redirect_link_report_by_hand(spark):
    head = '<redirect title="B" />'
    rows = [("A", "", "[[R]] [[B]] [[R]]"), ("A", "", "[[R]]"), ("R", head, "[[R]]"), ("R", "", ""), ("B", "", "[[Q]]"), ("S", head, "")]
    records = [(i, "test-20260701", i, datetime.datetime(2026, 7, 1), f"<page><title>{t}</title>{h}<revision><text>{b}</text></revision></page>")
               for i, (t, h, b) in enumerate(rows)]
    folder = tables(spark, spark.createDataFrame(records + records[2:3], RECORD_SCHEMA))  # one record delivered twice
    assert [tuple(r) for r in navigation.redirect_link_report(spark, folder).collect()] == [("R", 3, 2, 1, 2)]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_closest_titles_match_brute_force(spark, edits):
    rng = random.Random(edits)
    titles = sorted({"".join(rng.choices("abé😀", k=rng.randrange(1, 9))) for _ in range(220)})
    pages, wanted = {t: rng.randrange(3) for t in titles[::2]}, titles[1::2]
    want = {}
    for target in wanted:
        distance, _, title = min((edit_distance(target, t), -n, t) for t, n in pages.items())
        if distance <= edits:
            want[target] = (title, distance)
    got = navigation.closest_titles(spark.createDataFrame([(t,) for t in wanted], "target string"),
                                    spark.createDataFrame(list(pages.items()), "title string, in_degree long"), edits)
    assert {r.target: (r.suggestion, r.distance) for r in got.collect()} == want and want


def test_few_pieces_of_a_misspelt_link_are_looked_up(spark):
    sizes = [navigation.pieces_of_close_titles(F.lit("abcdefghijklmnopqrstuvwxyz"), edits) for edits in (0, 1, 2)]
    assert tuple(spark.range(1).select(*map(F.size, sizes)).first()) == (1, 6, 19)


def test_closest_titles_of_empty_missing_and_repeated_titles(spark):
    wanted = spark.createDataFrame([("",), (None,), ("abc",), ("abc",), ("far from all",)], "target string")
    pages = spark.createDataFrame([("a", 1), ("ab", 5), ("abcd", 2), ("abcd", 2), (None, 9), ("abd", 2)], "title string, in_degree long")
    assert sorted(map(tuple, navigation.closest_titles(wanted, pages).collect())) == [("", "a", 1), ("abc", "ab", 1)]


def test_red_link_repairs_by_hand(spark):
    pages = [("River", "[[Rivr]] [[river]] [[Lake]] [[Nothing alike]]"), ("Rivers", "[[River]] [[Rivr]]"), ("Laker", "")]
    assert {tuple(r) for r in navigation.red_link_repairs(spark, tables(spark, dump(spark, pages))).collect()} == {
        ("Rivr", "River", 1, 2), ("river", "River", 1, 1), ("Lake", "Laker", 1, 1)}


def test_title_completions_by_hand(spark):
    pages = [("Ab", "[[ac]]"), ("ac", ""), ("AB", "[[ac]]"), ("É", "[[ac]]")]
    got = {(r.prefix, r.position): r.title for r in navigation.title_completions(spark, tables(spark, dump(spark, pages)), 2).collect()}
    assert got == {("a", 1): "ac", ("a", 2): "AB", ("ac", 1): "ac", ("ab", 1): "AB", ("ab", 2): "Ab", ("é", 1): "É"}

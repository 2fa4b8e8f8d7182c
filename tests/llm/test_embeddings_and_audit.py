"""Whitening, exact top-k search and the filter audit against brute-force versions.

All vectors and texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wikigraph.llm import audit, search, vectors, whitening

# Columns named like those that the operators use inside, to see that they neither clash nor get lost.
VECTORS = "id long, v array<float>, x string, is_query string, whitening string"
ODD = [None, [], [1.0], [None, 1.0, 2.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0]]


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", "q", "w") for i, v in rows], VECTORS)


def whole(rows):
    return np.floor(256 * np.array(rows, np.float32).astype(float)).astype(np.int64)


@pytest.mark.parametrize("size", [3, 48])
def test_whitening_matches_a_direct_decomposition(spark, size):
    rng = np.random.default_rng(size)
    made = (rng.standard_normal((300, size)) * np.linspace(1, 3, size)).astype(np.float32).tolist()
    made += made[:1] * 40 + made[5:9]  # repeats count once in the fit
    odd = ODD if size == 3 else ODD[:3]
    df = table(spark, list(enumerate(made + odd)))
    model = whitening.fit(df, "v")
    x = whole(made)
    once = np.unique(x, axis=0)
    values, components = np.linalg.eigh(np.cov(once.T, bias=True))
    values, components = values[::-1][:4], components[:, ::-1][:, :4]
    assert model.n == len(once) and (model.sums == once.sum(axis=0)).all() and model.identity_error < 1e-9
    assert np.allclose(model.variances, values, rtol=1e-12)
    found = {r.id: r for r in whitening.with_whitened(df, "v", model).collect()}
    assert found[0].x == "x" and len(found) == len(made + odd)
    assert all(found[len(made) + i].whitening is None for i in range(len(odd)))
    want = (x - once.mean(axis=0)) @ components / np.sqrt(values)
    got = np.array([found[i].whitening.whitened for i in range(len(made))])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    exact = ((len(once) * x - once.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(found[i].whitening.deviation) for i in range(len(made))] == exact.tolist()


def test_whitening_needs_two_different_vectors(spark):
    assert whitening.fit(table(spark, []), "v") is None
    assert whitening.fit(table(spark, [(1, None), (2, [])]), "v") is None
    assert whitening.fit(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]), "v") is None
    line = whitening.fit(table(spark, [(1, [1.0, 2.0]), (2, [2.0, 4.0])]), "v")
    assert len(line.variances) == 1 and line.components.shape == (2, 1)


def test_deviations_stay_exact_beyond_64_bits():
    x, n = np.array([[10 ** 6, -3], [0, 7]]), 10 ** 7
    sums = np.array([12345, -678])
    want = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    assert [int(v.as_py()) for v in whitening.deviations(x, n, sums)] == want


@pytest.mark.parametrize("block", [4096, 7])
def test_top_scores_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_QUERIES", block)
    monkeypatch.setattr(search, "BLOCK_SCORES", 300)
    rng = random.Random(block)
    rows = [(i, [rng.choice([-1.5, -0.25, 0.0, 0.5, 2.0]) for _ in range(3)]) for i in range(0, 400, 2)]
    rows += [(1001 + i, [2.0, 2.0, 2.0]) for i in range(150)]  # a large group of copies, so many ties
    df = table(spark, rows + [(2001 + i, v) for i, v in enumerate(ODD)]).repartition(5)
    got = {tuple(r) for r in search.top_scores(df, "id", "v", F.col("id") % 10 == 0).collect()}
    ids, x, want = [i for i, _ in rows], whole([v for _, v in rows]), set()
    for q, one in zip(ids, x):
        if q % 10 == 0:
            best = sorted((-int(s), i) for i, s in zip(ids, x @ one) if i != q)[:5]
            want |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    assert got == want


def test_top_scores_of_few_rows(spark):
    few = table(spark, [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, None), (None, [1.0, 1.0])])
    everyone = F.lit(True)
    assert {tuple(r) for r in search.top_scores(few, "id", "v", everyone).collect()} == {(0, 1, 1, -65536), (1, 1, 0, -65536)}
    assert search.top_scores(few.where("id = 0"), "id", "v", everyone).count() == 0
    assert search.top_scores(few.limit(0), "id", "v", everyone).count() == 0
    assert search.top_scores(few, "id", "v", F.lit(False)).count() == 0


def test_common_size_takes_the_larger_of_equals(spark):
    assert vectors.common_size(table(spark, [(1, [1.0]), (2, [1.0, 2.0])]), "v") == 2


def filters():
    return {"S": F.length("text") < 3, "X": F.col("text").contains("x")}


def test_audit_matches_brute_force(spark):
    rng = random.Random(1)
    docs = [(i, rng.choice([None, "", "x", "ab", "abx", "abcd", "one text", "one text x", f"own {i}"]), rng.choice([None, "", "p", "q"]), "m")
            for i in range(200)] + [(900, "own 900", "p", "m"), (900, "own 900", "p", "m")]  # a repeated row
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 250, 3)]
    counts = audit.failure_counts(spark.createDataFrame(docs, "doc_id long, text string, source string, mask string"),
                                  spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), filters(), "C", F.col("source"))
    got = {tuple(r) for r in audit.in_every_order(counts, ["S", "X", "C"]).collect()}
    known = {i: (q == 1, t == 1) for i, q, t in labels}
    first = {}
    for i, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    rows = []
    for i, text, part, _ in docs:
        text = text or ""
        fails = {c for c, f in (("S", len(text) < 3), ("X", "x" in text), ("C", first[text] < i)) if f}
        rows.append((part or "", fails, *known.get(i, (False, False))))
    want, total = {}, collections.Counter()
    for order in itertools.permutations("CSX"):
        for part in {r[0] for r in rows}:
            left = [r for r in rows if r[0] == part]
            for step, one in enumerate(order, 1):
                out = [r for r in left if one in r[1]]
                left = [r for r in left if one not in r[1]]
                failing = sum(r[0] == part and one in r[1] for r in rows)
                alone = sum(r[0] == part and r[1] == {one} for r in rows)
                total[part, one] += len(out)
                want[part, "".join(order), step] = (len(left), len(out), failing - len(out), alone, sum(r[2] for r in out), sum(r[3] for r in out))
    assert got == {(p, o, s, *v, total[p, o[s - 1]]) for (p, o, s), v in want.items()}


def test_audit_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit.in_every_order(audit.failure_counts(docs, labels, filters(), "C", F.col("source")), ["S", "X", "C"]).count() == 0


def test_only_possible_repeats_are_grouped(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(3000)] + [(5000, "text 7"), (None, "text 8")], "doc_id long, text string")
    tested, firsts = audit.first_copies(docs)
    maybe = {r.text for r in tested.where("maybe_repeat").collect()}
    assert {"text 7", "text 8"} <= maybe and len(maybe) < 600
    assert {7, 8} <= {r.doc_id for r in firsts.collect()}

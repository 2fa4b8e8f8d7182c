"""Tables with columns named like those that the text operators use inside, and rows without a key.

All texts, addresses and payloads here are made up for the tests.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from wikigraph.llm import jaccard, lines, packing, repetition, url_filter, warc


def test_line_dedup_passes_other_columns_through(spark):
    names = ["extra", "place", "line", "id", "n", "class", "first", "at", "removed_lines"]
    text = "a line that both of the texts hold"
    docs = spark.createDataFrame([(1, f"{text}\none"), (2, f"{text}\ntwo"), (3, None)], "doc_id long, text string").select(
        "*", *[F.lit(f"own {n}").alias(n) for n in names])
    found = {r.doc_id: r for r in lines.without_repeated_lines(docs).collect()}
    assert (found[1].text, found[2].text, found[3].text) == (f"{text}\none", "two", None)
    assert all(r[n] == f"own {n}" for r in found.values() for n in names[:-1]) and found[2].removed_lines == 1


def test_revisits_pass_other_columns_through(spark):
    records = spark.createDataFrame([(2, b"same"), (1, b"same"), (3, b"other"), (4, None)], "record_id long, payload binary").select(
        "*", *[F.lit("own").alias(n) for n in ("original", "n", "refers_to")])
    found = {r.record_id: r for r in warc.mark_revisits(records).collect()}
    assert {i: (r.record_type, r.refers_to, r.original, r.n) for i, r in found.items()} == {
        1: ("response", None, "own", "own"), 2: ("revisit", 1, "own", "own"), 3: ("response", None, "own", "own"),
        4: ("response", None, "own", "own")}


def test_responses_and_revisits_are_resolved(spark):
    rows = [("1", "response", None, "D1", b"abc"), ("2", "revisit", "1", "D1", None), ("3", "revisit", "9", "D9", None), ("4", "response", None, "D4", b"")]
    found = warc.resolve_revisits(spark.createDataFrame(rows, "record_id string, record_type string, refers_to string, payload_digest string, payload binary"))
    assert {tuple(r) for r in found.collect()} == {("1", "response", None, "D1", 3), ("2", "revisit", "1", "D1", 3),
                                                   ("3", "revisit", "9", "D9", None), ("4", "response", None, "D4", 0)}


def test_character_model_matches_counting(spark):
    windows = [("abcde", 3, 0), ("bbcde", 1, 2), ("xxxxe", 0, 4), ("abcdf", 2, 2)]
    got = {r.gram: r.ratio for r in url_filter.spelling_ratios(spark.createDataFrame(windows, "gram string, accepted long, rejected long")).collect()}

    def probability(gram, kind):
        p = 1 / 256
        for k in range(1, 6):
            seen = sum(w[kind] for w in windows if w[0][5 - k:] == gram[5 - k:])
            after = sum(w[kind] for w in windows if w[0][5 - k:4] == gram[5 - k:4])
            p = (seen + url_filter.BACKOFF * p) / (after + url_filter.BACKOFF)
        return p

    assert all(abs(got[w[0]] - math.log(probability(w[0], 1) / probability(w[0], 2))) < 1e-12 for w in windows)


def test_an_address_without_a_key_is_judged(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (None, "http://b.net/es/y"), (3, None)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [("allow", "com/"), ("block", "net/es/")]).collect()}
    assert found.keys() == {1, None, 3} and (found[1], found[None]) == ("allow", "block")


def test_other_text_operators_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string").select(
        "*", *[F.lit("own").alias(n) for n in ("keys", "n", "a", "b", "component", "low", "start", "length", "ids", "s")])
    assert {r.component_id for r in jaccard.similar_documents(docs).collect()} == {1}
    assert packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() > 0
    assert repetition.with_repetition(docs).count() == 2

"""The text operators against brute-force versions, exact round trips and held-out accuracy.

All texts, addresses and payloads here are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wikigraph.llm import chunks, groups, jaccard, language, lines, packing, pieces, repetition, simhash, token_files, url_filter, warc
from wikigraph.llm.chunks import ID_TYPE

ODD = [None, "", "  \n ", "a", "A b\na b\n\na b", "é è  ê x", "日本 語 😀", "don't ('tis 12,5 <|endoftext|>", "x " * 5000]


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with a further column, whose name an operator's result may take."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id long, text string, n string")


def test_repeated_passages_match_brute_force():
    rng = random.Random(3)
    texts = ["", "a b c\na b c"] + [" ".join(rng.choice("abc") for _ in range(rng.randrange(50))) for _ in range(60)]
    found = repetition.measure_texts(pa.array(texts), min_repeat=3)
    for text, row in zip(texts, found.itertuples(), strict=True):
        w, spans, longest = words(text), set(), 0
        for i in range(len(w)):
            for j in range(len(w)):
                k = 0
                while i != j and max(i, j) + k < len(w) and w[i + k] == w[j + k]:
                    k += 1
                if k >= 3:
                    spans |= set(range(i, i + k))
                    longest = max(longest, k)
        assert (row.n_words, row.covered_words, row.longest_repeat) == (len(w), len(spans), longest)


def test_repetition_of_odd_texts(odd):
    rows = {r.doc_id: r for r in repetition.with_repetition(odd, "n").collect()}
    assert len(rows) == len(ODD) and rows[0].n.n_words == 0 and rows[0].n.base_failed and not rows[8].n.kept
    assert rows[4].n.n_dup_lines == 1
    assert repetition.with_repetition(odd.limit(0)).count() == 0


def test_languages_of_unseen_and_mixed_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["shr", "ung", "eck", "ost"], "cc": ["да", "не", "ко", "ли"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))

    train = spark.createDataFrame([(text(x, 40), x) for x in parts for _ in range(30)] + [(None, "aa"), ("x", None)],
                                  "text string, lang string")
    model = language.fit(train)
    tests = [(text(x, 20), x) for x in parts for _ in range(10)]
    found = language.with_language(spark.createDataFrame(tests, "text string, lang string"), model, "found").collect()
    assert all(r.found.lang == r.lang for r in found)
    mixed = spark.createDataFrame([(text("aa", 12) + " " + text("bb", 20),), ("12 !",), (None,)], "text string")
    first, *rest = [r.language for r in language.with_language(mixed, model).collect()]
    assert [tuple(s) for s in first.spans] == [("aa", 0, 12), ("bb", 12, 20)] and first.lang == "bb"
    assert all((r.lang, r.score, r.spans) == ("und", 0.0, []) for r in rest)


def test_alike_lines_match_brute_force(spark):
    rng = random.Random(1)

    def edits(a, b):
        row = range(len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    made = set()
    for _ in range(8):
        base = [rng.choice("ab é") for _ in range(rng.randrange(20, 27))]
        for _ in range(9):
            line = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(line))
                line[at:at + rng.randrange(2)] = rng.choice(["", "x", "b"])
            made.add("".join(line))
    made = sorted(made)
    found = lines.lines_of(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    ids = {r.line: r.id for r in found.collect()}
    want = {frozenset((ids[a], ids[b])) for i, a in enumerate(made) for b in made[:i]
            if min(len(a), len(b)) >= 20 and edits(a, b) <= 2}
    assert {frozenset(r) for r in lines.alike_lines(found).collect()} == want


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edits_in_a_band_match_the_full_distance(spark, edits):
    rng, rows = random.Random(edits), [("a", "b"), ("a", "abcd"), ("é😀x", "e😀x"), ("ab" * 3000, "ba" * 3000), ("same", "same")]
    for _ in range(400):
        a = b = "".join(rng.choices("abé", k=rng.randint(1, 12)))
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(b) + 1)
            b = b[:at] + rng.choice(["", "a", "b"]) + b[at + rng.randint(0, 1):]
        rows.append((a, b or "b"))
    found = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", (F.levenshtein("a", "b") <= edits).alias("full"),
        lines.within_edits(F.col("a"), F.col("b"), edits).alias("band")).collect()
    assert [r for r in found if r.full != r.band] == [] and {r.full for r in found} == {True, False}


def test_repeated_lines_keep_their_first_place(spark):
    again = "this line stands in every document"
    docs = spark.createDataFrame([(i, f"{again}{'!' * (i % 2)}\nonly in {i}") for i in range(5)] + [(9, again), (10, None)],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in lines.without_repeated_lines(docs).collect()}
    assert rows[0].text.startswith(again) and [rows[i].text for i in range(1, 5)] == [f"only in {i}" for i in range(1, 5)]
    assert rows[9].text == "" and rows[10].text is None and len(rows) == 7
    assert [i for i, r in rows.items() if r.emptied] == [9]


def test_documents_of_repeated_lines_alone_are_emptied(spark):
    texts = ["one line\nanother", "a third\na fourth", "another\n\na third", "one line\nanother", " \n", None]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    rows = {r.doc_id: (r.text, r.removed_lines, r.emptied) for r in lines.without_repeated_lines(docs).collect()}
    assert rows == {0: (texts[0], 0, False), 1: (texts[1], 0, False), 2: ("", 2, True), 3: ("", 2, True),
                    4: (" \n", 0, False), 5: (None, 0, False)}
    assert {r.doc_id for r in corpus_pipeline.repeated_lines(spark, docs, "").collect()} == {0, 1, 4, 5}


def test_a_line_that_stands_twice_is_cut_once(spark):
    again = "this line stands in two documents"
    docs = spark.createDataFrame([(1, f"{again}\nonly in 1"), (2, f"only in 2\n{again}\nlast of 2")], "doc_id long, text string")
    rows = {r.doc_id: (r.text, r.removed_lines) for r in lines.without_repeated_lines(docs).collect()}
    assert rows == {1: (f"{again}\nonly in 1", 0), 2: ("only in 2\nlast of 2", 1)}


def test_short_lines_are_cut_if_equal(spark):
    docs = spark.createDataFrame([(1, "Menu\n \t\nfirst"), (2, "Menu\n \t\nsecond\nMenu\n\nlast\nMenu"), (3, "menu\nthird")],
                                 "doc_id long, text string")
    rows = {r.doc_id: (r.text, r.removed_lines) for r in lines.without_repeated_lines(docs).collect()}
    assert rows == {1: ("Menu\n \t\nfirst", 0), 2: (" \t\nsecond\n\nlast", 3), 3: ("menu\nthird", 0)}


def test_archives_hold_each_payload_once(spark, tmp_path):
    payloads = [b"one\r\n\r\nWARC/1.1\r\n", b"two", b"one\r\n\r\nWARC/1.1\r\n", b"", None, b"\xff\xfe\x00", b"two"]
    records = spark.createDataFrame([(i, "http://a/\r\nx" if i else None, p) for i, p in enumerate(payloads)],
                                    "record_id long, url string, payload binary")
    first, again = str(tmp_path / "first"), str(tmp_path / "again")
    warc.write_archives(warc.mark_revisits(records), first, "2026-01-01T00:00:00Z")
    warc.deduplicate_archives(spark, first, again, "2026-01-02T00:00:00Z")
    for folder in (first, again):
        read = warc.read_archives(spark, folder)
        held = {r.record_id: r.payload for r in read.collect()}
        for r in warc.resolve_revisits(read).collect():
            payload = bytes(payloads[int(r.record_id)] or b"")
            assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert r.payload_bytes == len(payload) and held[r.refers_to or r.record_id] == payload
        assert sum(p is None for p in held.values()) == 3


def test_pieces_equal_the_original_library(spark, odd):
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    assert pieces.parity(model, [t or "" for t in ODD]) == []
    rows = pieces.with_pieces(odd, vocabulary("piece_bpe_32k.model")).collect()
    assert all(r.pieces.decoded == (r.text or "") for r in rows) and rows[0].pieces.ids == []


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_documents_of_token_files(spark, tmp_path, block):
    for name, ids in (("a", [5, 6, 2, 2, 7]), ("b", [2]), ("c", [])):
        np.array(ids, "<u2").tofile(tmp_path / name)
    rows = token_files.documents_in_files(spark, str(tmp_path), 2, block_tokens=block).collect()
    assert sorted((r.file[-1], r.document, r.start, r.n_tokens, r.closed) for r in rows) == [
        ("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 1, False), ("b", 0, 0, 0, True)]


def test_urls_by_rule_and_by_spelling(spark):
    urls = [None, "no scheme", "HTTP://Www.Example.COM/en/1?x", "http://example.com/en/2", "http://a.net#f"]
    urls += [f"http://{h}.org/{i}" for i in range(40) for h in ("good", "spam")]
    urls += [f"http://my{h}.test/{i}" for i in range(5) for h in ("good", "spam")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("allow", "good.org/"), ("block", "spam.org/")]
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(rows) == len(urls) and (rows[0].host, rows[1].path) == ("", "")
    assert (rows[2].host, rows[2].path, rows[2].verdict) == ("www.example.com", "/en/1", "allow")
    assert rows[3].verdict == "block" and (rows[4].host, rows[4].path) == ("a.net", "")
    assert all(rows[i].verdict == ("allow" if "good" in urls[i] else "block") for i in range(85, 95))


def test_near_fingerprints_match_brute_force(spark):
    rng = random.Random(2)
    numbers = [rng.getrandbits(128) for _ in range(6)]
    numbers += [n ^ sum(1 << b for b in rng.sample(range(128), k)) for n in numbers for k in (1, 3, 6, 7)]
    prints = spark.createDataFrame([(f"{n:032X}",) for n in numbers + numbers[:2]] + [(None,)], "fingerprint string")
    found = {tuple(r) for r in simhash.near_fingerprints(prints, prints, 6).collect()}
    assert found == {(f"{a:032X}", f"{b:032X}", (a ^ b).bit_count()) for a in numbers for b in numbers
                     if 0 < (a ^ b).bit_count() <= 6}


def test_fingerprints_of_odd_texts(odd):
    rows = {r.doc_id: r.fingerprint for r in simhash.fingerprints(odd, ["doc_id"]).collect()}
    assert rows[0] == rows[1] == rows[2] == "0" * 32 and len(set(rows.values())) == len(ODD) - 2


def test_packed_pieces_add_up_to_the_documents(odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    found = collections.defaultdict(list)
    for r in packing.pack_documents(odd, vocabulary("byte_bpe_50k.json"), longest=256).collect():
        assert r.length & (r.length - 1) == 0 and r.length == 1 << r.bucket <= 256
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, ID_TYPE).tolist()))
    for i, text in enumerate(ODD):
        ids = [x for start, part in sorted(found[i]) for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize(("percent", "run"), [(85, 4), (80, 5)])
def test_similar_documents_match_brute_force(spark, percent, run):
    rng = random.Random(5)
    texts = [None, "", "a b", "A B"]
    for _ in range(15):
        base = [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(rng.choice([3, 8, 30, 60, 200]))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(len(copy) // 25 + 2)):
                copy[rng.randrange(len(copy))] = "x"
            texts.append(" ".join(copy))
    sets, root = [], list(range(len(texts)))
    for text in texts:
        w = words((text or "").lower())
        sets.append({tuple(w[i:i + run]) for i in range(max(1, len(w) - run + 1))} if w else set())
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in jaccard.similar_documents(docs, percent, run).collect()} == {
        (i, len(s), root[i]) for i, s in enumerate(sets)}


def test_a_copy_with_a_fifth_more_text_is_left_out(spark):
    text = [f"w{i}" for i in range(120)]
    docs = spark.createDataFrame([(1, " ".join(text[:100])), (2, " ".join(text)), (3, " ".join(text[60:]))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.similar_documents(spark, docs, "").collect()} == {1, 3}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    found = {r.node: r.component for r in groups.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)}


def test_tokenizers_get_few_chunks_at_once():
    """A batch with many new words, made up for the test, is tokenized in small portions."""
    portions = []

    def encode(texts):
        portions.append(len(texts))
        return [[len(t)] for t in texts]

    words = [f"w{i}" for i in range(3 * chunks.AT_ONCE + 1)]
    ids, bounds = chunks.ChunkMemo(encode).encode(pa.array([" ".join(words), "", "w1"]))
    assert sum(portions) == len(words) + 1 and max(portions) <= chunks.AT_ONCE
    assert ids.tolist() == [len(w) + (i > 0) for i, w in enumerate(words)] + [2] and bounds.tolist() == [0, len(words), len(words), len(words) + 1]

"""Label the languages of a text, mixed ones included.

Every word gets a score per language from its letter trigrams.  The scripts of
its letters leave only the languages that are written in them.  The Viterbi
path over the words, with a penalty for each change of language, labels spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikigraph.llm.chunks import text_groups

UNDETERMINED = "und"
#: Documents per language that a model is fitted on, about.
TRAINING_DOCS = 3000
#: Log-likelihood that a change of language costs.
SWITCH_PENALTY = 20.0
#: Least log-likelihood of a word in a language, against its best one.
WORST_WORD = -15.0
BUCKETS = 1 << 16
#: Bytes of text whose paths are found together; more would be faster, but take more memory.
GROUP_BYTES = 2_000_000

#: First code point of each run of one script.  Letters outside Latin ... Hangul count as "other".
SCRIPT_STARTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"),
    (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0xFF21, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFE0, "other"), (0x20000, "han"), (0x32000, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})

LABELS = ("lang string, score double, n_letters long, "
          "spans array<struct<lang: string, first_word: int, n_words: int>>")


def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x33480):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


class Words:
    """Trigram buckets, letters and scripts of a list of distinct words."""

    letters: np.ndarray | None = None

    def __init__(self, words: list[str]):
        if Words.letters is None:
            Words.letters = letter_table()
        codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "replace"), np.uint32)
        breaks = np.flatnonzero(codes == 32)
        low = Words.letters[codes]
        middle = np.flatnonzero(low != 32)
        a, b, c = (low[middle + d].astype(np.uint64) for d in (-1, 0, 1))
        mixed = (a * np.uint64(0x9E3779B1) + b) * np.uint64(0x85EBCA77) + c
        self.buckets = ((mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(48)).astype(np.int64)
        self.word = np.searchsorted(breaks, middle) - 1
        self.n = len(words)
        starts = np.array([s for s, _ in SCRIPT_STARTS])
        names = np.array([SCRIPTS.index(s) for _, s in SCRIPT_STARTS])
        self.script = names[np.searchsorted(starts, low[middle], "right") - 1]
        self.n_letters = np.bincount(self.word, minlength=self.n)


@dataclass
class LanguageModel:
    """``table``: log-probability of each trigram bucket; ``scripts``: those in use; a row for each of ``langs``."""

    langs: list[str]
    table: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Score of each word in each language, 0 for its best one, and its number of letters."""
        w = Words(words)
        scores = np.stack([np.bincount(w.word, row[w.buckets], w.n) for row in self.table], 1)
        foreign = np.stack([np.bincount(w.word, ~used[w.script], w.n) for used in self.scripts], 1) > 0
        foreign &= ~foreign.all(1, keepdims=True)
        scores = np.where(foreign, -np.inf, scores)
        return np.maximum(scores - scores.max(1, keepdims=True), np.where(foreign, 4 * WORST_WORD, WORST_WORD)), w.n_letters


def words_of(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """For every word of all texts its code; the distinct words; each text's bounds."""
    words = pc.ascii_split_whitespace(texts)
    text_of = pc.list_parent_indices(words).to_numpy(zero_copy_only=False)
    words = words.flatten()
    filled = pc.not_equal(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    bounds = np.searchsorted(text_of[filled.to_numpy(zero_copy_only=False)], np.arange(len(texts) + 1))
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist(), bounds


def fit(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn trigram frequencies from ``text`` and ``lang`` of about ``training_docs`` rows per language.

    The rows are chosen by a hash of their text.  Counts are summed on the
    executors; at most ``BUCKETS`` sums per language reach the driver.  Rows
    with a null in either column teach nothing.
    """
    rows = docs.where("text is not null and lang is not null").select(F.col("lang").cast("string"), "text")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros((0, len(SCRIPTS)), bool))
    langs = sorted(sizes)
    share = F.create_map([F.lit(x) for n in langs for x in (n, min(1.0, training_docs / sizes[n]))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < 1_000_003 * share[F.col("lang")])

    def counted(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                own = batch["text"].filter(pc.equal(batch["lang"], lang))
                for texts in text_groups(own):
                    codes, distinct, _ = words_of(texts)
                    w, times = Words(distinct), np.bincount(codes, minlength=len(distinct))
                    key = np.concatenate([w.buckets, BUCKETS + w.script])
                    total = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS)))
                    total += np.bincount(key, np.tile(times[w.word], 2), len(total))
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen),
                                              pa.array(total[seen].astype(np.int64))], names=["lang", "bucket", "n"])

    sums = chosen.mapInArrow(counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(langs), BUCKETS + len(SCRIPTS)))
    counts[[langs.index(x) for x in sums.lang], sums.bucket] = sums.n
    trigrams, scripts = counts[:, :BUCKETS] + 0.1, counts[:, BUCKETS:]
    return LanguageModel(langs, np.log(trigrams / trigrams.sum(1, keepdims=True)),
                         scripts > 0.01 * scripts.sum(1, keepdims=True))


def best_paths(scores: np.ndarray, codes: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Language of every word on its text's best path; all texts advance one word at a time together."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(steps), "left")
    total = np.zeros((len(order), scores.shape[1]))
    stays, source = np.ones((len(codes), scores.shape[1]), bool), np.zeros(len(codes), np.int16)
    for t in range(steps):
        k = running[t]
        at, here = starts[:k] + t, total[:k]
        if t:
            source[at] = here.argmax(1)
            switch = here.max(1, keepdims=True) - penalty
            stays[at] = here >= switch
            np.maximum(here, switch, out=here)
        here += scores[codes[at]]
    path, state = np.zeros(len(codes), np.int16), total.argmax(1)
    for t in range(steps - 1, -1, -1):
        k = running[t]
        at, now = starts[:k] + t, state[:k]
        path[at] = now
        state[:k] = np.where(stays[at, now], now, source[at])
    return path


def label_texts(texts: pa.Array, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> pa.StructArray:
    """The columns of ``LABELS`` for every text (no nulls)."""
    codes, distinct, bounds = words_of(texts)
    n_langs = len(model.langs)
    if n_langs and distinct:
        scores, letters = model.word_scores(distinct)
        path, letters = best_paths(scores, codes, bounds, penalty), letters[codes]
    else:
        path, letters = np.zeros(len(codes), np.int16), Words(distinct).n_letters[codes] if distinct else np.zeros(0, int)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    share = np.bincount(text_of * max(n_langs, 1) + path, letters, len(texts) * max(n_langs, 1)).reshape(len(texts), -1)
    total, best = share.sum(1), share.argmax(1)
    known = (total > 0) & (n_langs > 0)
    names = np.array([*model.langs, UNDETERMINED], object)

    first = np.flatnonzero(np.r_[True, (path[1:] != path[:-1]) | (text_of[1:] != text_of[:-1])]) if len(path) else np.zeros(0, int)
    first = first[known[text_of[first]]]
    ends = np.minimum(np.append(first[1:], len(path)), bounds[1:][text_of[first]]) if len(first) else first
    spans = pa.StructArray.from_arrays(
        [pa.array(names[path[first]], pa.string()), pa.array((first - bounds[text_of[first]]).astype(np.int32)),
         pa.array((ends - first).astype(np.int32))], names=["lang", "first_word", "n_words"])
    span_bounds = np.searchsorted(text_of[first], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(names[np.where(known, best, n_langs)], pa.string()),
         pa.array(np.where(known, share.max(1) / np.maximum(total, 1), 0.0)), pa.array(total.astype(np.int64)),
         pa.ListArray.from_arrays(pa.array(span_bounds), spans)], names=["lang", "score", "n_letters", "spans"])


def with_language(docs: DataFrame, model: LanguageModel, column: str = "language",
                  penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with a struct ``column``: the main language of ``text`` and its spans.

    ``lang`` has the most letters on the best path, ``score`` is its share of
    them.  Equal shares go to the first language by name.  A text that is null
    or has no letter, and any text under a model without languages, is ``und``
    with score 0 and no spans.  Other columns pass through; one named
    ``column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(LABELS)
    def labelled(texts: pa.Array) -> pa.Array:
        parts = [label_texts(g, shared.value, penalty) for g in text_groups(texts, GROUP_BYTES)]
        return pa.concat_arrays(parts) if parts else label_texts(pa.array([], pa.string()), shared.value)

    return docs.withColumn(column, labelled(F.col("text").cast("string")))

"""Quality rules from repeated passages, found with suffix arrays.

The words of a text are sorted by the text that follows them (a suffix array,
built by prefix doubling).  Neighbours in that order share the longest common
prefixes, and those prefixes are the text's repeated passages.  The spans of
all of them are united, overlaps included.  A text is rejected when they cover
too large a share of it, or when a single one is too long.

All texts of a batch are sorted together; a word's rank starts with its text,
so no passage is ever shared between texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikigraph.llm.chunks import text_groups

#: Passages count as repeats from this many words on.
MIN_REPEAT_WORDS = 6
#: Largest share of a text's words that repeats may cover.
MAX_COVERED = 0.45
#: Longest single repeat, in words.
MAX_REPEAT_WORDS = 100
MIN_WORDS = 50
#: Bytes of text that are sorted together; the arrays for it take many times as much memory.
GROUP_BYTES = 2_000_000
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, covered_words long, longest_repeat long, kept boolean")


def refine(ranks: np.ndarray, second: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups of equal rank by a second key.

    A rank is the place of its group's first member in sorted order.  Only
    ``active`` positions, those not alone in their group, are sorted.  Returns
    the new ranks and the positions that still share one.
    """
    key = ranks[active] * (len(ranks) + 1) + second + 1
    order = np.argsort(key, kind="stable")
    key, place = key[order], active[order]
    old = ranks[place]
    index = np.arange(len(place))
    new_old = np.r_[True, old[1:] != old[:-1]] if len(old) else np.zeros(0, bool)
    new_key = np.r_[True, key[1:] != key[:-1]] if len(key) else np.zeros(0, bool)
    start_old = np.maximum.accumulate(np.where(new_old, index, 0))
    start_key = np.maximum.accumulate(np.where(new_key, index, 0))
    ranks = ranks.copy()
    ranks[place] = old + start_key - start_old
    alone = new_key & np.r_[new_key[1:], True] if len(key) else new_key
    return ranks, place[~alone]


def first_ranks(codes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks by text, then by word code, and the positions that share one."""
    by_text = np.searchsorted(text_of, text_of)
    return refine(by_text, codes.astype(np.int64) % (len(codes) + 1), np.arange(len(codes)))


def following(ranks: np.ndarray, active: np.ndarray, step: int, end_of: np.ndarray) -> np.ndarray:
    """Rank ``step`` words further on, or -1 beyond the end of the text."""
    there = active + step
    return np.where(there < end_of[active], ranks[np.minimum(there, len(ranks) - 1)], -1)


def repeated_spans(levels: list[np.ndarray], end_of: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lengths of the longest repeat of at least ``least`` words that starts at each word.

    ``levels[k]`` ranks words by the 2**k words from there on; the last level
    has no ties, so it is the inverse of the suffix array.  The common prefix
    of two neighbours is put together from the highest level down.
    """
    n = len(end_of)
    order = np.empty(n, np.int64)
    order[levels[-1]] = np.arange(n)
    sure = min(len(levels) - 1, least.bit_length() - 1)
    same = np.flatnonzero(levels[sure][order[1:]] == levels[sure][order[:-1]])
    left, right = order[same], order[same + 1]
    common = np.zeros(len(same), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.maximum(a + (1 << k) - end_of[left], b + (1 << k) - end_of[right]) <= 0
        match = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        common += match.astype(np.int64) << k
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    places = np.flatnonzero(longest >= least)
    return places, longest[places]


def covered(places: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in the union of the spans."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, places, 1)
    np.add.at(edge, places + lengths, -1)
    return np.cumsum(edge[:-1]) > 0


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's bounds in them."""
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    lines = pc.split_pattern(texts, "\n")
    text_of, lines = pc.list_parent_indices(lines), lines.flatten()
    codes = lines.dictionary_encode()
    worded = pc.not_equal(pc.binary_length(pc.ascii_trim_whitespace(codes.dictionary)), 0)
    keep = worded.take(codes.indices).to_numpy(zero_copy_only=False)
    text_of = text_of.to_numpy(zero_copy_only=False)[keep].astype(np.int64)
    line = codes.indices.to_numpy(zero_copy_only=False)[keep]
    distinct = np.unique(text_of * (len(codes.dictionary) + 1) + line) // (len(codes.dictionary) + 1)
    return np.bincount(text_of, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def measure_texts(texts: pa.Array, min_repeat: int = MIN_REPEAT_WORDS, max_covered: float = MAX_COVERED,
                  max_repeat: int = MAX_REPEAT_WORDS) -> pd.DataFrame:
    """The columns of ``MEASURES`` for every text (no nulls)."""
    words = pc.ascii_split_whitespace(texts)
    text_of = pc.list_parent_indices(words).to_numpy(zero_copy_only=False).astype(np.int64)
    words = words.flatten()
    filled = pc.not_equal(pc.binary_length(words), 0)
    text_of, words = text_of[filled.to_numpy(zero_copy_only=False)], words.filter(filled)
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    n, end_of = len(words), bounds[1:][text_of]
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)

    ranks, active = first_ranks(codes, text_of)
    levels, triples = [ranks], np.zeros(0, np.int64)
    while len(active):
        step = 1 << len(levels) - 1
        ranks, active = refine(ranks, following(ranks, active, step, end_of), active)
        levels.append(ranks)
        if step == 1:
            whole = active[active + 3 <= end_of[active]]
            _, triples = refine(ranks, ranks[whole + 1], whole)
    places, lengths = repeated_spans(levels, end_of, min_repeat)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text_of[places], lengths)

    data, at = bytes_of(texts)
    white = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    out = pd.DataFrame({"n_words": np.diff(bounds), "word_chars": sums(~white & ((data & 0xC0) != 0x80), at),
                        "n_symbols": sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), at),
                        "n_dup_lines": duplicate_lines(texts),
                        "n_repeat_words": sums(covered(triples, np.full(len(triples), 3), n), bounds)})
    out["base_failed"] = (out.n_words < MIN_WORDS) | (100 * out.n_repeat_words > 50 * out.n_words)
    out["covered_words"] = sums(covered(places, lengths, n), bounds)
    out["longest_repeat"] = longest
    out["kept"] = ~out.base_failed & (out.covered_words <= max_covered * out.n_words) & (longest <= max_repeat)
    return out


def with_repetition(docs: DataFrame, column: str = "repetition", min_repeat: int = MIN_REPEAT_WORDS,
                    max_covered: float = MAX_COVERED, max_repeat: int = MAX_REPEAT_WORDS) -> DataFrame:
    """``docs`` with a struct ``column`` of the measures of its ``text`` and the verdict ``kept``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (words in three-word windows found twice or more) feed
    the base rule ``base_failed``: fewer than 50 words, or over half of them in
    repeated windows.  ``covered_words`` and ``longest_repeat`` come from the
    suffix array.  A null or blank text has no words and fails.  Every row is
    judged by itself; other columns pass through, and one named ``column`` is
    replaced.
    """
    @F.arrow_udf(MEASURES)
    def measured(texts: pa.Array) -> pa.Array:
        groups = text_groups(texts, GROUP_BYTES) if len(texts) else [pa.array([], pa.string())]
        found = [measure_texts(g, min_repeat, max_covered, max_repeat) for g in groups]
        return pa.RecordBatch.from_pandas(pd.concat(found), preserve_index=False).to_struct_array()

    return docs.withColumn(column, measured(F.col("text").cast("string")))

"""Tokenize whole texts by tokenizing each distinct chunk of them once.

Texts are cut at places that no token reaches over, so the ids of a text are
the ids of its chunks one after the other.  A corpus repeats its words, so the
ids of nearly all chunks come from a memo of earlier results, and the rest of
the work is arithmetic on whole batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Ids as they are stored: unsigned 32-bit, little-endian.
ID_TYPE = np.dtype("<u4")
#: Most chunks that a tokenizer gets at once.  What it returns takes far more memory than the ids.
AT_ONCE = 2048


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


GRAPHIC = _byte_set((0x21, 0x7E))
ASCII_LETTER = _byte_set((0x41, 0x5A), (0x61, 0x7A))
#: First bytes of two-byte characters from U+00C0 on; none of these is white space.
TWO_BYTE = _byte_set((0xC3, 0xDF))
#: First bytes of U+00C0 to U+024F: Latin letters, but for the signs U+00D7 and U+00F7.
LATIN = _byte_set((0xC3, 0xC8))


def split_texts(texts: pa.Array, at_punctuation: bool) -> tuple[pa.Array, np.ndarray]:
    """Chunks of all texts in order, and how many chunks each text has.

    A cut stands before a single space between two characters that are
    certainly not white space.  With ``at_punctuation``, for vocabularies that
    are split into letters, digits, punctuation and white space beforehand,
    cuts also stand between a Latin letter and ASCII punctuation and around a
    single newline.  Characters in doubt are never cut from their neighbours.
    """
    texts = pa.concat_arrays([texts.cast(pa.string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    starts = offsets.astype(np.int64) - offsets[0]
    n = len(data)
    before, before2 = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    before[1:], before2[2:] = data[:-1], data[:-2]
    after = np.zeros(n, np.uint8)
    after[:-1] = data[1:]
    solid_before = GRAPHIC[before] | ((before >= 0x80) & TWO_BYTE[before2])
    solid_after = GRAPHIC[after] | TWO_BYTE[after]
    cut = (data == 0x20) & solid_before & solid_after
    if at_punctuation:
        sign = (before2 == 0xC3) & ((before == 0x97) | (before == 0xB7))
        letter = ASCII_LETTER[before] | ((before >= 0x80) & LATIN[before2] & ~sign)
        cut |= letter & GRAPHIC[data] & ~ASCII_LETTER[data]
        newline = (data == 0x0A) & solid_before & solid_after
        newline[starts[1:][starts[1:] > starts[:-1]] - 1] = False
        cut |= newline
        cut[1:] |= newline[:-1]
    filled = starts[:-1] < starts[1:]
    cut[starts[:-1][filled]] = True
    bounds = np.flatnonzero(cut)
    counts = np.diff(np.searchsorted(bounds, starts))
    ends = np.append(bounds, n).astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))), counts


def gather(table: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``table`` one after the other, and the bounds of each in the result."""
    reached = np.concatenate([[0], np.cumsum(sizes)])
    return table[np.repeat(first - reached[:-1], sizes) + np.arange(reached[-1])], reached


class ChunkMemo:
    """Tokenizes batches of texts with a memo of at most ``max_chunks`` chunks.

    ``encode_batch`` maps a list of strings to their lists of ids.  Chunks of
    more than ``max_chars`` characters are encoded again each time.
    """

    def __init__(self, encode_batch: Callable[[list[str]], list[list[int]]], at_punctuation: bool = False,
                 max_chunks: int = 250_000, max_chars: int = 48):
        self.encode_batch, self.at_punctuation = encode_batch, at_punctuation
        self.max_chunks, self.max_chars = max_chunks, max_chars
        self.memo: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text in it."""
        chunks, counts = split_texts(texts, self.at_punctuation)
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        packed = [self.memo.get(c) for c in distinct]
        new = [i for i, p in enumerate(packed) if p is None]
        if len(self.memo) + len(new) > self.max_chunks:
            self.memo.clear()
        for at in range(0, len(new), AT_ONCE):
            some = new[at:at + AT_ONCE]
            for i, ids in zip(some, self.encode_batch([distinct[i] for i in some]), strict=True):
                packed[i] = np.asarray(ids, ID_TYPE).tobytes()
                if len(distinct[i]) <= self.max_chars and len(self.memo) < self.max_chunks:
                    self.memo[distinct[i]] = packed[i]
        which = coded.indices.to_numpy(zero_copy_only=False)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // ID_TYPE.itemsize
        ids, reached = gather(np.frombuffer(b"".join(packed), ID_TYPE), (np.cumsum(sizes) - sizes)[which], sizes[which])
        return ids, reached[np.concatenate([[0], np.cumsum(counts)])]


def text_groups(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[pa.Array]:
    """Consecutive slices of about ``max_bytes`` each; a longer text stands alone.  Nulls become empty texts.

    Worker processes live on from task to task, so what Arrow has freed by
    the end goes back to the system.
    """
    texts = texts.cast(pa.string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield texts[at:to]
        at = to
    pa.default_memory_pool().release_unused()

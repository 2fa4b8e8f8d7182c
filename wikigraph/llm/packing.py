"""Pack documents into training sequences of power-of-two lengths.

Each document's tokens, with an end token, are cut into pieces whose lengths
are powers of two: as many whole sequences of the longest length as fit, then
one piece for each binary digit of what remains.  A piece is a sequence of its
own.  So no sequence holds two documents and none needs padding.  Sequences of
equal length belong to one bucket, from which a trainer draws its batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikigraph.llm.chunks import ID_TYPE, ChunkMemo, text_groups

SEQUENCE_TOKENS = 1024
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


@lru_cache(maxsize=1)
def tokenizer_memo(model: str) -> ChunkMemo:
    """The tokenizer of a model file's text; a worker process keeps it, and what it has coded, for its next tasks."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    return ChunkMemo(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
                     at_punctuation=True)


def piece_lengths(n_tokens: int, longest: int) -> list[int]:
    """Lengths that add up to ``n_tokens``: repeats of ``longest``, then falling powers of two."""
    whole, rest = divmod(n_tokens, longest)
    return [longest] * whole + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0,
                   longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of every document in ``docs`` (``doc_id``, ``text``).

    ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens`` (with the end token), ``ids`` (the piece's ids,
    unsigned 32-bit little-endian), ``bucket`` (its length's binary logarithm),
    ``sequence_id`` and ``offset`` (always 0: the piece fills its sequence).

    A null or empty text is a document with the end token alone.  Repeated
    rows are packed each for itself.  An empty table gives no rows.  Other
    columns of ``docs`` are ignored.  ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = tokenizer_memo(model)
        for batch in batches:
            doc_ids, at = batch.column(0), 0
            for texts in text_groups(batch.column(1)):
                ids, bounds = memo.encode(texts)
                ids = np.insert(ids, bounds[1:], end_id).astype(ID_TYPE)
                totals = np.diff(bounds) + 1
                cut = [piece_lengths(int(n), longest) for n in totals]
                which = np.repeat(np.arange(len(cut)), [len(c) for c in cut])
                lengths = np.fromiter((n for c in cut for n in c), np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths - (np.cumsum(totals) - totals)[which]
                offsets = np.append(0, ends * ID_TYPE.itemsize).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids[at:at + len(texts)].take(pa.array(which)), pa.array(starts), pa.array(lengths),
                     pa.array(totals[which]),
                     pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])
                at += len(texts)

    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    packed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)
    return packed.select("*", F.log2("length").cast("int").alias("bucket"),
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

"""SentencePiece encoding and decoding on the tokenizers library.

The model file is a protocol buffer.  Its pieces, scores, byte pieces and
normalizer settings are read from it, and a tokenizers model is built from
them: a unigram model from the scores, or a byte-pair model whose merges are
ranked by the score of what they make.  ``parity`` compares its ids with the
original library's.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikigraph.llm.chunks import ID_TYPE, ChunkMemo, gather, text_groups

MARK = "▁"
#: Piece types and model types as the file format numbers them.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
CODED = "ids array<int>, decoded string"


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message: numbers, or bytes for all else."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield key >> 3, data[at:at + size]
        at += size


@dataclass
class PieceModel:
    """What a model file says."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    model_type: int = UNIGRAM
    charsmap: bytes = b""
    add_prefix: bool = True
    trim_spaces: bool = True
    escape_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls([], [], [])
        for number, value in fields(data):
            if number == 1:
                piece = dict(fields(value))
                model.pieces.append(piece.get(1, b"").decode())
                model.scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
                model.types.append(piece.get(3, NORMAL))
            elif number == 2:
                model.model_type = dict(fields(value)).get(3, UNIGRAM)
            elif number == 3:
                spec = dict(fields(value))
                model.charsmap = spec.get(2, b"")
                model.add_prefix, model.trim_spaces, model.escape_spaces = (bool(spec.get(n, 1)) for n in (3, 4, 5))
        return model

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that make a piece, best score first."""
        ids = {p: i for i, (p, t) in enumerate(zip(self.pieces, self.types, strict=True)) if t in (NORMAL, USER_DEFINED)}
        found = [(-self.scores[i], ids[p[:k]], ids[p[k:]], p[:k], p[k:]) for p, i in ids.items()
                 for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
        return [(a, b) for *_, a, b in sorted(found)]


class PieceCodec:
    """Encodes and decodes batches of texts with a parsed model; the library uses all threads it is given."""

    def __init__(self, data: bytes):
        from tokenizers import Tokenizer, decoders, models, normalizers

        self.model = model = PieceModel.parse(data)
        unknown = model.types.index(UNKNOWN)
        has_bytes = BYTE in model.types
        if model.model_type == BPE:
            vocabulary = {p: i for i, p in enumerate(model.pieces)}
            core = models.BPE(vocabulary, model.merges(), unk_token=model.pieces[unknown], fuse_unk=True,
                              byte_fallback=has_bytes)
        elif model.model_type == UNIGRAM:
            core = models.Unigram(list(zip(model.pieces, model.scores, strict=True)), unknown, has_bytes)
        else:
            raise ValueError("only unigram and byte-pair models are supported")
        self.tokenizer = Tokenizer(core)
        if model.escape_spaces:
            self.tokenizer.normalizer = normalizers.Replace(" ", MARK)
        self.tokenizer.decoder = decoders.Sequence(
            [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        self.charsmap = normalizers.Precompiled(model.charsmap) if model.charsmap else None
        #: Chunks may be coded apart as long as no piece goes on after a space.
        self.separable = not any(MARK in p.lstrip(MARK) for p in model.pieces)
        self.memo = ChunkMemo(self._ids)
        plain = [bytes([int(p[3:5], 16)]) if t == BYTE else b"" if t == CONTROL else p.replace(MARK, " ").encode()
                 for p, t in zip(model.pieces, model.types, strict=True)]
        self.piece_bytes = np.frombuffer(b"".join(plain) + b"\0", np.uint8)
        self.piece_size = np.array([len(p) for p in plain], np.int64)
        self.piece_start = np.cumsum(self.piece_size) - self.piece_size

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def normalize(self, texts: pa.Array) -> pa.Array:
        """The text that the ids stand for: mapped characters, and single spaces if the model trims them."""
        if self.charsmap:
            texts = pa.array([self.charsmap.normalize_str(t) for t in texts.to_pylist()], pa.string())
        if self.model.trim_spaces:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, " {2,}", " "), " ")
        return texts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text in it."""
        texts = self.normalize(texts)
        if self.model.add_prefix:
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        if self.separable:
            return self.memo.encode(texts)
        ids = self._ids(texts.to_pylist())
        return np.concatenate([[], *ids]).astype(ID_TYPE), np.cumsum([0, *map(len, ids)])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of ids as ``encode`` returns them, without the space that was put first.

        Pieces are looked up in a table for the whole batch.  Should byte pieces
        not add up to characters, the library decodes the batch and puts
        replacement characters.
        """
        firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
        start, size = self.piece_start[ids], self.piece_size[ids]
        if self.model.add_prefix:
            spaced = firsts[self.piece_bytes[start[firsts]] == 0x20]
            start[spaced] += 1
            size[spaced] -= 1
        data, reached = gather(self.piece_bytes, start, size)
        try:
            str(data.data, "utf-8")
        except UnicodeDecodeError:
            texts = self.tokenizer.decode_batch([ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
            return pa.array([t.removeprefix(" ") if self.model.add_prefix else t for t in texts], pa.string())
        return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(reached[bounds].astype(np.int32)),
                                           pa.py_buffer(data))


@lru_cache(maxsize=1)
def piece_codec(data: bytes) -> PieceCodec:
    """The codec of a model file's bytes; a worker process keeps it, and what it has coded, for its next tasks."""
    return PieceCodec(data)


def with_pieces(docs: DataFrame, model_path: str, column: str = "pieces") -> DataFrame:
    """``docs`` with a struct ``column``: the ``ids`` of ``text``, and the text ``decoded`` from them again.

    A null or empty text has no ids and decodes to the empty text.  Other
    columns pass through; one named ``column`` is replaced.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(CODED)
    def coded(texts: pa.Array) -> pa.Array:
        codec, parts = piece_codec(shared.value), []
        for group in text_groups(texts):
            ids, bounds = codec.encode(group)
            parts.append(pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))),
                 codec.decode(ids, bounds)], names=["ids", "decoded"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("ids", pa.list_(pa.int32())), ("decoded", pa.string())]))

    return docs.withColumn(column, coded(F.col("text").cast("string")))


def parity(data: bytes, texts: list[str]) -> list[str]:
    """Those of ``texts`` whose ids differ from the original library's."""
    import sentencepiece

    original = sentencepiece.SentencePieceProcessor(model_proto=data)
    ids, bounds = PieceCodec(data).encode(pa.array(texts, pa.string()))
    return [t for t, a, b, own in zip(texts, bounds[:-1], bounds[1:], original.encode(texts), strict=True)
            if ids[a:b].tolist() != own]

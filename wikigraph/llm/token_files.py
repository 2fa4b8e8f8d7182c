"""Find and count the documents in flat token files that have no index.

Such a file holds token ids of fixed width, one document after the other, each
closed by an end token.  Files are read in blocks.  The first pass counts the
end tokens of each block and notes the last one.  A running sum and maximum
over a file's blocks then tell every block how many documents lie before it
and where the one that it starts in began.  With that, the second pass lists
the documents of each block by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikigraph.session import materialize

#: Tokens of a block.
BLOCK_TOKENS = 4 << 20


def file_blocks(spark: SparkSession, path: str, width: int, block_tokens: int) -> DataFrame:
    """``file, block, first, n_tokens`` of every block of the files below ``path``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        F.col("path").alias("file"), F.expr(f"length div {width}").alias("total")).where("total > 0")
    blocks = files.select("file", "total", F.explode(F.sequence(
        F.lit(0).cast("long"), F.expr(f"(total - 1) div {block_tokens}"))).alias("block"))
    first = F.col("block") * block_tokens
    return blocks.select("file", "block", first.alias("first"),
                         F.least(F.lit(block_tokens), F.col("total") - first).alias("n_tokens"), "total")


def read_block(file: str, first: int, n_tokens: int, dtype: np.dtype) -> np.ndarray:
    from pyarrow import fs

    system, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
    with system.open_input_file(name) as stream:
        return np.frombuffer(stream.read_at(n_tokens * dtype.itemsize, first * dtype.itemsize), dtype)


def documents_in_files(spark: SparkSession, path: str, end_id: int, dtype: str = "<u2",
                       block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file, document, start, n_tokens, closed`` for every document in the token files below ``path``.

    Documents are numbered from 0 in each file.  ``n_tokens`` leaves out the
    end token.  Tokens after a file's last end token are a document that is
    not ``closed``.  Empty files have no documents, and two end tokens in a row
    enclose an empty one.  Each file must hold whole ids of type ``dtype``.
    """
    kind = np.dtype(dtype)
    blocks = file_blocks(spark, path, kind.itemsize, block_tokens).repartition("file", "block")

    def ends(row: dict) -> np.ndarray:
        return np.flatnonzero(read_block(row["file"], row["first"], row["n_tokens"], kind) == end_id) + row["first"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            found = ends(row)
            yield pa.RecordBatch.from_pylist([row | {
                "n_ends": len(found), "last_end": int(found[-1]) if len(found) else -1}])

    counts = materialize(blocks.mapInArrow(
        counted, "file string, block long, first long, n_tokens long, total long, n_ends long, last_end long"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = counts.select("file", "block", "first", "n_tokens", "total",
                             F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("documents_before"),
                             F.coalesce(F.max("last_end").over(before), F.lit(-1)).alias("end_before"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            found = ends(row)
            closed = np.ones(len(found), bool)
            last = found[-1] if len(found) else row["end_before"]
            if row["first"] + row["n_tokens"] == row["total"] and last < row["total"] - 1:
                found, closed = np.append(found, row["total"]), np.append(closed, False)
            starts = np.append(row["end_before"], found[:-1])[:len(found)] + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["file"]] * len(found), pa.string()), pa.array(row["documents_before"] + np.arange(len(found))),
                 pa.array(starts), pa.array(found - starts), pa.array(closed)],
                names=["file", "document", "start", "n_tokens", "closed"])

    return stitched.repartition("file", "block").mapInArrow(
        listed, "file string, document long, start long, n_tokens long, closed boolean")

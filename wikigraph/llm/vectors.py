"""Whole-number vectors out of columns of floating-point arrays.

Components become ``floor(256 * c)``.  Sums and products of such numbers are
exact, so results do not depend on how Spark splits the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def common_size(df: DataFrame, column: str) -> int:
    """Number of components that most vectors of ``column`` have; of several, the largest.  0 without any vector."""
    sizes = df.select(F.size(column).alias("size")).where("size > 0").groupBy("size").count()
    row = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return row["size"] if row else 0


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors in ``column``, and those vectors as rows of whole numbers.

    A vector is usable if it has ``size`` components, all of them finite.
    """
    fits = pc.equal(pc.list_value_length(column), size).fill_null(False)
    flat = column.filter(fits).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = flat.reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    places = np.flatnonzero(fits.to_numpy(zero_copy_only=False))[finite]
    return places, np.floor(SCALE * values[finite]).astype(np.int64)


def packed(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of whole numbers."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def unpacked(column: pa.Array, size: int) -> np.ndarray:
    """The rows that ``packed`` made binary."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, size)

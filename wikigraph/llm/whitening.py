"""Whitened projections of vectors on their leading principal components.

The components are found by Chebyshev-filtered subspace iteration.  A block of
orthonormal vectors Q is multiplied with the covariance again and again; each
product is one pass over the centred vectors X, which sums X'XQ over all tasks.
A recurrence combines the products into a Chebyshev polynomial of the
covariance that damps the unwanted part of the spectrum.  After each filter the
block is made orthonormal (QR) and turned to its best approximations
(Rayleigh-Ritz).  This ends when the products certify the wanted components.

Only sums of the block's size reach the driver, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikigraph.llm.vectors import common_size, packed, unpacked, whole_vectors
from wikigraph.session import fresh_output_dir

#: Further vectors in the block; they make the filter steep right behind the wanted components.
GUARDS = 28
#: Degree of the polynomial between two Rayleigh-Ritz steps.
DEGREE = 8
#: Largest error of a component's product with the covariance, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
#: Rounding may stop the iteration above the tolerance; from this error on that is a failure.
WORST = 1e-10
#: Most numbers in one stored block of vectors.
BLOCK_NUMBERS = 1 << 19


@dataclass
class Whitening:
    """Leading components of the distinct whole-number vectors of a table."""

    n: int                    # distinct vectors
    sums: np.ndarray          # their sum in each dimension
    components: np.ndarray    # unit eigenvectors of the covariance, one per column
    variances: np.ndarray     # their eigenvalues, falling
    total_variance: float
    identity_error: float     # largest difference between the whitened covariance and the identity


def distinct_blocks(df: DataFrame, column: str, size: int) -> DataFrame:
    """``block``: the distinct whole-number vectors, many to a row, written once and read again for every pass."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([packed(whole_vectors(batch.column(0), size)[1])], names=["x"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_once = max(1, BLOCK_NUMBERS // size)
        for batch in batches:
            for i in range(0, len(batch), at_once):
                block = b"".join(batch.column(0)[i:i + at_once].to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], names=["block"])

    folder = fresh_output_dir(df.sparkSession, "distinct_vectors")
    df.select(column).mapInArrow(whole, "x binary").distinct().mapInArrow(join, "block binary").write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def summed(blocks: DataFrame, size: int, part, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of ``part(vectors)``, an array of ``shape``, over all blocks."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for i in range(len(batch)):
                total += part(unpacked(batch.column(0)[i:i + 1], size))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["slot", "value"])

    sums = blocks.mapInArrow(partial, "slot long, value double").groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(int(np.prod(shape)))
    out[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    return out.reshape(shape)


def leading_components(product, size: int, wanted: int, guards: int = GUARDS, degree: int = DEGREE,
                       seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their eigenvectors as columns.

    ``product(q)`` multiplies the symmetric, non-negative matrix of ``size``
    rows with the columns of ``q``.
    """
    start = np.random.default_rng(seed).standard_normal((size, min(size, wanted + guards)))
    q = np.linalg.qr(start)[0]
    product_q, low, reached = product(q), None, np.inf
    while True:
        inner = q.T @ product_q
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product_q = q @ turn, product_q @ turn
        errors = np.linalg.norm(product_q - q * values, axis=0)
        error = errors[:wanted].max()
        if error <= TOLERANCE * values[0] or error > reached / 2 and error <= WORST * values[0]:
            return values[:wanted], q[:, :wanted]
        if error > 2 * reached:
            raise ArithmeticError(f"components cannot be certified: error {error} at variance {values[0]}")
        reached = error
        # The unwanted spectrum lies below the block's last value.  A random block tells where it starts.
        high = np.median(values) if low is None else values[-1]
        if low is None or values[-1] < low:
            low = max(0.0, values[-1] - errors[-1])
        middle, half = (high + low) / 2, max((high - low) / 2, TOLERANCE * values[0])
        before, now = q, (product_q - middle * q) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (product(now) - middle * now) / half - before
        q = np.linalg.qr(now)[0]
        product_q = product(q)


def fit(df: DataFrame, column: str, wanted: int = 4) -> Whitening | None:
    """Components of the distinct whole-number vectors of ``column``; None if no two vectors differ.

    Vectors that are null, hold a null or non-finite component or have another
    length than most are left out.  Repeated vectors count once.  Components
    without variance are not returned.
    """
    size = common_size(df, column)
    if not size:
        return None
    blocks = distinct_blocks(df, column, size)
    counts = summed(blocks, size, lambda x: np.r_[x.sum(axis=0), np.sum(x * x), len(x)], (size + 2,))
    sums, squares, n = counts[:size].astype(np.int64), int(counts[size]), int(counts[size + 1])
    spread = n * squares - sum(int(s) ** 2 for s in sums)
    if not spread:
        return None
    centre = sums / n

    def product(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - centre
            return centred.T @ (centred @ q)
        return summed(blocks, size, part, q.shape) / n

    total = spread / n ** 2
    variances, components = leading_components(product, size, min(wanted, size))
    there = variances > TOLERANCE * total
    variances, components = variances[there], components[:, there]
    white = components / np.sqrt(variances)
    error = np.abs(white.T @ product(white) - np.eye(len(variances))).max()
    return Whitening(n, sums, components, variances, total, float(error))


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact sum over the dimensions of ``(n * x - sums) ** 2`` for every row of ``x``."""
    largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max())
    kind = np.int64 if x.shape[1] * largest ** 2 < 1 << 63 else object
    off = n * x.astype(kind) - sums.astype(kind)
    total = (off * off).sum(axis=1)
    if kind is object:
        from decimal import Decimal

        total = [Decimal(int(t)) for t in total]
    return pa.array(total).cast(pa.decimal128(38, 0))


def with_whitened(df: DataFrame, column: str, model: Whitening, into: str = "whitening") -> DataFrame:
    """Add ``into``: ``deviation`` and ``whitened``, one number per component; null for vectors that ``fit`` leaves out.

    ``deviation`` is n squared times the squared distance from the mean, exact.
    All rows and other columns stay; one of the name ``into`` is replaced.
    """
    size, white = len(model.sums), model.components / np.sqrt(model.variances)
    centre = model.sums / model.n
    kind = pa.struct([("deviation", pa.decimal128(38, 0)), ("whitened", pa.list_(pa.float64()))])

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def project(column: pa.Array) -> pa.Array:
        places, x = whole_vectors(column, size)
        values = (x - centre) @ white
        ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
        rows = pa.StructArray.from_arrays([deviations(x, model.n, model.sums), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))],
                                          fields=list(kind))
        where = np.full(len(column), -1)
        where[places] = np.arange(len(places))
        return rows.take(pa.array(where, mask=where < 0))

    return df.withColumn(into, project(F.col(column)))

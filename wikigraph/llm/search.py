"""Exact search for the vectors with the largest inner products.

Every query is scored against every row.  The scores themselves are never kept
or moved.  Instead each task counts them in a histogram, and the histograms of
all tasks are added up.  They tell in which bin each query's kth highest score
lies; the next pass divides that bin again, until a bin holds a single score.
A last pass returns the rows that reach it, and ties go to the smaller id.

Queries are taken in blocks of bounded size, each of which is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikigraph.llm.vectors import common_size, packed, unpacked, whole_vectors
from wikigraph.session import fresh_output_dir

#: Bins of a histogram.
BINS = 512
#: Most queries in a block, most numbers in it, and most scores that a task holds at once.
BLOCK_QUERIES, BLOCK_NUMBERS, BLOCK_SCORES = 4096, 1 << 20, 1 << 22
FOUND = "query_id long, rank int, id long, score long"


def scored(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of candidate rows, sorted, and their scores, one row per query; a query's own row scores minus infinity."""
    at_once = max(1, BLOCK_SCORES // len(ids))
    for batch in batches:
        found, x = batch.column(0).to_numpy(), unpacked(batch.column(1), queries.shape[1]).astype(float)
        order = np.argsort(found, kind="stable")
        for i in range(0, len(x), at_once):
            some = order[i:i + at_once]
            scores = queries @ x[some].T
            some = found[some]
            first, last = np.searchsorted(some, ids, "left"), np.searchsorted(some, ids, "right")
            for query in np.flatnonzero(first < last):
                scores[query, first[query]:last[query]] = -np.inf
            yield some, scores


def counted(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, low: np.ndarray, span: int, wanted: np.ndarray) -> DataFrame:
    """``query, wanted, bin, scores``: how many scores lie in each bin of the ``span`` above the query's ``low``.

    Bins below a task's own ``wanted``-th highest score are left out, as that of all tasks is never lower.
    """
    width = -(-span // BINS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, least = np.zeros((len(ids), BINS), np.int64), low
        for _, scores in scored(batches, ids, queries):
            query, place = np.nonzero((scores >= least[:, None]) & (scores < (low + span)[:, None]))
            bins = ((scores[query, place] - low[query]) // width).astype(np.int64)
            total += np.bincount(query * BINS + bins, minlength=total.size).reshape(total.shape)
            enough = total[:, ::-1].cumsum(axis=1)[:, ::-1] >= wanted[:, None]
            least = low + width * np.maximum(enough.sum(axis=1) - 1, 0)
        total[np.arange(BINS) * width < (least - low)[:, None]] = 0
        query, bins = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (query, wanted[query], bins, total[query, bins])],
                                         names=["query", "wanted", "bin", "scores"])

    parts = rows.mapInArrow(count, "query long, wanted long, bin long, scores long")
    return parts.groupBy("query", "wanted", "bin").agg(F.sum("scores").alias("scores"))


def kth_scores(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, longest: float, k: int) -> np.ndarray:
    """The ``k``-th highest score of every query; minus infinity if it has fewer."""
    # No inner product exceeds the product of both lengths.
    reach = np.ceil(np.linalg.norm(queries, axis=1) * longest) + 1
    low, span, wanted = -reach, int(2 * reach.max()) + 1, np.full(len(ids), k)
    down = Window.partitionBy("query").orderBy(F.desc("bin"))
    while True:
        reached = counted(rows, ids, queries, low, span, wanted).withColumn("reached", F.sum("scores").over(down))
        above = F.col("reached") - F.col("scores")
        bins = reached.where((F.col("reached") >= F.col("wanted")) & (above < F.col("wanted"))).select(
            "query", "bin", above.alias("above")).toArrow()
        query, width = bins["query"].to_numpy(), -(-span // BINS)
        found = np.full(len(ids), -np.inf)
        found[query] = low[query] + bins["bin"].to_numpy() * width
        if width == 1:
            return found
        wanted = wanted.copy()
        wanted[query] -= bins["above"].to_numpy()
        low, span = found, width


def nearest_to(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, longest: float, k: int) -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` best rows for every query of one block."""
    least = kth_scores(rows, ids, queries, longest, k)[:, None]

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, scores in scored(batches, ids, queries):
            reach = (scores >= least) & (scores > -np.inf)
            if reach.sum() > k * len(ids):  # many ties: the first k by id are enough
                reach &= (scores > least) | (np.cumsum(scores == least, axis=1) <= k)
            query, place = np.nonzero(reach)
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(some[place]),
                                              pa.array(scores[query, place].astype(np.int64))], names=["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(reaching, "query_id long, id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def top_scores(df: DataFrame, id_column: str, column: str, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, id, score``: for every row where ``is_query`` holds, the ``k`` other rows that score highest.

    The score is the inner product of the vectors' whole numbers.  Equal scores
    rank by id.  A query with fewer other rows gets all of them.  Left out, as
    queries and as candidates, are rows without an id and those whose vector is
    null, holds a null or non-finite component or has another length than most.
    Rows that share a query's id count as the query's own.  Scores are exact up
    to 2 ** 53.
    """
    spark, size = df.sparkSession, common_size(df, column)
    if not size:
        return spark.createDataFrame([], FOUND)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, x = whole_vectors(batch.column(2), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), packed(x), batch.column(1).take(pa.array(places)),
                 pa.array(np.linalg.norm(x.astype(float), axis=1))], names=["id", "x", "is_query", "length"])

    folder = fresh_output_dir(spark, "top_scores")
    some = df.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), is_query, column)
    some.mapInArrow(whole, "id long, x binary, is_query boolean, length double").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    asked = rows.where("is_query")
    n, longest = asked.count(), rows.agg(F.max("length")).first()[0]
    n_blocks = -(-n // min(BLOCK_QUERIES, max(1, BLOCK_NUMBERS // size)))
    for i in range(n_blocks):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == i).select("id", "x").toArrow()
        if len(block):
            ids, queries = block["id"].to_numpy(), unpacked(block["x"], size).astype(float)
            nearest_to(rows.select("id", "x"), ids, queries, longest, k).write.parquet(f"{folder}/found/{i}")
    return spark.read.schema(FOUND).parquet(f"{folder}/found/*") if n else spark.createDataFrame([], FOUND)

"""Global orderings, 1-based positions and top-k reports.

Positions are assigned without a single-partition window: the data is
range-partitioned and sorted, materialized once, and each row's position is
the number of rows in earlier partitions (a tiny per-partition count table)
plus its index inside its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikigraph.session import materialize


def rank_order(rank: str = "rank", title: str = "title") -> list[Column]:
    """Highest rank first, equal ranks by title in code point order."""
    return [F.col(rank).desc(), F.col(title).asc()]


def with_positions(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = (),
                   position: str = "position") -> DataFrame:
    """Add a 1-based ``position`` in ``order_by`` order within each ``partition_by`` group."""
    keys = list(partition_by)
    tagged = materialize(
        df.orderBy(*[F.col(k).asc() for k in keys], *order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()))
    per_part = tagged.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_rows"),
                                                  F.min("_row").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*keys, "_part", "_first",
                              F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (tagged.join(offsets, keys + ["_part"])
            .withColumn(position, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint"))
            .drop("_part", "_row", "_first", "_before"))


def top_k(df: DataFrame, k: int, order_by: Sequence[Column], position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with their positions.

    Planned as a per-partition top-k and a merge of k rows per partition, so
    only k rows ever meet in one task.
    """
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order_by)).cast("bigint"))


def cut_ranking(ranks: DataFrame, n: int, min_pages: int = 0, min_multiple: float | None = None,
                limit: int | None = None) -> DataFrame:
    """Decide which rows of a ranking are reported, with their positions.

    Nothing when fewer than ``min_pages`` pages are counted (``min_pages=6``
    reports nothing for graphs of five counted pages or fewer); with ``min_multiple`` only
    ranks of at least ``min_multiple / n``; with ``limit`` only the first
    ``limit`` rows.  Returns (position, title, rank).
    """
    if n < min_pages:
        return ranks.select(F.lit(0).cast("bigint").alias("position"), "title", "rank").limit(0)
    kept = ranks if min_multiple is None else ranks.where(F.col("rank") >= F.lit(min_multiple / n))
    if limit is not None:
        return top_k(kept, limit, rank_order()).select("position", "title", "rank")
    return with_positions(kept, rank_order()).select("position", "title", "rank")

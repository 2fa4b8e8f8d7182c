"""Approximate reports computed in bounded memory.

* distinct counts: HyperLogLog++ (``approx_count_distinct``), 1% standard error.
* heavy link targets: Spark's frequent-items summary (Karp, Schenker and
  Papadimitriou) keeps at most 1/support counters per partition and never
  misses an item above the support; the few candidates it returns are then
  counted exactly in one more pass, with the candidate set broadcast (its
  size is bounded by 1/support).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikigraph.operators import graph as g
from wikigraph.sources.tables import dump_records


def approx_distinct_link_targets(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct link targets and distinct pages of the dump, in one pass.

    Both sketches are built by one aggregation over the pair targets and the
    record titles, tagged by their side.
    """
    graph = g.build_link_graph(dump_records(spark, tables_dir))
    values = (graph.pairs.select(F.lit("t").alias("side"), F.col("dst").alias("v"))
              .unionByName(graph.record_links.select(F.lit("p").alias("side"), F.col("title").alias("v"))))
    return values.agg(
        F.approx_count_distinct(F.when(F.col("side") == "t", F.col("v")), rsd).alias("targets"),
        F.approx_count_distinct(F.when(F.col("side") == "p", F.col("v")), rsd).alias("pages"))


def heavy_hitters(values: DataFrame, column: str, share: float, support: float) -> DataFrame:
    """Values holding at least ``share`` of all rows, with exact counts.

    ``support`` (below ``share``) is the frequent-items threshold used to
    pick candidates; every value at or above it is among them.
    """
    total = values.count()
    if total == 0:
        return values.select(column, F.lit(0).cast("bigint").alias("links")).limit(0)
    candidates = values.stat.freqItems([column], support).first()[0]
    spark = values.sparkSession
    cand = spark.createDataFrame([(c,) for c in candidates if c is not None], f"{column} string")
    counted = (values.join(F.broadcast(cand), column, "left_semi")
               .groupBy(column).agg(F.count(F.lit(1)).alias("links")))
    return counted.where(F.col("links") >= F.lit(share * total))


def approx_heavy_link_targets(spark: SparkSession, tables_dir: str, share: float = 0.01,
                              support: float = 0.005) -> DataFrame:
    """Link targets that take at least ``share`` of all candidate pairs."""
    pairs = g.build_link_graph(dump_records(spark, tables_dir)).pairs.select("dst")
    return heavy_hitters(pairs, "dst", share, support).select(F.col("dst").alias("target"), "links")

"""Groups of rows that links connect, and joins with tables that may be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikigraph.session import materialize


#: Most rows of a small table that are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 200_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def if_small(df: DataFrame) -> DataFrame:
    """``df``, written once, to be broadcast if its counted rows allow it."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def lowest_neighbours(links: DataFrame) -> DataFrame:
    """``a, b, low`` for each link in both directions; ``low`` is the lowest of ``a`` and all it links to."""
    both = links.union(links.select("b", "a"))
    return both.join(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "a")


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``): the lowest node that links lead to.

    Links are turned into stars around the lowest nodes: first higher
    neighbours move to the lowest one, then lower ones, until nothing changes.
    The number of links never grows, and steps grow with the logarithm of the
    longest path.  Nulls and links of a node to itself are left out.
    """
    links = materialize(links.select("a", "b").where("a != b").distinct())
    seen = None
    while True:
        large = lowest_neighbours(links).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = large.where("a != b").distinct()
        down = stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lows = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lows)
        links = materialize(small.where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = now

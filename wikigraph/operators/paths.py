"""Paths through a graph of titles: where chains lead, and how far pages are from a start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikigraph.session import fresh_output_dir, materialize


def chain_ends(steps: DataFrame) -> DataFrame:
    """(title, end, hops) for every row of ``steps`` (title, next; one row per title).

    ``end`` is the first title on the way that has no next one, and ``hops`` the
    steps to it.  Both are null if the way never ends.

    Each round every open way goes on by the whole way that the title it has
    reached has found, so the distance doubles, and a chain of length n takes
    about log2(n) rounds.  If a round closes no way, the open ones are loops or
    lead into them: any longer chain would hold titles that are just far enough
    from its end.
    """
    known = steps.select(F.col("title").alias("next"), F.lit(True).alias("open"))
    ways = materialize(steps.join(known, "next", "left").select(
        "title", F.col("next").alias("end"), F.lit(1).alias("hops"), F.coalesce("open", F.lit(False)).alias("open")))
    left = ways.where("open").count()
    while left:
        reached = ways.select(F.col("title").alias("end"), F.col("end").alias("further"), F.col("hops").alias("more"),
                              F.col("open").alias("still_open"))
        # Hops of loops would double without limit; they are not reported.
        on = ways.where("open").join(reached, "end").select(
            "title", F.col("further").alias("end"), F.when(~F.col("still_open"), F.col("hops") + F.col("more")).otherwise(
                F.least(F.col("hops").cast("long") * 2, F.lit(1 << 30)).cast("int")).alias("hops"), F.col("still_open").alias("open"))
        # Stored by title, which the next round looks up; its plan must not carry what this one's join knew of its rows.
        ways = materialize(ways.where("not open").unionByName(on).repartition("title"))
        before, left = left, ways.where("open").count()
        if left == before:
            break
    ended = ~F.col("open")
    return ways.select("title", F.when(ended, F.col("end")).alias("end"), F.when(ended, F.col("hops")).alias("hops"))


def distances_from(edges: DataFrame, start: DataFrame) -> DataFrame:
    """(title, distance): the fewest edges (src, dst) from any title of ``start`` to each title they lead to.

    A breadth-first search.  In each round only the pages that the last one
    reached join the edges.  Every round's new pages are written to a folder of
    their own, from which the next round reads all pages found so far, so the
    plan does not grow and a lost executor repeats one round at most.
    """
    spark, folder, distance = edges.sparkSession, fresh_output_dir(edges.sparkSession, "distances"), 0
    links = materialize(edges.where("src != dst").select("src", "dst").distinct())
    new = start.select("title").distinct()
    while True:
        new.write.parquet(f"{folder}/distance={distance}")
        reached = spark.read.schema("title string, distance int").option("basePath", folder).parquet(folder)
        newest = reached.where(F.col("distance") == distance)
        if newest.isEmpty():
            return reached
        ahead = links.join(newest.select(F.col("title").alias("src")), "src", "left_semi").select(F.col("dst").alias("title"))
        new = ahead.distinct().join(reached.select("title"), "title", "left_anti")
        distance += 1

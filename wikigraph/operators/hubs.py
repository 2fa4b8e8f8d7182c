"""Hub and authority scores: good link lists point at good pages, which good link lists point at."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wikigraph.operators.rank import LIST_TARGETS, numbered_edges, place_lists, target_lists, weighted_edges
from wikigraph.session import materialize

ROUNDS = 20


def _stored(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Lists of the ``dst`` of every ``src``, stored by ``src``; those of a ``src`` with very many stand apart, in any task."""
    lists = materialize(target_lists(weighted_edges(edges)))
    many = lists.where(F.col("out_degree") > LIST_TARGETS)
    return place_lists(lists.where(F.col("out_degree") <= LIST_TARGETS)), None if many.isEmpty() else many


def _passed_on(lists: tuple[DataFrame, DataFrame | None], scores: DataFrame) -> DataFrame:
    """(page, score): for each target of the lists the sum of the scores of the pages that list it."""
    few, many = lists
    starts = scores.withColumnRenamed("page", "src")
    shares = few.join(starts, "src").select("targets", "links", "score")
    if many is not None:
        wide = starts.join(F.broadcast(many.select("src").distinct()), "src", "left_semi")
        shares = shares.union(many.join(F.broadcast(wide), "src").select("targets", "links", "score"))
    return shares.select((F.col("score") * F.col("links")).alias("score"), "targets").select(
        F.explode("targets").alias("page"), "score").groupBy("page").agg(F.sum("score").alias("score"))


def _unit(scores: DataFrame) -> DataFrame | None:
    """``scores`` stored, and divided by the root of the sum of their squares; None if there are none."""
    observation = Observation(f"squares_{uuid.uuid4().hex[:8]}")
    stored = materialize(scores.observe(observation, F.sum(F.col("score") * F.col("score")).alias("squares")), in_place=True)
    squares = observation.get.get("squares")
    return stored.select("page", (F.col("score") / math.sqrt(squares)).alias("score")) if squares else None


def hubs_and_authorities(pages: DataFrame, edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(title, authority, hub) of every page of ``pages`` after ``rounds`` rounds over ``edges`` (src, dst).

    All hub scores start at 1.  In a round, a page's authority becomes the sum of
    the hub scores that link to it, and its hub score the sum of the
    authorities that it links to.  The squares of each score add up to 1; without
    any edge all scores are 0.  Dividing by a common factor changes no
    proportion, so scores are only scaled once a round, and the sum of squares
    is observed while they are stored.

    Pages are numbered, and the edges are stored once by source and once by
    target, next to the scores that they pass on.  So only partial sums move.
    """
    pages = materialize(pages.select("title").withColumn("page", F.monotonically_increasing_id()))
    edges = materialize(numbered_edges(edges.select("src", "dst"), pages))
    out, back = _stored(edges), _stored(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    hubs = edges.select(F.col("src").alias("page")).distinct().withColumn("score", F.lit(1.0))
    authorities = None
    for i in range(rounds):
        authorities = _passed_on(out, hubs)
        if i == rounds - 1:
            authorities = _unit(authorities)
        hubs = authorities and _unit(_passed_on(back, authorities))
        if hubs is None:
            return pages.select("title", F.lit(0.0).alias("authority"), F.lit(0.0).alias("hub"))
    named = [scores.withColumnRenamed("score", name) for scores, name in ((authorities, "authority"), (hubs, "hub"))]
    return pages.join(named[0], "page", "left").join(named[1], "page", "left").select(
        "title", *[F.coalesce(name, F.lit(0.0)).alias(name) for name in ("authority", "hub")])

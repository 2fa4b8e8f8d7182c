"""Pages that are linked together: counts of shared in-links and the most similar pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikigraph.operators.order import with_positions
from wikigraph.session import materialize

#: Links of one page that are paired with each other in one piece of work.
LIST_PIECE = 500


def numbered_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct edges (src, dst) as numbers, and their (id, title): ids follow the titles' code point order."""
    titles = edges.select(F.explode(F.array("src", "dst")).alias("title")).distinct()
    ids = materialize(with_positions(titles, [F.col("title")], position="id").select("id", "title"))
    numbered = edges.select("src", "dst").distinct()
    for end in ("src", "dst"):
        numbered = numbered.join(ids.withColumnRenamed("title", end), end).drop(end).withColumnRenamed("id", end)
    return numbered, ids


def shared_sources(edges: DataFrame, piece: int = LIST_PIECE) -> DataFrame:
    """(a, in_a, b, in_b, shared): for all dst a < b, how many src link to both, and to each of them.

    ``edges`` (src, dst) holds no row twice.  The links of one source are split
    into pieces of about ``piece``, and every two pieces meet in a key of their
    own, so a long list is shared out over many tasks.  Pairs are counted where
    they arise, before the shuffle.
    """
    in_links = edges.groupBy("dst").agg(F.count("*").alias("n"))
    pieces = edges.groupBy("src").agg(F.ceil(F.count("*") / piece).cast("int").alias("pieces"))
    placed = materialize(edges.join(pieces, "src").join(in_links, "dst").withColumn(
        "own", F.pmod(F.xxhash64("dst"), F.col("pieces")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))))
    a = placed.select("src", F.col("own").alias("i"), F.col("other").alias("j"), F.col("dst").alias("a"), F.col("n").alias("in_a"))
    b = placed.select("src", F.col("other").alias("i"), F.col("own").alias("j"), F.col("dst").alias("b"), F.col("n").alias("in_b"))
    return a.join(b, ["src", "i", "j"]).where("a < b").groupBy("a", "in_a", "b", "in_b").agg(F.count("*").alias("shared"))


def most_related(edges: DataFrame, k: int = 10, piece: int = LIST_PIECE) -> DataFrame:
    """(title, position, related, shared, similarity): the ``k`` titles that are most often linked together with each.

    ``similarity`` is the number of sources that link to both titles, divided by
    those that link to either.  Ties go to the larger ``shared``, then to the
    title that comes first.  Parallel edges count once.
    """
    numbered, ids = numbered_edges(edges)
    either = F.col("in_a") + F.col("in_b") - F.col("shared")
    pairs = shared_sources(numbered, piece).select("a", "b", "shared", (F.col("shared") / either).alias("similarity"))
    ends = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")), F.struct(F.col("b").alias("id"), F.col("a").alias("other")))
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), F.desc("shared"), "other")
    top = (pairs.select(F.explode(ends).alias("ends"), "shared", "similarity").select("ends.*", "shared", "similarity")
           .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k))
    return top.join(ids, "id").join(ids.select(F.col("id").alias("other"), F.col("title").alias("related")), "other").select(
        "title", "position", "related", "shared", "similarity")

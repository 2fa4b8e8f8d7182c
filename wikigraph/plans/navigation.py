"""Jobs on how readers get from page to page: redirects, clicks and related pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikigraph.functions import metadata as md, wikitext as wt
from wikigraph.operators import extract, graph as g, paths, related
from wikigraph.plans.snapshot import current_records, link_rank_latest_snapshot, snapshot_link_edges
from wikigraph.session import materialize
from wikigraph.sources.tables import dump_records

#: Most single characters in which a misspelt link differs from the title that was meant.
MAX_EDITS = 2
START_PAGE = "Community_Noticeboard"


def redirect_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each redirect page finally leads: to a page, to a missing title or round in a loop.

    Redirects are those of the current record of every title.  ``hops`` counts
    the redirects followed; a loop, and a page that leads into one, has neither
    ``destination`` nor ``hops``.
    """
    current = materialize(current_records(dump_records(spark, tables_dir), redirect=md.redirect_target(F.col("xml"))).select(
        "title", wt.normalize_title("redirect").alias("next")))
    redirects = current.where(F.col("next").isNotNull())
    ends = paths.chain_ends(redirects).withColumnRenamed("end", "destination")
    pages = current.select(F.col("title").alias("destination"), F.lit("page").alias("found"))
    outcome = F.when(F.col("destination").isNull(), "loop").otherwise(F.coalesce("found", F.lit("missing")))
    return redirects.join(ends, "title").join(pages, "destination", "left").select(
        "title", F.col("next").alias("redirects_to"), outcome.alias("outcome"), "destination", "hops")


def click_distances(spark: SparkSession, tables_dir: str, start: str = START_PAGE) -> DataFrame:
    """The fewest clicks from the page ``start`` to every page; null for pages that no reader reaches from it.

    If ``start`` is not a page, no page is reached.
    """
    records = extract.distinct_record_links(dump_records(spark, tables_dir))
    graph = g.graph_from_record_links(materialize(records))
    pages = materialize(graph.vertices)
    found = paths.distances_from(graph.edges, pages.where(F.col("title") == start))
    return pages.join(found, "title", "left").select("title", F.col("distance").alias("clicks"))


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pages most often linked together with every page of the current snapshot, for further reading."""
    return related.most_related(materialize(snapshot_link_edges(spark, tables_dir)))


def redirect_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redirect pages that links point at, with the links' number, to audit links that ranks treat as ordinary ones.

    Here a title is a redirect page if any of its records redirects, whatever the others do.
    """
    records = materialize(extract.distinct_records(
        dump_records(spark, tables_dir), title=wt.normalize_title(wt.record_title("xml")), links=wt.record_links("xml"),
        redirects=md.redirect_target(F.col("xml")).isNotNull()).where("title != ''"))
    pages = records.groupBy("title").agg(F.count_if("redirects").alias("redirect_records"), F.count("*").alias("records"))
    redirects = pages.where("redirect_records > 0").withColumnRenamed("title", "target")
    # Only links to redirect pages leave the map side; per source page they are counted before their targets meet.
    links = extract.candidate_link_pairs(records).select("src", F.col("dst").alias("target")).join(redirects, "target", "left_semi")
    counts = links.groupBy("target", "src").agg(F.count("*").alias("n")).groupBy("target").agg(
        F.sum("n").alias("links"), F.count("*").alias("linking_pages"))
    return counts.join(redirects, "target").select("target", "links", "linking_pages", "redirect_records", "records")


def title_completions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-ranked pages for every beginning of a page title, to fill a search box while readers type.

    Case doesn't matter.  Ranks that agree to 12 decimal places are ties and go by title.
    """
    ranked = link_rank_latest_snapshot(spark, tables_dir).withColumn("typed", F.lower("title"))
    beginnings = ranked.select("title", "rank", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("typed")), lambda n: F.substr("typed", F.lit(1), n))).alias("prefix"))
    # Each task first cuts its own pages to k per beginning, so a common first letter is no single task's work.
    best = Window.partitionBy("prefix").orderBy(F.round("rank", 12).desc(), "title")
    return beginnings.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "prefix", "position", "title", "rank")


def piece(title: Column, length: Column, i: int, edits: int, shift: int = 0) -> Column:
    """A hash of piece ``i`` of a title of ``length`` that is cut into ``edits + 1`` pieces, read ``shift`` characters further on.

    Pieces only choose the titles to compare, so two pieces with one hash do no harm.
    """
    start, end = (F.floor(length * j / (edits + 1)).cast("int") for j in (i, i + 1))
    return F.when(start + shift >= 0, F.xxhash64(length, F.lit(i), F.substr(title, start + shift + 1, end - start)))


def pieces_of_close_titles(target: Column, edits: int) -> Column:
    """The pieces of ``target`` that a title within ``edits`` edits of it can have, each once.

    Of the ``edits + 1`` pieces of such a title, one piece ``i`` is whole and has
    exactly ``i`` edits before it, so at most ``edits - i`` behind it.  It is
    therefore moved by at most ``i`` places from the start, and by at most
    ``edits - i`` places as counted from the end.
    """
    found = []
    for longer in range(-edits, edits + 1):
        length = F.length(target) + longer
        for i in range(edits + 1):
            shifts = range(max(-i, -longer - (edits - i)), min(i, -longer + (edits - i)) + 1)
            found += [F.when(length >= 0, piece(target, length, i, edits, shift)) for shift in shifts]
    return F.array_distinct(F.array_compact(F.array(*found)))


def closest_titles(wanted: DataFrame, pages: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """(target, suggestion, distance): for each ``target`` of ``wanted`` the closest title of ``pages`` (title, in_degree).

    The distance counts single characters to insert, delete or replace, and is
    at most ``edits``.  Ties go to the page with more links into it, then to the
    first title.  Targets without such a page have no row.

    Pages are cut into one piece more than there are edits.  One piece then
    survives near its place, so only titles that share a piece are compared.
    """
    length = F.length("title")
    stored = pages.select("title", "in_degree", F.explode(F.array(*[piece(F.col("title"), length, i, edits) for i in range(edits + 1)])).alias("key"))
    looked_up = wanted.select("target", F.explode(pieces_of_close_titles(F.col("target"), edits)).alias("key"))
    apart = F.levenshtein("target", "title", edits)
    found = looked_up.join(stored, "key").select("target", "title", "in_degree", apart.alias("distance")).where("distance >= 0")
    best = F.min(F.struct("distance", (-F.col("in_degree")).alias("fewer"), "title")).alias("best")
    return found.groupBy("target").agg(best).select("target", F.col("best.title").alias("suggestion"), "best.distance")


def red_link_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every link target that is no page, the page whose title is closest to what was written, if one is close."""
    graph = g.graph_from_record_links(materialize(extract.distinct_record_links(dump_records(spark, tables_dir))))
    missing = materialize(graph.pairs.groupBy(F.col("dst").alias("target")).agg(F.count("*").alias("links")).join(
        graph.vertices.select(F.col("title").alias("target")), "target", "left_anti"))
    return closest_titles(missing, materialize(graph.roles)).join(missing, "target").select("target", "suggestion", "distance", "links")

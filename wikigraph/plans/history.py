"""The link graph after every dump, from one pass over all of them.

Each incremental dump adds records.  A title's current record changes when a
dump brings a newer revision, and then stays until the next change.  So every
record that is ever current has an interval of dump dates, and so has every
link.  The graph after any dump, and what a dump changes, follow from the
intervals; no graph is built again for each dump.

The state after a date holds all records dated then or earlier, and those
without a date.  All dump files of one date count as one dump.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikigraph.functions import metadata as md, wikitext as wt
from wikigraph.operators import rank as r
from wikigraph.operators.order import rank_order, with_positions
from wikigraph.session import materialize
from wikigraph.sources.tables import dump_records

#: Stands for a missing date: undated records are there before any dump, and undated revisions are the oldest.
EARLIEST = "0001-01-01"
DATE = ["dump_date"]
#: Dates whose ranks are columns of one row.
SPAN = 16


def dump_dates(records: DataFrame) -> list[datetime.date]:
    """Dates of all dumps, in order."""
    dates = records.select(md.dump_date(F.col("dump_name")).alias("date")).where("date is not null").distinct()
    return [row.date for row in dates.orderBy("date").collect()]


def current_intervals(records: DataFrame) -> DataFrame:
    """(title, since, until, links, born): one row for each record that is current for its title for a while.

    It is current from the dump of ``since`` on, up to and without that of
    ``until`` (null: still).  ``born`` is the date of the title's first record.
    """
    read = records.where(F.col("xml").isNotNull()).select(
        wt.normalize_title(wt.record_title("xml")).alias("title"),
        F.coalesce(md.dump_date(F.col("dump_name")), F.lit(EARLIEST).cast("date")).alias("since"),
        F.struct(F.coalesce(md.revision_timestamp(F.col("xml")), F.lit(EARLIEST).cast("timestamp")).alias("rev_timestamp"),
                 "fetched_at", "record_id").alias("age"), wt.record_links("xml").alias("links")).where("title != ''")
    # At most one row per title and dump is left for the windows, however many records a title has.
    best = read.groupBy("title", "since").agg(F.max(F.struct("age", "links")).alias("best"))
    in_order = Window.partitionBy("title").orderBy("since")
    newest_before = F.max("best.age").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    winners = best.withColumn("before", newest_before).withColumn("born", F.min("since").over(Window.partitionBy("title"))).where(
        F.col("before").isNull() | (F.col("best.age") > F.col("before")))
    return winners.select("title", "since", F.lead("since").over(in_order).alias("until"), "best.links", "born")


def edge_intervals(current: DataFrame) -> DataFrame:
    """(src, dst, since, until) of every link while its source's record is current and its target exists."""
    pages = current.select(F.col("title").alias("dst"), "born").distinct()
    links = current.select(F.col("title").alias("src"), F.explode("links").alias("dst"), "since", "until")
    return links.join(pages, "dst").select("src", "dst", F.greatest("since", "born").alias("since"), "until").where(
        F.col("until").isNull() | (F.col("since") < F.col("until")))


def link_changes_between_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that each dump after the first adds to the current graph or removes from it.

    Applied in date order to the first dump's graph, they give the current one.
    """
    records = dump_records(spark, tables_dir)
    first = records.agg(F.min(md.dump_date(F.col("dump_name")))).first()[0]
    ends = F.array(F.struct(F.col("since").alias("dump_date"), F.lit(1).alias("change")),
                   F.struct(F.col("until").alias("dump_date"), F.lit(-1).alias("change")))
    # A link that the old and the new record both have ends and starts on one date, which adds up to no change.
    net = (edge_intervals(materialize(current_intervals(records))).select("src", "dst", F.explode(ends).alias("end"))
           .select("end.*", "src", "dst").where(F.col("dump_date") > F.lit(first).cast("date"))
           .groupBy("dump_date", "src", "dst").agg(F.sum("change").alias("net")).where("net != 0"))
    return net.select("dump_date", "src", "dst", F.when(F.col("net") > 0, "added").otherwise("removed").alias("change"))


def by_span(rows: DataFrame, dates: list[datetime.date], since: str, until: str | None = None) -> DataFrame:
    """``rows`` with ``span`` and ``present``, for each span of ``SPAN`` dates that overlaps ``since`` to ``until``.

    Bit k of ``present`` tells whether the row counts on date k of the span.
    """
    known = F.array(*[F.lit(d) for d in dates]).cast("array<date>")

    def earlier(name: str) -> Column:
        return F.size(F.filter(known, lambda d: d < F.col(name)))

    last = F.lit(len(dates)) if until is None else F.when(F.col(until).isNull(), len(dates)).otherwise(earlier(until))
    placed = rows.withColumn("_from", earlier(since)).withColumn("_to", last).where("_from < _to")
    spans = placed.withColumn("span", F.explode(F.expr(f"sequence(int(_from div {SPAN}), int((_to - 1) div {SPAN}))")))
    first, end = F.expr(f"greatest(_from - span * {SPAN}, 0)"), F.expr(f"least(_to - span * {SPAN}, {SPAN})")
    bits = F.array(*[F.lit((1 << k) - 1) for k in range(SPAN + 1)])
    return spans.withColumn("present", (bits[end] - bits[first]).cast("int")).drop("_from", "_to")


def _on(bits: str, k: int) -> Column:
    return F.col(bits).bitwiseAND(1 << k) != 0


def ranks_after_dumps(records: DataFrame, dates: list[datetime.date], iterations: int = r.ITERATIONS,
                      damping: float = r.DAMPING) -> DataFrame:
    """(dump_date, title, rank): ranks of the snapshot after each dump.

    The graphs of all dates are ranked together, so the number of jobs doesn't
    grow with the number of dumps.  A link is one row for a whole span of dates,
    and a page's ranks on these dates are columns of one row, so links that stay
    are not stored again for every date.  Sums are exact, as in ``rank_step``.
    """
    if not dates:
        return records.sparkSession.createDataFrame([], "dump_date date, title string, rank double")
    current, each = materialize(current_intervals(records)), range(SPAN)
    edges = materialize(by_span(edge_intervals(current), dates, "since", "until").select("span", "src", "dst", "present").repartition(
        "span", "src"), in_place=True)
    none = F.lit(0)
    ends = (by_span(current.select("title", "born").distinct(), dates, "born").select("span", "title", "present", none.alias("out"), none.alias("in"))
            .unionByName(edges.select("span", F.col("src").alias("title"), none.alias("present"), F.col("present").alias("out"), none.alias("in")))
            .unionByName(edges.select("span", F.col("dst").alias("title"), none.alias("present"), none.alias("out"), F.col("present").alias("in"))))
    pages = materialize(ends.groupBy("span", "title").agg(
        F.bit_or("present").alias("present"), F.bit_or("in").alias("linked"),
        *[F.sum(_on("out", k).cast("int")).cast("int").alias(f"degree_{k}") for k in each]), in_place=True)
    # Listed pages are a source or no target; their number is N.
    listed = [_on("present", k) & ((F.col(f"degree_{k}") > 0) | ~_on("linked", k)) for k in each]
    counted = pages.groupBy("span").agg(*[F.sum(x.cast("long")).alias(f"n_{k}") for k, x in enumerate(listed)]).collect()
    n = {row["span"] * SPAN + k: row[f"n_{k}"] for row in counted for k in each}

    def of_date(k: int, value: Callable[[int], float]) -> Column:
        return F.array(*[F.lit(value(n[i]) if n.get(i) else 0.0) for i in range(k, len(dates) + SPAN, SPAN)])[F.col("span")]

    ranks = pages.select("*", *[F.when(x, of_date(k, lambda m: 1 / m)).alias(f"rank_{k}") for k, x in enumerate(listed)])
    for i in range(iterations):
        shares = ranks.select("span", F.col("title").alias("src"), *[
            F.when(F.col(f"degree_{k}") > 0, F.col(f"rank_{k}") / F.col(f"degree_{k}")).cast(r.EXACT_SUM_TYPE).alias(f"share_{k}") for k in each])
        received = edges.join(shares, ["span", "src"]).groupBy("span", F.col("dst").alias("title")).agg(
            *[F.sum(F.when(_on("present", k), F.col(f"share_{k}"))).cast("double").alias(f"inbound_{k}") for k in each])
        ranks = materialize(pages.join(received, ["span", "title"], "left").select(*pages.columns, *[
            (damping * F.coalesce(f"inbound_{k}", F.lit(0.0)) + of_date(k, lambda m: (1 - damping) / m)).alias(f"rank_{k}") for k in each]),
            in_place=True)
    known = F.array(*[F.lit(d) for d in dates])
    dated = F.array(*[F.when(_on("present", k), F.struct(F.get(known, F.col("span") * SPAN + k).alias("dump_date"), F.col(f"rank_{k}").alias("rank")))
                      for k in each])
    return ranks.select("title", F.explode(F.array_compact(dated)).alias("at")).select("at.dump_date", "title", "at.rank")


def rank_change_between_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's rank and position after each dump, next to those after the one before.

    The first dump is the starting state and has no rows; the previous values of a new page are null.
    """
    records = dump_records(spark, tables_dir)
    dates = dump_dates(records)
    ranked = materialize(with_positions(ranks_after_dumps(records, dates), rank_order(), DATE))
    follows = spark.createDataFrame(list(zip(dates, dates[1:])), "dump_date date, next date")
    previous = ranked.join(F.broadcast(follows), "dump_date").select(
        F.col("next").alias("dump_date"), "title", F.col("rank").alias("previous_rank"), F.col("position").alias("previous_position"))
    later = ranked.join(F.broadcast(follows.select(F.col("next").alias("dump_date"))), "dump_date", "left_semi")
    return later.join(previous, ["dump_date", "title"], "left").select(
        "dump_date", "title", "rank", "position", "previous_rank", "previous_position")

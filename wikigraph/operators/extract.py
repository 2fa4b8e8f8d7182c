"""From dump records to titled records, link spans and candidate link pairs.

A record is a ``dump_records`` row with non-null xml; rows sharing a
``record_id`` are copies of one record.  Per-record columns are computed
from the xml before the copies are collapsed, so the raw xml never crosses
a shuffle: only the record id and the small derived columns do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikigraph.functions import wikitext as wt


def distinct_records(dump_records: DataFrame, **derived: Column) -> DataFrame:
    """One row per record: ``record_id`` plus ``derived`` columns of its xml."""
    columns = [F.col("record_id")] + [expr.alias(name) for name, expr in derived.items()]
    return (dump_records.where(F.col("xml").isNotNull())
            .select(*columns)
            .dropDuplicates(["record_id"]))


def record_titles(dump_records: DataFrame) -> DataFrame:
    """(record_id, title): the raw title of every record."""
    return distinct_records(dump_records, title=wt.record_title("xml"))


def normalized_titles(dump_records: DataFrame) -> DataFrame:
    """(record_id, title) with spaces turned into underscores."""
    return distinct_records(dump_records, title=wt.normalize_title(wt.record_title("xml")))


def titled_records(dump_records: DataFrame) -> DataFrame:
    """(record_id, title) of records whose normalized title is not empty."""
    return normalized_titles(dump_records).where(F.col("title") != "")


def record_bodies(dump_records: DataFrame) -> DataFrame:
    """(record_id, title, body) of titled records; body null when missing."""
    return (dump_records.where(F.col("xml").isNotNull())
            .select("record_id",
                    wt.normalize_title(wt.record_title("xml")).alias("title"),
                    wt.record_body("xml").alias("body"))
            .where(F.col("title") != "")
            .dropDuplicates(["record_id"]))


def record_spans(dump_records: DataFrame) -> DataFrame:
    """(record_id, title, spans) for titled records; spans null without a body."""
    return (dump_records.where(F.col("xml").isNotNull())
            .select("record_id",
                    wt.normalize_title(wt.record_title("xml")).alias("title"),
                    wt.link_spans(wt.record_body("xml")).alias("spans"))
            .where(F.col("title") != "")
            .dropDuplicates(["record_id"]))


def explode_spans(spans: DataFrame) -> DataFrame:
    """(record_id, seq, span): one row per span, seq 1-based in body order."""
    return (spans.select("record_id", F.posexplode("spans").alias("pos", "span"))
            .select("record_id", (F.col("pos") + 1).cast("int").alias("seq"), "span"))


def raw_link_spans(dump_records: DataFrame) -> DataFrame:
    return explode_spans(record_spans(dump_records))


def article_links(dump_records: DataFrame) -> DataFrame:
    """Spans without ``:`` or ``#``, keeping their position among all spans."""
    return raw_link_spans(dump_records).where(wt.is_article_span(F.col("span")))


def link_targets_unlabeled(dump_records: DataFrame) -> DataFrame:
    return article_links(dump_records).select(
        "record_id", "seq", wt.span_target(F.col("span")).alias("target"))


def nonblank_link_targets(dump_records: DataFrame) -> DataFrame:
    return (link_targets_unlabeled(dump_records)
            .where(wt.is_nonblank(F.col("target")))
            .select("record_id", "seq", wt.normalize_title(F.col("target")).alias("target")))


def distinct_record_links(dump_records: DataFrame) -> DataFrame:
    """(record_id, title, links): each titled record's distinct cleaned targets."""
    return (dump_records.where(F.col("xml").isNotNull())
            .select("record_id",
                    wt.normalize_title(wt.record_title("xml")).alias("title"),
                    wt.record_links("xml").alias("links"))
            .where(F.col("title") != "")
            .dropDuplicates(["record_id"]))


def candidate_link_pairs(record_links: DataFrame) -> DataFrame:
    """(record_id, src, dst): one candidate edge per record and distinct target."""
    return record_links.select("record_id", F.col("title").alias("src"),
                               F.explode("links").alias("dst"))

"""Loading and validating dump records before extraction.

Re-delivered records (same ``record_id``) are collapsed to one copy, broken
records are set aside with a reason, and the typed page table is written so
that rerunning the load adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikigraph.functions import metadata as md, wikitext as wt
from wikigraph.session import fresh_output_dir, path_exists
from wikigraph.sources.tables import dump_records

COPY_COLUMNS = ("dump_name", "byte_offset", "fetched_at")


def dedupe_records(records: DataFrame, *carried: str) -> DataFrame:
    """One row per record_id with ``carried`` columns and the number of copies.

    Copies are identical, so any one of them may be kept; the count is
    partial-aggregated before the shuffle.
    """
    return records.groupBy("record_id").agg(
        *[F.first(c).alias(c) for c in carried], F.count(F.lit(1)).alias("copies"))


def dedupe_redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse records delivered more than once to one row with a copy count."""
    return dedupe_records(dump_records(spark, tables_dir), *COPY_COLUMNS).select(
        "record_id", *COPY_COLUMNS, "copies")


def parse_page_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed page and first-revision fields of every record."""
    records = dump_records(spark, tables_dir).where(F.col("xml").isNotNull())
    fields = md.page_metadata(F.col("xml"))
    return (records.select("record_id", wt.record_title("xml").alias("title"),
                           *[v.alias(k) for k, v in fields.items()])
            .dropDuplicates(["record_id"]))


# Reasons a record is set aside, in the order they are tested.
QUARANTINE_REASONS = ("null_xml", "truncated", "untitled", "merged_pages", "no_body")


def quarantine_reason(xml) -> F.Column:
    trimmed = F.rtrim(xml, F.lit(" \t\n\x0b\f\r"))
    return (F.when(xml.isNull(), "null_xml")
            .when(~trimmed.endswith("</page>"), "truncated")
            .when(wt.record_title(xml) == "", "untitled")
            .when(F.regexp_count(xml, F.lit("<page")) > 1, "merged_pages")
            .when(wt.record_body(xml).isNull(), "no_body"))


def quarantine_bad_records(spark: SparkSession, tables_dir: str, side_table: str | None = None) -> DataFrame:
    """Broken records with the first reason that applies.

    They are also written to the side table ``side_table`` with their raw
    xml.  The reason is computed on every copy before the copies are
    collapsed, so only flagged records cross the shuffle.
    """
    records = dump_records(spark, tables_dir)
    flagged = (records.select("record_id", "dump_name", "xml", quarantine_reason(F.col("xml")).alias("reason"))
               .where(F.col("reason").isNotNull())
               .dropDuplicates(["record_id"]))
    target = side_table or fresh_output_dir(spark, "record_quarantine")
    flagged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("record_id", "dump_name", "reason")


def page_table(records: DataFrame) -> DataFrame:
    """Typed page rows, one per record_id, with the number of copies delivered."""
    typed = records.select(
        "record_id", "dump_name", md.dump_date(F.col("dump_name")).alias("dump_date"), "fetched_at",
        F.when(F.col("xml").isNotNull(), wt.normalize_title(wt.record_title("xml"))).alias("title"),
        md.revision_timestamp(F.col("xml")).alias("rev_timestamp"))
    return dedupe_records(typed, "dump_name", "dump_date", "fetched_at", "title", "rev_timestamp").select(
        "record_id", "dump_name", "dump_date", "fetched_at", "title", "rev_timestamp", "copies")


def ingest_into(spark: SparkSession, pages: DataFrame, table_path: str) -> None:
    """Append the pages not yet in the table at ``table_path`` (partitioned by dump_date).

    Records already stored (by record_id) are skipped, so rerunning a load
    or re-delivering a record adds no row.
    """
    existing = spark.read.schema(pages.schema).parquet(table_path).select("record_id") if path_exists(spark, table_path) else None
    new = pages if existing is None else pages.join(existing, "record_id", "left_anti")
    new.write.mode("append").partitionBy("dump_date").parquet(table_path)


def ingest_dump_records(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load dump records into the typed page table, idempotent under re-delivery and reruns.

    The rows not stored yet are appended to the table at ``table_path``
    (partitioned by dump_date); returns that table's rows.
    """
    pages = page_table(dump_records(spark, tables_dir))
    table_path = table_path or fresh_output_dir(spark, "pages")
    ingest_into(spark, pages, table_path)
    return spark.read.schema(pages.schema).parquet(table_path).select(
        "record_id", "dump_name", "dump_date", "fetched_at", "title", "rev_timestamp", "copies")

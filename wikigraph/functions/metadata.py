"""Typed page and first-revision fields of a page record, as column expressions.

Values are taken raw (entities not decoded); a missing or unreadable
element gives null.  Page fields (``ns``, ``id``) are read before the first
``<revision>``; revision fields from the first revision only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wikigraph.functions.wikitext import first_between

REVISION_OPEN = "<revision>"
REVISION_CLOSE = "</revision>"
# Revision start tags, with or without attributes.
REVISION_TAG_PATTERN = r"<revision[\s>]"
# The title attribute of a redirect element.
REDIRECT_PATTERN = r"<redirect\s+title=\"([^\"]*)\""
# A redirect element that names a page, with its other attributes in any order.
REDIRECT_TO_PATTERN = r"<redirect\s(?:[^>]*\s)?title\s*=\s*\"([^\"]+)\""
# Minor-edit marker inside a revision.
MINOR_PATTERN = r"<minor\s*/>"
# Revision timestamps are ISO 8601 in UTC, as 2026-05-23T02:13:21Z.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def page_head(xml: Column) -> Column:
    """The record text before its first revision (the whole record without one)."""
    return F.substring_index(xml, REVISION_OPEN, 1)


def first_revision(xml: Column) -> Column:
    """Text of the first revision, to its end tag or to the end of the record."""
    start = F.instr(xml, REVISION_OPEN)
    rest = F.when(start > 0, xml.substr(start, F.length(xml)))
    return F.when(F.instr(rest, REVISION_CLOSE) > 0, F.substring_index(rest, REVISION_CLOSE, 1)).otherwise(rest)


def element(text: Column, tag: str) -> Column:
    return first_between(text, f"<{tag}>", f"</{tag}>")


def parse_timestamp(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))


def redirect_target(xml: Column) -> Column:
    """Title that the page redirects to, as written before the record's first revision; null if it doesn't redirect."""
    return F.nullif(F.regexp_extract(F.substring_index(xml, "<revision", 1), REDIRECT_TO_PATTERN, 1), F.lit(""))


def page_metadata(xml: Column) -> dict[str, Column]:
    head = page_head(xml)
    rev = first_revision(xml)
    redirect = F.regexp_extract(xml, REDIRECT_PATTERN, 1)
    contributor = F.coalesce(element(rev, "username"), element(rev, "ip"))
    return {
        "ns": element(head, "ns").try_cast("int"),
        "page_id": element(head, "id").try_cast("bigint"),
        "redirect_title": F.when(xml.rlike(REDIRECT_PATTERN), redirect),
        "revisions": F.regexp_count(xml, F.lit(REVISION_TAG_PATTERN)).cast("int"),
        "rev_id": element(F.substring_index(rev, "<contributor", 1), "id").try_cast("bigint"),
        "rev_timestamp": parse_timestamp(element(rev, "timestamp")),
        "contributor": contributor,
        "minor": F.when(rev.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(rev.rlike(MINOR_PATTERN), F.lit(False))),
        "sha1": element(rev, "sha1"),
    }


def revision_timestamp(xml: Column) -> Column:
    """Timestamp of the first revision of a record."""
    return parse_timestamp(element(first_revision(xml), "timestamp"))


def all_revision_timestamps(xml: Column) -> Column:
    """Timestamps of every revision of a record, in record order."""
    raw = F.regexp_extract_all(xml, F.lit(r"<timestamp>(.*?)</timestamp>"), F.lit(1))
    return F.transform(raw, parse_timestamp)


# Date of a dump file: the 8-digit group in its name, as in zedwiki-20260704-incr-pages.
DUMP_DATE_PATTERN = r"(?<![0-9])([0-9]{8})(?![0-9])"


def dump_date(dump_name: Column) -> Column:
    digits = F.regexp_extract(dump_name, DUMP_DATE_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))

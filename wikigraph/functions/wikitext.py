"""Parsing of page records and wikitext as Spark column expressions.

Everything here is a built-in expression, so it runs inside the JVM and
inside whole-stage code generation where Spark allows it (the array
higher-order functions are interpreted but stay in the JVM).

Rules, applied literally (byte for byte, no entity decoding, no case folding):

* title: text between the first ``<title>`` and the first ``</title>`` after
  it; empty when either tag is missing.
* normalized title or link target: every space U+0020 becomes ``_``.
* body: from the first ``<text`` (the opening tag included) to the first
  ``</text>`` after it; none when either is missing.
* link spans: each ``[[`` opens a span ending at the next ``]]``; scanning
  resumes after that ``]]``; an ``[[`` without a later ``]]`` ends the scan.
* article link: a span with neither ``:`` nor ``#`` anywhere (label included).
* target: the part of the span before its first ``|``.
* blank target: no character above U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags of the page record.
TITLE_OPEN = "<title>"
TITLE_CLOSE = "</title>"
BODY_OPEN = "<text"
BODY_CLOSE = "</text>"

# One match per link span.  The second branch swallows the rest of the body
# after an unclosed "[[", which ends the scan and keeps matching linear.
LINK_SPAN_PATTERN = r"(?s)\[\[(?:.*?\]\]|.*)"
# A target is kept when it holds a character above U+0020.
NONBLANK_PATTERN = r"[^\x00-\x20]"
# Characters that mark a namespace or an anchor: such spans are not articles.
NAMESPACE_OR_ANCHOR = (":", "#")
LABEL_SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _locate(needle: str, haystack: Column, start: Column) -> Column:
    return F.call_function("locate", F.lit(needle), haystack, start)


def first_between(text: Column | str, open_tag: str, close_tag: str,
                  include_open: bool = False) -> Column:
    """Text between the first ``open_tag`` and the first ``close_tag`` after it.

    Null when either tag is missing.  With ``include_open`` the opening tag
    is part of the result.
    """
    text = _col(text)
    start = F.instr(text, open_tag)
    body_start = start + F.lit(len(open_tag))
    end = _locate(close_tag, text, body_start)
    begin = start if include_open else body_start
    return F.when((start > 0) & (end > 0), text.substr(begin, end - begin))


def record_title(xml: Column | str) -> Column:
    """Raw title of a record; empty string when a title tag is missing."""
    return F.coalesce(first_between(xml, TITLE_OPEN, TITLE_CLOSE), F.lit(""))


def normalize_title(title: Column | str) -> Column:
    """Spaces become underscores; nothing else changes."""
    return F.translate(_col(title), " ", "_")


def record_body(xml: Column | str) -> Column:
    """The first wikitext body, opening tag included; null when there is none."""
    return first_between(xml, BODY_OPEN, BODY_CLOSE, include_open=True)


def link_spans(body: Column | str) -> Column:
    """Array of the closed link spans of a body, brackets removed, in order."""
    matches = F.regexp_extract_all(_col(body), F.lit(LINK_SPAN_PATTERN), F.lit(0))
    closed = F.filter(matches, lambda m: m.endswith("]]"))
    return F.transform(closed, lambda m: m.substr(F.lit(3), F.length(m) - 4))


def is_article_span(span: Column) -> Column:
    return (F.instr(span, NAMESPACE_OR_ANCHOR[0]) == 0) & (F.instr(span, NAMESPACE_OR_ANCHOR[1]) == 0)


def span_target(span: Column) -> Column:
    """The target before the first ``|`` (the whole span without one)."""
    return F.substring_index(span, LABEL_SEPARATOR, 1)


def is_nonblank(target: Column) -> Column:
    return target.rlike(NONBLANK_PATTERN)


def article_spans(spans: Column) -> Column:
    return F.filter(spans, is_article_span)


def clean_targets(spans: Column) -> Column:
    """Article spans to normalized, non-blank targets (repeats kept, in order)."""
    targets = F.transform(article_spans(spans), span_target)
    return F.transform(F.filter(targets, is_nonblank), normalize_title)


def shown_links(spans: Column) -> Column:
    """(phrase, target) of every article span with a non-blank target: what the link shows, and where it leads.

    The phrase is the text behind the first ``|``, or else the part before it as written.
    """
    def pair(span: Column) -> Column:
        label = span.substr(F.instr(span, LABEL_SEPARATOR) + 1, F.length(span))
        labelled = (F.instr(span, LABEL_SEPARATOR) > 0) & (label != "")
        return F.struct(F.when(labelled, label).otherwise(span_target(span)).alias("phrase"),
                        normalize_title(span_target(span)).alias("target"))

    return F.transform(F.filter(article_spans(spans), lambda s: is_nonblank(span_target(s))), pair)


def distinct_links(spans: Column) -> Column:
    """Distinct cleaned targets of one record, sorted by code point."""
    return F.array_sort(F.array_distinct(clean_targets(spans)))


def empty_string_array() -> Column:
    return F.array().cast("array<string>")


def record_links(xml: Column | str) -> Column:
    """Distinct cleaned link targets of a record's first body; empty without one."""
    return F.coalesce(distinct_links(link_spans(record_body(xml))), empty_string_array())


def has_tab_or_newline(value: Column) -> Column:
    return F.coalesce(value.rlike("[\t\n]"), F.lit(False))


def array_has_tab_or_newline(values: Column) -> Column:
    return F.coalesce(F.exists(values, lambda v: v.rlike("[\t\n]")), F.lit(False))

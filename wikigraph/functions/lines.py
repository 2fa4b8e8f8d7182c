"""Column expressions for the tab-separated text formats of a ranking run.

Formats (``\\t`` is a tab):

* link table: ``src\\tdst`` per edge, or a bare ``src``
* adjacency: ``title\\tlink\\tlink…``; a page without links is ``title\\t``
* page count: ``N=<n>\\t``
* rank state: ``title\\trank\\tlink…``; ``title\\trank`` or ``title\\trank\\t`` without links
* ranking: ``title\\trank``

Ranks print with the fewest digits that read back as the same double,
plainly for 0.001 <= rank < 10^7 and as ``3.75E-5`` otherwise, which is
how Spark casts a double to a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A saved page count: "N=" then decimal digits, optionally followed by a tab.
PAGE_COUNT_PATTERN = r"^N=([0-9]+)\t?$"


def fields(line: Column, separator: str = TAB) -> Column:
    """All fields of a line, empty ones included (a trailing separator gives '')."""
    return F.split(line, separator, -1)


def field(parts: Column, index: int) -> Column:
    """0-based field, or null when the line has fewer fields."""
    return F.get(parts, index)


def nonempty_tail(parts: Column, first: int) -> Column:
    """Fields from 0-based position ``first`` on, with empty fields removed."""
    tail = F.slice(parts, first + 1, F.greatest(F.size(parts) - first, F.lit(0)))
    return F.filter(tail, lambda x: x != "")


def parse_decimal(text: Column) -> Column:
    """A decimal number as a double, null when missing or malformed."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def parse_page_count(line: Column) -> Column:
    digits = F.regexp_extract(line, PAGE_COUNT_PATTERN, 1)
    return F.when(line.rlike(PAGE_COUNT_PATTERN), digits.try_cast("bigint"))


def rank_text(rank: Column) -> Column:
    return rank.cast("string")


def adjacency_line(title: Column, outlinks: Column) -> Column:
    return F.concat(title, F.lit(TAB), F.array_join(outlinks, TAB))


def link_table_line(src: Column, dst: Column) -> Column:
    return F.when(dst.isNull(), src).otherwise(F.concat(src, F.lit(TAB), dst))


def rank_state_line(title: Column, rank: Column, outlinks: Column) -> Column:
    links = F.coalesce(outlinks, F.array().cast("array<string>"))
    return F.concat(title, F.lit(TAB), rank_text(rank), F.lit(TAB), F.array_join(links, TAB))


def ranking_line(title: Column, rank: Column) -> Column:
    return F.concat(title, F.lit(TAB), rank_text(rank))


def page_count_line(n: Column) -> Column:
    return F.concat(F.lit("N="), n.cast("string"), F.lit(TAB))

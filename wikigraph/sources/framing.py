"""Framing of raw dump files into ``<page>`` records, in parallel over large files.

A file is its lines joined by newlines.  Scanning from the start, a record
begins at the next exact ``<page>`` and ends at the first ``</page>`` after
it, both tags included; scanning resumes after that end.  So a page without
``</page>`` swallows the next one, a stray ``</page>`` before any start is
ignored, ``<page id="…">`` starts nothing, and in ``<<page>`` the record
starts at ``<page>``.

Seen as a sequence of tags, the scanner is inside a record after any
``<page>`` and outside after any ``</page>``.  Hence a ``</page>`` closes a
record exactly when the tag before it is a ``<page>``, and the record
starts at the first ``<page>`` after the previous ``</page>``.  Numbering
every tag by the count of ``</page>`` tags before it, the record closed by
end tag number j is the earliest start tag carrying j.  Everything reduces
to prefix sums over the file (character offsets and end-tag counts), which
are computed in two levels: totals per block of lines, a running sum over
the few blocks of a file, and a running sum inside each block.  No task
ever holds a whole file, and the result does not depend on how the input
is split.

``scan_records`` reads files without any of that, for jobs that need what the
records say but not where they start: the end tag separates the rows of the
scan, so each row holds one record at most and is parsed where it is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikigraph.session import materialize, persisted

# Record tags of a dump: a record runs from START_TAG to the next END_TAG.
START_TAG = "<page>"
END_TAG = "</page>"

_EARLIER = (Window.unboundedPreceding, -1)


def _exclusive_sum(value: str, partition: list[str], order: list[str]) -> F.Column:
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(*_EARLIER)
    return F.coalesce(F.sum(value).over(w), F.lit(0)).cast("bigint")


def _inside_blocks(df: DataFrame, value: str, within: list[str], order: list[str]) -> DataFrame:
    """Add the running sum of ``value`` inside each (file_name, block), and the block's total, in one window pass."""
    return (df.withColumn("_inside", _exclusive_sum(value, ["file_name", "block"] + within, order))
            .withColumn("_block_total", F.sum(value).over(Window.partitionBy("file_name", "block"))))


def _across_blocks(staged: DataFrame, out: str) -> DataFrame:
    """Add ``out``, the sum over all earlier rows of the file, to the rows of ``_inside_blocks``, which are read twice.

    The running sum over the few block totals of a file is joined back.
    """
    totals = staged.groupBy("file_name", "block").agg(F.max("_block_total").alias("_total"))
    offsets = totals.select("file_name", "block",
                            _exclusive_sum("_total", ["file_name"], ["block"]).alias("_before"))
    return (staged.join(offsets, ["file_name", "block"])
            .withColumn(out, (F.col("_before") + F.col("_inside")).cast("bigint"))
            .drop("_inside", "_block_total", "_before"))


def _running_offsets(df: DataFrame, value: str, within: list[str], order: list[str], out: str,
                     cache: bool = False) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows of the same file.

    With ``cache`` the windowed rows are kept (memory, spilling to disk) so the
    input is scanned and shuffled once although two branches read it.
    """
    staged = _inside_blocks(df, value, within, order)
    if cache:
        staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    return _across_blocks(staged, out)


@contextmanager
def number_lines(raw: DataFrame) -> Iterator[DataFrame]:
    """Add a 1-based ``line_no`` to lines read from files, for the duration of a block.

    ``raw`` holds (file_name, block, seq, line): ``block`` orders the splits
    of a file and ``seq`` the lines inside a split.  The lines stay cached
    until the block ends, so the files are read and decompressed once.
    """
    with persisted(_inside_blocks(raw.withColumn("_one", F.lit(1).cast("bigint")), "_one", [], ["seq"])) as (staged,):
        numbered = _across_blocks(staged, "lines_before")
        yield numbered.select("file_name", (F.col("lines_before") + 1).cast("bigint").alias("line_no"), "line")


@contextmanager
def read_dump_lines(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Lines of dump files (plain or compressed, chosen by file name) with line numbers, for the duration of a block.

    Each split of a file is a block; within a split the scan order gives the
    line order.  ``file_name`` drops a ``.gz``/``.bz2`` codec suffix.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.regexp_replace(F.col("_metadata.file_name"), r"\.(gz|bz2)$", "").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("seq"),
                   F.col("value").alias("line")))
    with number_lines(raw) as lines:
        yield lines


def _split_pattern(start_tag: str, end_tag: str) -> str:
    return f"(?={re.escape(end_tag)})|(?={re.escape(start_tag)})"


def frame_records(lines: DataFrame, block_lines: int = 65536, start_tag: str = START_TAG,
                  end_tag: str = END_TAG) -> DataFrame:
    """(file_name, start_offset, xml) of every record of the files in ``lines``.

    ``lines`` holds (file_name, line_no, line) with 1-based line numbers.
    ``start_offset`` is the 0-based character offset of the record's
    ``<page>`` in the joined file.  ``block_lines`` bounds how many lines
    one window task sees.  The positioned lines stay cached for the
    returned DataFrame (clear them with ``spark.catalog.clearCache()``); the
    tag events, two per page, are checkpointed.
    """
    keyed = lines.select("file_name", "line_no", "line",
                         F.floor((F.col("line_no") - 1) / block_lines).cast("bigint").alias("block"),
                         (F.length("line") + 1).cast("bigint").alias("_span"))
    positioned = _running_offsets(keyed, "_span", [], ["line_no"], "line_off", cache=True)

    # Tag events: pieces of tag-bearing lines, each starting at a tag.
    pieces = (positioned.where((F.instr("line", start_tag) > 0) | (F.instr("line", end_tag) > 0))
              .select("file_name", "block", "line_no", "line_off",
                      F.posexplode(F.split("line", _split_pattern(start_tag, end_tag), -1)).alias("k", "piece")))
    pieces = pieces.withColumn("_len", F.length("piece").cast("bigint"))
    pieces = pieces.withColumn("off", F.col("line_off")
                               + _exclusive_sum("_len", ["file_name", "block", "line_no"], ["k"]))
    events = (pieces.select("file_name", "block", "line_no", "k", "off",
                            F.when(F.col("piece").startswith(start_tag), F.lit(1))
                            .when(F.col("piece").startswith(end_tag), F.lit(2)).alias("kind"))
              .where(F.col("kind").isNotNull())
              .withColumn("_end", (F.col("kind") == 2).cast("bigint")))
    events = materialize(events)
    numbered = _running_offsets(events, "_end", [], ["line_no", "k"], "ends_before")
    start_key = F.when(F.col("kind") == 1, F.struct("off", "line_no"))
    end_key = F.when(F.col("kind") == 2, F.struct("off", "line_no"))
    records = (numbered.groupBy("file_name", "ends_before")
               .agg(F.min(start_key).alias("s"), F.max(end_key).alias("e"))
               .where(F.col("s").isNotNull() & F.col("e").isNotNull())
               .select("file_name", F.col("s.off").alias("start_offset"),
                       (F.col("e.off") + len(end_tag)).alias("end_offset"),
                       F.col("s.line_no").alias("first_line"), F.col("e.line_no").alias("last_line")))

    # Cut each record's text out of the lines it spans.
    spans = records.select("file_name", "start_offset", "end_offset",
                           F.explode(F.sequence("first_line", "last_line")).alias("line_no"))
    parts = (spans.join(positioned.select("file_name", "line_no", "line", "line_off"), ["file_name", "line_no"])
             .withColumn("_from", F.greatest(F.col("start_offset") - F.col("line_off"), F.lit(0)))
             .withColumn("_to", F.least(F.col("end_offset") - F.col("line_off"), F.length("line").cast("bigint")))
             .select("file_name", "start_offset", "line_no",
                     F.col("line").substr(F.col("_from") + 1, F.col("_to") - F.col("_from")).alias("part")))
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "part")))
    return (parts.groupBy("file_name", "start_offset")
            .agg(F.array_join(F.transform(ordered, lambda x: x["part"]), "\n").alias("xml")))


def frame_dump_text(dump_text: DataFrame, block_lines: int = 65536) -> DataFrame:
    """Frame the records of a lines table (file_name, line_no, line)."""
    return frame_records(dump_text.select("file_name", "line_no", "line"), block_lines)


def _last_piece(pieces: DataFrame, *values: str) -> DataFrame:
    """``file_name`` and ``values`` of the last piece of every file."""
    last = F.max(F.struct("block", "piece", *values)).alias("last")
    return pieces.groupBy("file_name").agg(last).select("file_name", *[f"last.{v}" for v in ("piece", *values)])


def _pieces(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """(file_name, block, piece, value): text between separators; (block, piece) orders the pieces of a file."""
    return (spark.read.option("lineSep", separator).text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("piece"), "value"))


def scan_records(spark: SparkSession, path: str, start_tag: str = START_TAG, end_tag: str = END_TAG,
                 **derived: Column) -> DataFrame:
    """(record_id, file_name, derived…) of every record of dump files (plain, ``.gz`` or ``.bz2``).

    The records are those of ``read_records``.  ``derived`` are expressions on
    the record's text ``xml``.  They are computed while the files are read, and
    only their values are stored, so the text is never shuffled.  Equal
    records at two places are two, each with a ``record_id`` of its own.  A task
    holds the text between two end tags in memory.

    Only a file that is cut short, or that ends right behind an end tag, can
    have a record in its last piece.  Such files are read once more to see
    whether that record is complete.
    """
    start = F.instr("value", start_tag)
    pieces = _pieces(spark, path, end_tag)
    xml = F.when(start > 0, F.concat(F.col("value").substr(start, F.length("value")), F.lit(end_tag)))
    parsed = materialize(pieces.select("file_name", "block", "piece", xml.alias("xml")).select(
        "file_name", "block", "piece", F.col("xml").isNotNull().alias("opened"), *[c.alias(n) for n, c in derived.items()]))
    doubtful = _last_piece(parsed, "opened").where("opened").collect()
    records = parsed.where("opened")
    if doubtful:
        # Cut before the end tag's last character: a file ends with that tag if the last piece is this character.
        tails = _pieces(spark, path, end_tag[:-1]).where(F.col("file_name").isin([r.file_name for r in doubtful]))
        complete = _last_piece(tails.withColumn("at_end", F.col("value") == end_tag[-1]), "at_end").where("at_end")
        closed = {r.file_name for r in complete.collect()}
        records = records.where(~F.col("piece").isin([r.piece for r in doubtful if r.file_name not in closed]))
    return records.select(F.col("piece").alias("record_id"), "file_name", *derived)


def read_records(spark: SparkSession, path: str, start_tag: str = START_TAG, end_tag: str = END_TAG,
                 block_lines: int = 65536) -> DataFrame:
    """Frame the records of dump files under ``path`` (plain, ``.gz`` or ``.bz2``).

    A record runs from ``start_tag`` to the first ``end_tag`` after it, both
    included; neither tag may hold a newline.
    """
    with read_dump_lines(spark, path) as lines:
        return frame_records(lines, block_lines, start_tag, end_tag)

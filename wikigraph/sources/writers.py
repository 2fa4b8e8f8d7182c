"""Text sinks for the published results of a ranking run.

Every writer checks its text first: a title or link holding a tab or a
newline would corrupt the tab-separated formats, so the write is refused
before any file is created.  Output folders follow Spark's save modes; the
default refuses to replace existing output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikigraph.functions import lines as ln
from wikigraph.functions import wikitext as wt
from wikigraph.session import materialize


class UnsafeTextError(ValueError):
    """A value would break the tab-separated text format."""


def reject_unsafe_text(df: DataFrame, columns: Sequence[str] = (), array_columns: Sequence[str] = ()) -> None:
    """Raise ``UnsafeTextError`` if any string or array element holds a tab or newline."""
    checks: list[Column] = [wt.has_tab_or_newline(F.col(c)) for c in columns]
    checks += [wt.array_has_tab_or_newline(F.col(c)) for c in array_columns]
    if not checks:
        return
    bad = checks[0]
    for c in checks[1:]:
        bad = bad | c
    offending = df.where(bad).limit(1).collect()
    if offending:
        raise UnsafeTextError(f"value with a tab or newline cannot be written as text: {offending[0]!r}")


def write_lines(lines: DataFrame, path: str, column: str = "line", mode: str = "errorifexists",
                single_file: bool = False, compression: str | None = None, position: str | None = None) -> None:
    """Write one text line per row of ``column``.

    With ``position``, a column that numbers the rows from 1, the lines are
    sorted by it; otherwise they keep the DataFrame's order.  With
    ``single_file`` the lines are first computed and sorted in parallel and
    stored.  A single task then only streams the stored parts, one after the
    other, into one file, and fails if a position is out of turn.
    """
    if position:
        lines = lines.orderBy(position)
    value = F.col(column)
    if single_file:
        lines = materialize(lines.select(*filter(None, [column, position]))).coalesce(1)
        if position:
            in_turn = F.col(position) == F.monotonically_increasing_id() + 1
            value = F.when(in_turn, value).otherwise(F.raise_error(F.lit("lines are out of order")))
    writer = lines.select(value.alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


@contextmanager
def all_or_nothing(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder to write several results into, which becomes ``path`` once all of them are complete.

    ``path`` must not exist yet.  After an error it still doesn't, and the new folder is removed.
    """
    jvm = spark.sparkContext._jvm
    staging = f"{path.rstrip('/')}.unfinished-{uuid.uuid4().hex[:12]}"
    source, target = jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(path)
    try:
        yield staging
        if not files.rename(source, target):
            raise OSError(f"could not move {staging} to {path}")
    except BaseException:
        files.delete(source, True)
        raise


def adjacency_text(adjacency: DataFrame) -> DataFrame:
    """(title, line): ``title TAB link…``, or ``title TAB`` for a page without links."""
    return adjacency.select("title", ln.adjacency_line(F.col("title"), F.col("outlinks")).alias("line"))


def rank_state_text(ranks: DataFrame, adjacency: DataFrame) -> DataFrame:
    """(title, line) rank-state lines; pages without an adjacency row get no links."""
    joined = ranks.join(adjacency, "title", "left")
    return joined.select("title", ln.rank_state_line(F.col("title"), F.col("rank"), F.col("outlinks")).alias("line"))


def write_adjacency(adjacency: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Adjacency sink: one line per page, links in list order."""
    reject_unsafe_text(adjacency, ["title"], ["outlinks"])
    write_lines(adjacency_text(adjacency), path, mode=mode, single_file=single_file)


def write_link_table(table: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Link-table sink: ``src TAB dst`` per edge, a bare title for a target-less row."""
    reject_unsafe_text(table, ["src", "dst"])
    write_lines(table.select(ln.link_table_line(F.col("src"), F.col("dst")).alias("line")), path,
                mode=mode, single_file=single_file)


def write_page_count(count: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Count sink: one file holding ``N=<n>`` and a tab; ``count`` has one row with ``n``."""
    write_lines(count.select(ln.page_count_line(F.col("n")).alias("line")), path, mode=mode, single_file=True)


def write_rank_state(ranks: DataFrame, adjacency: DataFrame, path: str, mode: str = "errorifexists",
                     single_file: bool = False) -> None:
    """Rank-state sink: ``title TAB rank TAB link…`` per ranked page."""
    reject_unsafe_text(ranks, ["title"])
    write_lines(rank_state_text(ranks, adjacency), path, mode=mode, single_file=single_file)


def write_ranking(ranking: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Ranking sink: ``title TAB rank`` lines in ``position`` order.

    ``ranking`` holds (position, title, rank); the part files, in name
    order, hold the lines in position order.
    """
    reject_unsafe_text(ranking, ["title"])
    lines = ranking.select("position", ln.ranking_line(F.col("title"), F.col("rank")).alias("line"))
    write_lines(lines, path, mode=mode, single_file=single_file, position="position")

"""Jobs over saved link tables and adjacency files (``link_lines``, ``adjacency_lines``).

These continue a ranking from the text a run left behind: group a link
table into out-link lists, count the pages, give the initial ranks and
iterate, and check the files for malformed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikigraph.functions import lines as ln
from wikigraph.operators import graph as g, rank as r
from wikigraph.operators.order import rank_order, with_positions
from wikigraph.session import fresh_output_dir, materialize
from wikigraph.sources import saved_text as st
from wikigraph.sources.tables import read_table
from wikigraph.sources.writers import reject_unsafe_text, write_adjacency, write_lines, write_page_count


def parse_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of source and optional target of every saved link-table line."""
    return st.parse_link_lines(read_table(spark, tables_dir, "link_lines")) \
        .select("file_name", "line_no", "src", "dst")


def parse_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and out-links of every saved adjacency line."""
    return st.parse_adjacency_lines(read_table(spark, tables_dir, "adjacency_lines")) \
        .select("file_name", "line_no", "title", "outlinks")


def merge_out_links_of(links: DataFrame) -> DataFrame:
    """(title, outlinks) per non-empty source of parsed link lines; nulls skipped."""
    return g.sorted_lists(links.where(F.col("src") != ""), "src", "dst", "title", "outlinks")


def merge_out_links(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Group a saved link table into one sorted out-link list per source page.

    The lists are written as adjacency text under ``output_dir``; lines
    whose fields hold a newline or tab cannot occur, since fields come from
    splitting lines at tabs.
    """
    adjacency = materialize(merge_out_links_of(st.parse_link_lines(read_table(spark, tables_dir, "link_lines"))))
    write_adjacency(adjacency, output_dir or fresh_output_dir(spark, "merge_out_links"))
    return adjacency


def count_listed_pages(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """N of a run: the number of lines of its adjacency file, whatever they hold.

    Written as ``N=<n>`` and a tab under ``output_dir``.
    """
    count = materialize(read_table(spark, tables_dir, "adjacency_lines").agg(F.count(F.lit(1)).alias("n")))
    write_page_count(count, output_dir or fresh_output_dir(spark, "count_listed_pages"))
    return count


def drop_blank_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lines whose title (text before the first tab) is not empty."""
    lines = read_table(spark, tables_dir, "adjacency_lines")
    return (lines.select("file_name", "line_no", F.substring_index("line", ln.TAB, 1).alias("title"))
            .where(F.col("title") != ""))


def first_rows(parsed: DataFrame) -> DataFrame:
    """One row per non-empty title: the line first by (file_name, line_no)."""
    first = F.min(F.struct("file_name", "line_no", "outlinks"))
    return (parsed.where(F.col("title") != "")
            .groupBy("title").agg(first.alias("_first"))
            .select("title", F.col("_first.outlinks").alias("outlinks"),
                    F.col("_first.file_name").alias("file_name"),
                    F.col("_first.line_no").alias("line_no")))


def first_row_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one saved adjacency line per title so repeated lines cannot double a page."""
    return first_rows(st.parse_adjacency_lines(read_table(spark, tables_dir, "adjacency_lines")))


def initial_rank_state(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Starting state 1/N for every title of a saved adjacency file.

    The state is written as ``title TAB rank TAB link…`` lines under ``output_dir``.
    """
    lines = read_table(spark, tables_dir, "adjacency_lines")
    n = lines.count()
    state = first_rows(st.parse_adjacency_lines(lines))
    rank = F.lit(1.0 / n) if n else F.lit(None).cast("double")
    state = materialize(state.select("title", rank.alias("rank"), "outlinks"))
    reject_unsafe_text(state, ["title"])
    write_lines(state.select(ln.rank_state_line(F.col("title"), F.col("rank"), F.col("outlinks")).alias("line")),
                output_dir or fresh_output_dir(spark, "initial_rank_state"))
    return state


def rank_saved_state(state: DataFrame, n: int, iterations: int = r.ITERATIONS,
                     damping: float = r.DAMPING) -> DataFrame:
    """Iterate a saved state (title, rank, outlinks) and rank the result.

    Every state title sends rank / |outlinks| along each entry (repeats
    counted); every state title and link target gets
    ``d * received + (1 - d) / n``.  Returns (position, title, rank).
    """
    vertices, wedges = r.state_graph(state)
    vertices = materialize(vertices)
    wedges = wedges.persist()
    ranks = state.select("title", "rank")
    teleport = (1.0 - damping) / n
    for step in r.iterate_ranks(vertices, wedges, ranks, iterations, damping, teleport):
        ranks = step.ranks
    wedges.unpersist()
    return with_positions(ranks, rank_order()).select("position", "title", "rank")


def link_rank_from_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank pages straight from a saved link table: adjacency, count, iterations, ranking."""
    adjacency = materialize(merge_out_links_of(st.parse_link_lines(read_table(spark, tables_dir, "link_lines"))))
    n = adjacency.count()
    if n == 0:
        return spark.createDataFrame([], "position bigint, title string, rank double")
    state = adjacency.select("title", F.lit(1.0 / n).alias("rank"), "outlinks")
    return rank_saved_state(state, n)


def link_rank_from_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank pages from a saved adjacency file: count, initial state, iterations, ranking."""
    lines = read_table(spark, tables_dir, "adjacency_lines")
    n = lines.count()
    if n == 0:
        return spark.createDataFrame([], "position bigint, title string, rank double")
    state = first_rows(st.parse_adjacency_lines(lines)).select(
        "title", F.lit(1.0 / n).alias("rank"), "outlinks")
    return rank_saved_state(state, n)


def _first_reason(*cases: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in cases:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


# Control characters other than tab (U+0000 to U+001F without U+0009).
CONTROL_CHAR_PATTERN = "[\\x00-\\x08\\x0a-\\x1f]"


def link_line_problems(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, reason) of malformed link-table lines, first reason that applies."""
    f = ln.fields(F.col("line"))
    reason = _first_reason(
        (F.col("line") == "", "blank"),
        (F.get(f, 0) == "", "empty_source"),
        (F.size(f) >= 3, "extra_fields"),
        ((F.size(f) == 2) & (F.get(f, 1) == ""), "empty_target"),
        (F.col("line").rlike(CONTROL_CHAR_PATTERN), "control_char"),
        (F.exists(f, lambda x: x.startswith(" ") | x.endswith(" ")), "padded"))
    return (lines.select("file_name", "line_no", "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def validate_link_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Malformed saved link-table lines and why; also written apart with the line itself."""
    bad = materialize(link_line_problems(read_table(spark, tables_dir, "link_lines")))
    bad.write.mode("errorifexists").parquet(quarantine_dir or fresh_output_dir(spark, "link_line_quarantine"))
    return bad.select("file_name", "line_no", "reason")


def validate_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lines with a blank line, an empty title, a repeated title or an empty field."""
    lines = read_table(spark, tables_dir, "adjacency_lines")
    parsed = lines.withColumn("_f", ln.fields(F.col("line"))).withColumn("title", F.get(F.col("_f"), 0))
    firsts = (parsed.where(F.col("title") != "").groupBy("title")
              .agg(F.min(F.struct("file_name", "line_no")).alias("_first")))
    joined = parsed.join(firsts, "title", "left")
    repeated = F.struct("file_name", "line_no") > F.col("_first")
    tail = F.slice(F.col("_f"), 2, F.greatest(F.size("_f") - 1, F.lit(0)))
    empty_field = (F.size("_f") > 2) & F.exists(tail, lambda x: x == "")
    reason = _first_reason(
        (F.col("line") == "", "blank"),
        (F.col("title") == "", "empty_title"),
        (F.coalesce(repeated, F.lit(False)), "repeated_title"),
        (empty_field, "empty_field"))
    return (joined.select("file_name", "line_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))

"""Jobs that publish results as tab-separated text, and the whole dump-to-ranking job.

Each writer job computes its result, writes it under ``output_dir`` (a fresh
folder under the session's output root when not given) and returns the
rows it wrote.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikigraph.functions import lines as ln, wikitext as wt
from wikigraph.operators import graph as g, rank as r
from wikigraph.operators.order import rank_order, with_positions
from wikigraph.session import fresh_output_dir, materialize, persisted
from wikigraph.sources.framing import scan_records
from wikigraph.sources.saved_text import read_text_lines
from wikigraph.sources.tables import dump_records
from wikigraph.sources.writers import (adjacency_text, all_or_nothing, rank_state_text, reject_unsafe_text, write_adjacency,
                                       write_lines, write_link_table, write_rank_state, write_ranking)


@contextmanager
def _graph(spark: SparkSession, tables_dir: str) -> Iterator[g.LinkGraph]:
    """The dump's graph, its parsed link table and edges cached while the text checks, the adjacency and the ranking read them."""
    graph = g.build_link_graph(dump_records(spark, tables_dir))
    with persisted(graph.record_links, graph.edges):
        yield graph


def _out(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return output_dir or fresh_output_dir(spark, job)


def _count_text(spark: SparkSession, n: int) -> DataFrame:
    """(line): the page count's one line."""
    return spark.createDataFrame([(n,)], "n bigint").select(ln.page_count_line(F.col("n")).alias("line"))


def write_link_table_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """The link table as text: ``src TAB dst`` per edge and a bare title per orphan."""
    with _graph(spark, tables_dir) as graph:
        table = materialize(graph.link_table())
    reject_unsafe_text(table, ["src", "dst"])
    path = _out(spark, output_dir, "link_table")
    write_lines(table.select(ln.link_table_line(F.col("src"), F.col("dst")).alias("line")), path, mode=mode)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def write_adjacency_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Adjacency lists as text, one ``title TAB link…`` line per listed page."""
    with _graph(spark, tables_dir) as graph:
        adjacency = materialize(graph.adjacency())
    reject_unsafe_text(adjacency, ["title"], ["outlinks"])
    lines = adjacency_text(adjacency)
    write_lines(lines, _out(spark, output_dir, "adjacency"), mode=mode)
    return lines


def write_page_count_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """The page count as one text file holding ``N=<n>`` and a tab."""
    with _graph(spark, tables_dir) as graph:
        lines = _count_text(spark, graph.page_count())
    write_lines(lines, _out(spark, output_dir, "page_count"), mode=mode, single_file=True)
    return lines


def write_rank_state_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          mode: str = "errorifexists", iteration: int = 1) -> DataFrame:
    """The rank state after ``iteration`` as ``title TAB rank TAB link…`` lines."""
    # The adjacency and the ranking both need the page roles; the lists stay stored by title, as the ranks will be joined.
    with _graph(spark, tables_dir) as graph, persisted(graph.roles):
        adjacency = materialize(graph.adjacency(), in_place=True)
        reject_unsafe_text(adjacency, ["title"], ["outlinks"])
        run = r.rank_graph(graph, iterations=iteration)
    lines = materialize(rank_state_text(run.final, adjacency))
    write_lines(lines, _out(spark, output_dir, "rank_state"), mode=mode)
    return lines


def ranking_text(ranks: DataFrame) -> DataFrame:
    """(position, line) ``title TAB rank`` lines in ranking order."""
    ranked = with_positions(ranks, rank_order())
    return ranked.select("position", ln.ranking_line(F.col("title"), F.col("rank")).alias("line"))


def _write_ranking(spark: SparkSession, tables_dir: str, output_dir: str | None, mode: str,
                   single_file: bool, job: str) -> DataFrame:
    with _graph(spark, tables_dir) as graph:
        reject_unsafe_text(graph.vertices, ["title"])
        lines = ranking_text(r.rank_graph(graph).final)
    write_lines(lines, _out(spark, output_dir, job), mode=mode, single_file=single_file, position="position")
    return lines


def write_ranking_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """The final ranking as text; the part files in name order hold the lines in order."""
    return _write_ranking(spark, tables_dir, output_dir, mode, False, "ranking")


def write_single_file(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """The final ranking delivered as exactly one text file, lines in ranking order."""
    return _write_ranking(spark, tables_dir, output_dir, mode, True, "ranking_single_file")


def _publish_rankings(graph: g.LinkGraph, out: str, iterations: int, damping: float, published: tuple[int, ...],
                      one_adjacency_file: bool) -> DataFrame:
    """Rank ``graph``, write its results under ``out`` and return the published rankings."""
    reject_unsafe_text(graph.vertices, ["title"])
    spark, adjacency = graph.vertices.sparkSession, g.place_adjacency(graph.adjacency())
    write_lines(adjacency_text(adjacency), f"{out}/adjacency", single_file=one_adjacency_file)

    def save_state(step: r.RankStep) -> None:
        write_lines(rank_state_text(step.ranks, adjacency), f"{out}/state/iter-{step.iteration:02d}")

    run = r.rank_graph(graph, iterations=iterations, damping=damping, on_step=save_state)
    write_lines(_count_text(spark, run.n), f"{out}/page_count", single_file=True)
    reports = [spark.createDataFrame([], "iteration int, position bigint, title string, rank double")]
    for i in published:
        if i > iterations:
            continue
        ranked = materialize(with_positions(run.ranks(i) if run.steps else run.initial, rank_order()))
        write_ranking(ranked, f"{out}/ranking/iter-{i:02d}", single_file=True)
        reports.append(ranked.select(F.lit(i).cast("int").alias("iteration"), "position", "title", "rank"))
    return reduce(DataFrame.unionByName, reports)


def dump_to_rankings(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     iterations: int = r.ITERATIONS, damping: float = r.DAMPING,
                     published: tuple[int, ...] = (1, r.ITERATIONS)) -> DataFrame:
    """The whole job: dump records to link graph, page count, iterations and rankings.

    Writes under ``output_dir``: ``adjacency/`` (adjacency text),
    ``page_count/`` (``N=<n>`` and a tab), ``state/iter-XX/`` (rank state of
    every iteration) and ``ranking/iter-XX/`` (one file per published
    iteration, highest rank first).  Titles holding tabs or newlines are
    rejected before anything is written.  Returns (iteration, position,
    title, rank) for the published iterations.
    """
    with _graph(spark, tables_dir) as graph:
        return _publish_rankings(graph, _out(spark, output_dir, "dump_to_rankings"), iterations, damping, published, False)


def dump_files_to_rankings(spark: SparkSession, path: str, output_dir: str | None = None,
                           iterations: int = r.ITERATIONS, damping: float = r.DAMPING,
                           published: tuple[int, ...] = (1, r.ITERATIONS)) -> DataFrame:
    """The whole job from raw dump files: ``path`` names files or folders, plain, ``.gz`` or ``.bz2``.

    Titles and links are parsed while the files are read.  Every record of the
    files counts as one, so equal records at two places give parallel edges.
    Writes and returns what ``dump_to_rankings`` does, with the adjacency as
    one file.  Files without titled records give a page count of 0, empty
    rankings and no rows.
    """
    records = scan_records(spark, path, title=wt.normalize_title(wt.record_title("xml")), links=wt.record_links("xml"))
    graph = g.graph_from_record_links(records.where("title != ''").drop("file_name"))
    return _publish_rankings(graph, _out(spark, output_dir, "dump_files_to_rankings"), iterations, damping, published, True)


#: Results of a run, in the order in which they arise.
RESULTS = ("link_table", "adjacency", "page_count", "rank_state", "ranking_1", "ranking_8")


def publish_result_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Deliver every result of a run as exactly one text file each, all of them or none.

    Under ``output_dir``, which must not exist yet: ``link_table/``,
    ``adjacency/``, ``page_count/``, ``rank_state/`` (after the first
    iteration) and the rankings after the first and the last of eight
    iterations, ``ranking_1/`` and ``ranking_8/``.  A title that holds a tab or
    a newline fails the job before anything is written.

    Returns the lines of the files, read back: (result, title, rank, links).
    """
    out = _out(spark, output_dir, "result_files")
    with _graph(spark, tables_dir) as graph:
        reject_unsafe_text(graph.vertices, ["title"])
        table = materialize(graph.link_table())
        adjacency = materialize(g.adjacency_lists(table))
        run = r.rank_graph(graph)
    first, last = (run.ranks(i) if run.steps else run.initial for i in (1, r.ITERATIONS))
    with all_or_nothing(spark, out) as folder:
        write_link_table(table, f"{folder}/link_table", single_file=True)
        write_adjacency(adjacency, f"{folder}/adjacency", single_file=True)
        write_lines(_count_text(spark, run.n), f"{folder}/page_count", single_file=True)
        write_rank_state(first, adjacency, f"{folder}/rank_state", single_file=True)
        for name, ranks in (("ranking_1", first), ("ranking_8", last)):
            write_ranking(materialize(with_positions(ranks, rank_order())), f"{folder}/{name}", single_file=True)
    return reduce(DataFrame.unionByName, [read_result(spark, out, name) for name in RESULTS])


def read_result(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """(result, title, rank, links) of the lines of one published result."""
    parts = ln.fields(F.col("line"))
    ranked = name.startswith("rank")
    rank = ln.parse_decimal(ln.field(parts, 1)) if ranked else F.lit(None).cast("double")
    return read_text_lines(spark, f"{folder}/{name}").select(
        F.lit(name).alias("result"), ln.field(parts, 0).alias("title"), rank.alias("rank"),
        ln.nonempty_tail(parts, 2 if ranked else 1).alias("links"))

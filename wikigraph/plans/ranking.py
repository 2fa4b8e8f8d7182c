"""Ranking jobs over the link graph of a dump.

All of them run the same fixed-iteration update (``wikigraph.operators.rank``)
with damping 0.85 and eight iterations unless told otherwise, and differ in
what they report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikigraph.functions import wikitext as wt
from wikigraph.operators import extract, graph as g, rank as r
from wikigraph.operators.order import cut_ranking, rank_order, with_positions
from wikigraph.session import fresh_output_dir, materialize, persisted
from wikigraph.plans.extraction import assign_namespaces
from wikigraph.sources.tables import dump_records, read_table
from wikigraph.sources.writers import write_adjacency, write_page_count, write_rank_state

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _run(spark: SparkSession, tables_dir: str, **kwargs) -> r.RankRun:
    return r.rank_graph(g.build_link_graph(dump_records(spark, tables_dir)), **kwargs)


def link_rank(spark: SparkSession, tables_dir: str, iterations: int = r.ITERATIONS,
              damping: float = r.DAMPING) -> DataFrame:
    """Rank of every page after the fixed number of iterations."""
    return _run(spark, tables_dir, iterations=iterations, damping=damping).final


def link_rank_with_sinks(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The same ranking with every page, sinks included, counted in N.

    Under ``output_dir`` the adjacency (an empty list for every sink) and the
    page count M are written as text.
    """
    graph = g.build_link_graph(dump_records(spark, tables_dir))
    out = output_dir or fresh_output_dir(spark, "link_rank_with_sinks")
    with persisted(graph.record_links, graph.edges):
        write_adjacency(materialize(graph.adjacency(include_sinks=True)), f"{out}/adjacency")
        run = r.rank_graph(graph, include_sinks=True)
    write_page_count(spark.createDataFrame([(run.n,)], "n bigint"), f"{out}/page_count")
    return run.final


def _first_iteration(spark: SparkSession, tables_dir: str):
    """Vertices, weighted edges, r_0 and N of the dump's graph, without iterating."""
    graph = g.build_link_graph(dump_records(spark, tables_dir))
    return r.prepare_graph(graph)


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rank every edge carries in the first iteration."""
    _, wedges, initial, _ = _first_iteration(spark, tables_dir)
    return r.rank_contributions(wedges, initial).select("src", "dst", "contribution")


def inbound_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total first-iteration rank flowing into every linked page."""
    _, wedges, initial, _ = _first_iteration(spark, tables_dir)
    return r.inbound_rank(r.rank_contributions(wedges, initial))


def attach_inbound(spark: SparkSession, tables_dir: str, damping: float = r.DAMPING) -> DataFrame:
    """First-iteration inbound rank of every page (0 where nothing links in) and its new rank."""
    vertices, wedges, initial, n = _first_iteration(spark, tables_dir)
    teleport = (1.0 - damping) / n if n else 0.0
    inbound = r.inbound_rank(r.rank_contributions(wedges, initial))
    return (r.attach_inbound(vertices, inbound, damping, teleport)
            .select("title", "inbound", F.col("rank").alias("rank_1")))


def edges_traversed_per_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges that carried rank in each iteration, counted while the iteration runs."""
    run = _run(spark, tables_dir, count_links=True)
    rows = [(s.iteration, s.links) for s in run.steps]
    return spark.createDataFrame(rows, "iteration int, links bigint")


def _tagged(run: r.RankRun, iterations) -> DataFrame:
    parts = [run.ranks(i).select(F.lit(i).cast("int").alias("iteration"), "title", "rank")
             for i in iterations]
    return reduce(DataFrame.unionByName, parts)


def rank_snapshots(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rank of every page at every iteration of one run.

    The state of each iteration is saved as rank-state text in
    ``output_dir/iter-XX``.
    """
    graph = g.build_link_graph(dump_records(spark, tables_dir))
    out = output_dir or fresh_output_dir(spark, "rank_snapshots")
    with persisted(graph.record_links, graph.edges):
        adjacency = g.place_adjacency(graph.adjacency())

        def save(step: r.RankStep) -> None:
            write_rank_state(step.ranks, adjacency, f"{out}/iter-{step.iteration:02d}")

        run = r.rank_graph(graph, on_step=save)
    if not run.steps:
        return run.initial.select(F.lit(0).cast("int").alias("iteration"), "title", "rank").limit(0)
    return _tagged(run, range(1, len(run.steps) + 1))


def rank_sum_by_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages holding a rank and total rank after each iteration, the initial state included."""
    run = _run(spark, tables_dir)
    if run.n == 0:
        return spark.createDataFrame([], "iteration int, pages bigint, total double")
    return (_tagged(run, range(0, len(run.steps) + 1))
            .groupBy("iteration").agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("total")))


def link_rank_until_converged(spark: SparkSession, tables_dir: str, tolerance: float = 1e-6,
                              max_iterations: int = 200) -> DataFrame:
    """Iterate until no rank moves by more than ``tolerance / N`` (or the cap)."""
    run, reached = r.rank_until_converged(g.build_link_graph(dump_records(spark, tables_dir)),
                                          tolerance, max_iterations)
    return run.final.select("title", "rank", F.lit(reached).cast("int").alias("iterations"))


def rank_change_first_to_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's rank and ranking position after the first and the last iteration."""
    run = _run(spark, tables_dir)
    if not run.steps:
        return spark.createDataFrame([], "title string, rank_1 double, rank_8 double, "
                                         "position_1 bigint, position_8 bigint, moved bigint")
    first = with_positions(run.ranks(1), rank_order()).select(
        "title", F.col("rank").alias("rank_1"), F.col("position").alias("position_1"))
    last = with_positions(run.final, rank_order()).select(
        "title", F.col("rank").alias("rank_8"), F.col("position").alias("position_8"))
    return (first.join(last, "title")
            .select("title", "rank_1", "rank_8", "position_1", "position_8",
                    (F.col("position_1") - F.col("position_8")).alias("moved")))


def top_ranked_pages(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k highest-ranked pages after the last iteration."""
    run = _run(spark, tables_dir)
    return cut_ranking(run.final, run.n, limit=k)


def ranking_min_pages_cut(spark: SparkSession, tables_dir: str, min_pages: int = 6) -> DataFrame:
    """The whole final ranking when at least ``min_pages`` pages are counted, else nothing."""
    run = _run(spark, tables_dir)
    return cut_ranking(run.final, run.n, min_pages=min_pages)


def ranking_above_multiple(spark: SparkSession, tables_dir: str, multiple: float = 5.0) -> DataFrame:
    """Pages whose final rank is at least ``multiple`` times the uniform share 1/N."""
    run = _run(spark, tables_dir)
    if run.n == 0:
        return spark.createDataFrame([], "position bigint, title string, rank double")
    return cut_ranking(run.final, run.n, min_multiple=multiple)


def approx_rank_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Final ranks at a few quantiles from one approximate pass (rank error 1/accuracy)."""
    final = _run(spark, tables_dir).final
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    approx = final.agg(F.percentile_approx("rank", qs, accuracy).alias("ranks"))
    return approx.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("ranks").alias("rank"))).alias("z")) \
        .select(F.col("z.q").alias("q"), F.col("z.rank").alias("rank")) \
        .where(F.col("rank").isNotNull())


def rank_by_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, total rank and top page per dump file in which their records appear."""
    records = dump_records(spark, tables_dir)
    final = r.rank_graph(g.build_link_graph(records)).final
    membership = (extract.distinct_records(
        records, title=wt.normalize_title(wt.record_title("xml")),
        dump_name=F.col("dump_name"))
        .where(F.col("title") != "").select("title", "dump_name").distinct())
    ranked = membership.join(final, "title")
    best = F.min(F.struct((-F.col("rank")).alias("neg"), F.col("title").alias("t")))
    return (ranked.groupBy("dump_name")
            .agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("total_rank"),
                 best.alias("_best"))
            .select("dump_name", "pages", "total_rank", F.col("_best.t").alias("top_title")))


def rank_by_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, total final rank and top page of every namespace of the wiki.

    Namespaces are judged by the title prefix as in ``namespace_record_counts``;
    a namespace without pages has 0 pages, total 0.0 and no top title.
    """
    final = _run(spark, tables_dir).final
    namespaces = read_table(spark, tables_dir, "wiki_namespaces")
    best = F.min(F.struct((-F.col("rank")).alias("neg"), F.col("title").alias("t")))
    per_ns = (assign_namespaces(final, namespaces).groupBy("ns_id")
              .agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("total_rank"), best.alias("_best")))
    return (namespaces.select("ns_id", "prefix").join(per_ns, "ns_id", "left")
            .select("ns_id", "prefix", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                    F.coalesce("total_rank", F.lit(0.0)).alias("total_rank"),
                    F.col("_best.t").alias("top_title")))

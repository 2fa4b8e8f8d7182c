"""Jobs from dump records to the link graph and its reports.

Each job reads ``dump_records`` under ``tables_dir`` and returns its result
as a DataFrame.  The steps they share (title, body and link parsing, the
page set, red-link removal, degrees) live in ``wikigraph.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikigraph.functions import wikitext as wt
from wikigraph.operators import extract, graph as g
from wikigraph.operators.order import top_k
from wikigraph.session import fresh_output_dir, materialize, persisted
from wikigraph.sources.tables import dump_records, read_table
from wikigraph.sources.writers import write_adjacency, write_link_table, write_page_count


def _graph(spark: SparkSession, tables_dir: str) -> g.LinkGraph:
    return g.build_link_graph(dump_records(spark, tables_dir))


def record_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw title of every record."""
    return extract.record_titles(dump_records(spark, tables_dir))


def normalized_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title of every record with spaces as underscores."""
    return extract.normalized_titles(dump_records(spark, tables_dir))


def titled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a non-empty title; the others and their links are dropped."""
    return extract.titled_records(dump_records(spark, tables_dir))


def record_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First wikitext body of every titled record."""
    return extract.record_bodies(dump_records(spark, tables_dir))


def raw_link_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bracketed span of every body, before any filtering."""
    return extract.raw_link_spans(dump_records(spark, tables_dir))


def article_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans without a namespace colon or an anchor hash."""
    return extract.article_links(dump_records(spark, tables_dir))


def link_targets_unlabeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article spans cut at their first pipe."""
    return extract.link_targets_unlabeled(dump_records(spark, tables_dir))


def nonblank_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets with a visible character, spaces turned into underscores."""
    return extract.nonblank_link_targets(dump_records(spark, tables_dir))


def distinct_record_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted set of cleaned link targets of every titled record."""
    return extract.distinct_record_links(dump_records(spark, tables_dir))


def candidate_link_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candidate edge per record and distinct target, red links included."""
    return _graph(spark, tables_dir).pairs


def page_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles of the dump and the number of records carrying each."""
    return g.page_vertices(extract.titled_records(dump_records(spark, tables_dir)))


def remove_red_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the link graph: candidate pairs whose target page exists."""
    return _graph(spark, tables_dir).edges


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages no edge points to, with their out-degree."""
    return g.orphan_pages(_graph(spark, tables_dir).roles)


def sink_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with in-links but no out-edge, with their in-link count."""
    return g.sink_pages(_graph(spark, tables_dir).roles)


def backlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every linked page, the sorted sources of its in-edges."""
    return g.backlinks(_graph(spark, tables_dir).edges)


def adjacency_lists(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sorted out-link list of every listed page, as the ranking consumes it.

    The lists are also written as adjacency text under ``output_dir``.
    """
    adjacency = materialize(_graph(spark, tables_dir).adjacency())
    write_adjacency(adjacency, output_dir or fresh_output_dir(spark, "adjacency_lists"))
    return adjacency


def count_pages(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """N, the number of listed pages (pages minus sinks), also written as ``N=<n>`` text."""
    listed = _graph(spark, tables_dir).listed()
    count = materialize(listed.agg(F.count(F.lit(1)).alias("n")))
    write_page_count(count, output_dir or fresh_output_dir(spark, "count_pages"))
    return count


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge count of every page with at least one edge."""
    return g.out_degrees(_graph(spark, tables_dir).edges)


def link_table_with_sinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges plus a target-less row for every page that is the source of no edge."""
    return _graph(spark, tables_dir).link_table(include_sinks=True)


def extract_link_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Edges plus a target-less row per orphan, as the first job of a run emits it.

    The table is also written as link-table text under ``output_dir``.
    """
    table = materialize(_graph(spark, tables_dir).link_table())
    write_link_table(table, output_dir or fresh_output_dir(spark, "extract_link_table"))
    return table


def self_link_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with an edge to themselves and how many such edges."""
    return g.self_link_pages(_graph(spark, tables_dir).edges)


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles held by two or more records, with their record and dump counts."""
    records = dump_records(spark, tables_dir)
    titled = extract.distinct_records(
        records, title=wt.normalize_title(wt.record_title("xml")),
        dump_name=F.col("dump_name")).where(F.col("title") != "")
    return (titled.groupBy("title")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("dump_name").alias("dumps"))
            .where(F.col("records") >= 2))


def in_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pages per in-degree (0 included)."""
    roles = _graph(spark, tables_dir).roles
    return roles.groupBy(F.col("in_degree")).agg(F.count(F.lit(1)).alias("pages"))


def out_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pages per out-degree (0 included)."""
    roles = _graph(spark, tables_dir).roles
    return roles.groupBy(F.col("out_degree")).agg(F.count(F.lit(1)).alias("pages"))


def red_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets that are no page, with linking pages and link counts."""
    graph = _graph(spark, tables_dir)
    pages = graph.vertices.select(F.col("title").alias("dst"))
    red = graph.pairs.join(pages, "dst", "left_anti")
    return (red.groupBy(F.col("dst").alias("target"))
            .agg(F.countDistinct("src").alias("linking_pages"), F.count(F.lit(1)).alias("links")))


def top_linked_pages(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k pages with the most in-edges and their distinct linking pages.

    The top k are found from the per-page degrees; distinct linking pages
    are then counted only for those k pages.
    """
    graph = _graph(spark, tables_dir)
    top = top_k(graph.roles.select("title", F.col("in_degree").alias("in_links")), k,
                [F.col("in_links").desc(), F.col("title").asc()])
    linking = (graph.edges.join(F.broadcast(top.select(F.col("title").alias("dst"))), "dst", "left_semi")
               .groupBy(F.col("dst").alias("title")).agg(F.countDistinct("src").alias("linking_pages")))
    return (top.join(linking, "title", "left")
            .select("position", "title", "in_links",
                    F.coalesce("linking_pages", F.lit(0)).cast("bigint").alias("linking_pages")))


def dropped_link_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each bracketed span was dropped, or that it became an edge.

    The first reason applies: namespace or anchor, blank target, repeat of an
    earlier target of the same record, red link, else edge.  Every count is
    a difference of array sizes per record, plus the edge count, so no span
    is exploded or shuffled.
    """
    spans = extract.record_spans(dump_records(spark, tables_dir)).select(
        "record_id", "title", "spans",
        F.coalesce(wt.distinct_links(F.col("spans")), wt.empty_string_array()).alias("links"))
    with persisted(spans):
        t = spans.agg(*[F.coalesce(F.sum(F.size(F.coalesce(c, wt.empty_string_array()))), F.lit(0)).cast("bigint").alias(name)
                        for name, c in (("all_spans", F.col("spans")),
                                        ("article", wt.article_spans(F.col("spans"))),
                                        ("nonblank", wt.clean_targets(F.col("spans"))),
                                        ("distinct", F.col("links")))]).first()
        e = g.graph_from_record_links(spans.select("record_id", "title", "links")).edges.count()
    counts = {
        "namespace_or_anchor": t["all_spans"] - t["article"],
        "blank": t["article"] - t["nonblank"],
        "repeat": t["nonblank"] - t["distinct"],
        "red": t["distinct"] - e,
        "edge": e,
    }
    rows = [(reason, int(v)) for reason, v in counts.items() if v > 0]
    return spark.createDataFrame(rows, "reason string, spans bigint")


def assign_namespaces(titles: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Add ``ns_id`` to rows with a normalized ``title``.

    A title belongs to the namespace whose prefix (spaces as ``_``) equals
    its text before the first ``:``, else to namespace 0.
    """
    prefixed = titles.withColumn(
        "_prefix", F.when(F.instr("title", ":") > 0, F.substring_index("title", ":", 1)))
    keyed = namespaces.select(F.col("ns_id").alias("_ns"), wt.normalize_title(F.col("prefix")).alias("_prefix"))
    return (prefixed.join(keyed, "_prefix", "left")
            .withColumn("ns_id", F.coalesce("_ns", F.lit(0)))
            .drop("_prefix", "_ns"))


def namespace_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct titles per namespace, judged by the title prefix."""
    titled = extract.titled_records(dump_records(spark, tables_dir))
    namespaces = read_table(spark, tables_dir, "wiki_namespaces")
    counts = assign_namespaces(titled, namespaces).groupBy("ns_id").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("title").alias("titles"))
    return (namespaces.select("ns_id", "prefix").join(counts, "ns_id", "left")
            .select("ns_id", "prefix",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles")))


def link_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row health summary of an extraction, from one parse of the dump."""
    parsed = extract.distinct_records(dump_records(spark, tables_dir),
                                      title=wt.normalize_title(wt.record_title("xml")),
                                      links=wt.record_links("xml"))
    with persisted(parsed):
        counted = parsed.agg(F.count(F.lit(1)).alias("records"),
                             F.count(F.when(F.col("title") != "", True)).alias("titled")).first()
        graph = g.graph_from_record_links(parsed.where(F.col("title") != ""))
        with persisted(graph.edges):
            role_counts = graph.roles.agg(
                F.count(F.lit(1)).alias("pages"),
                F.count(F.when(F.col("in_degree") == 0, True)).alias("orphans"),
                F.count(F.when((F.col("in_degree") > 0) & (F.col("out_degree") == 0), True)).alias("sinks"),
                F.count(F.when((F.col("out_degree") > 0) | (F.col("in_degree") == 0), True)).alias("n")).first()
            edge_counts = graph.edges.agg(
                F.count(F.lit(1)).alias("edges"),
                F.count(F.when(F.col("src") == F.col("dst"), True)).alias("self_links")).first()
            pairs = graph.pairs.count()
    row = (counted["records"], counted["titled"], role_counts["pages"], pairs,
           edge_counts["edges"], edge_counts["self_links"], role_counts["orphans"],
           role_counts["sinks"], role_counts["n"])
    return spark.createDataFrame(
        [tuple(int(v) for v in row)],
        "records bigint, titled bigint, pages bigint, pairs bigint, edges bigint, "
        "self_links bigint, orphans bigint, sinks bigint, n bigint")

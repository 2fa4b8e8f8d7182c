"""The link graph: pages, red-link removal, page roles, link tables and lists.

Definitions used throughout:

* V (pages): distinct non-empty normalized titles of titled records.
* E (edges): candidate pairs whose target is in V, one per record and
  link, so parallel edges (a title held by several records) and self-links
  stay.
* orphan: a page that is the target of no edge (a self-link is an in-link).
* sink: a page that is a target but the source of no edge.
* listed pages: pages that are a source or no target, i.e. V minus sinks;
  their number N is what every rank divides by.

Every edge's source and target are in V, so one aggregation over the
pages and both edge ends gives every page's in- and out-degree.  That
aggregation is partial (map-side) first, so hub pages that draw a large
share of links are collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikigraph.operators import extract
from wikigraph.session import materialize


def page_vertices(titled: DataFrame) -> DataFrame:
    """(title, records): distinct titles and how many records carry each."""
    return titled.groupBy("title").agg(F.count(F.lit(1)).alias("records"))


def remove_red_links(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Candidate pairs whose target is a page (a left-semi join on the target).

    Hub targets skew this join; adaptive execution splits a skewed partition
    of the pair side, and turns the join into a broadcast only when the page
    side is measured to be small at runtime.
    """
    pages = vertices.select(F.col("title").alias("dst"))
    return pairs.join(pages, "dst", "left_semi").select("record_id", "src", "dst")


def page_roles(vertices: DataFrame, edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys…, title, out_degree, in_degree) for every page; parallel edges counted."""
    zero = F.lit(0).cast("bigint")
    # Both ends come from one pass over the edges, so the join that removes red links runs once.
    linked = edges.unpivot([*keys], ["src", "dst"], "end", "title")
    ends = vertices.select(*keys, "title", zero.alias("o"), zero.alias("i")).unionByName(linked.select(
        *keys, "title", *[(F.col("end") == end).cast("bigint").alias(n) for n, end in (("o", "src"), ("i", "dst"))]))
    return ends.groupBy(*keys, "title").agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"))


def orphan_pages(roles: DataFrame) -> DataFrame:
    return roles.where(F.col("in_degree") == 0).select("title", "out_degree")


def sink_pages(roles: DataFrame) -> DataFrame:
    return (roles.where((F.col("in_degree") > 0) & (F.col("out_degree") == 0))
            .select("title", F.col("in_degree").alias("in_links")))


def listed_pages(roles: DataFrame, include_sinks: bool = False, keys: Sequence[str] = ()) -> DataFrame:
    if include_sinks:
        return roles.select(*keys, "title")
    return roles.where((F.col("out_degree") > 0) | (F.col("in_degree") == 0)).select(*keys, "title")


def out_degrees(edges: DataFrame) -> DataFrame:
    """(title, out_degree) of every page with at least one edge."""
    return edges.groupBy(F.col("src").alias("title")).agg(F.count(F.lit(1)).alias("out_degree"))


def self_link_pages(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("src") == F.col("dst"))
            .groupBy(F.col("src").alias("title")).agg(F.count(F.lit(1)).alias("self_links")))


def link_table(edges: DataFrame, roles: DataFrame, include_sinks: bool = False) -> DataFrame:
    """(src, dst): every edge, plus a target-less row per orphan.

    With ``include_sinks`` the target-less rows are instead every page that
    is the source of no edge, so every page of V appears as a source.
    """
    if include_sinks:
        bare = roles.where(F.col("out_degree") == 0)
    else:
        bare = roles.where(F.col("in_degree") == 0)
    return (edges.select("src", "dst")
            .unionByName(bare.select(F.col("title").alias("src"), F.lit(None).cast("string").alias("dst"))))


def sorted_lists(df: DataFrame, key: str, value: str, out_key: str, out_value: str,
                 buckets: int = 16) -> DataFrame:
    """Group ``value`` by ``key`` into a list sorted by code point, repeats kept.

    Two phases: lists are first built and sorted per (key, hash bucket of
    the value), so a hub key is spread over ``buckets`` tasks; the final
    merge then only concatenates and merges already sorted runs.  Null
    values are skipped, so a key whose only value is null gets an empty list.
    """
    salted = df.select(key, value, F.pmod(F.xxhash64(value), F.lit(buckets)).alias("_bucket"))
    partial = (salted.groupBy(key, "_bucket")
               .agg(F.array_sort(F.collect_list(value)).alias("_part")))
    return (partial.groupBy(F.col(key).alias(out_key))
            .agg(F.array_sort(F.flatten(F.collect_list("_part"))).alias(out_value)))


def backlinks(edges: DataFrame) -> DataFrame:
    """(title, inlinks): the sources of every edge into each linked page."""
    return sorted_lists(edges, "dst", "src", "title", "inlinks")


def adjacency_lists(table: DataFrame) -> DataFrame:
    """(title, outlinks) per source of a link table; target-less rows give []."""
    return sorted_lists(table, "src", "dst", "title", "outlinks")


def place_adjacency(adjacency: DataFrame) -> DataFrame:
    """Adjacency lists stored by title, in its order, so that joins with the ranks of many iterations don't move them."""
    return materialize(materialize(adjacency).repartition("title").sortWithinPartitions("title"), in_place=True)


@dataclass
class LinkGraph:
    """The graph of one dump: titled record links, pages, edges and page roles."""

    record_links: DataFrame  # record_id, title, links
    vertices: DataFrame      # title
    pairs: DataFrame         # record_id, src, dst (before red-link removal)
    edges: DataFrame         # record_id, src, dst
    roles: DataFrame         # title, out_degree, in_degree

    def listed(self, include_sinks: bool = False) -> DataFrame:
        return listed_pages(self.roles, include_sinks)

    def page_count(self, include_sinks: bool = False) -> int:
        return self.listed(include_sinks).count()

    def link_table(self, include_sinks: bool = False) -> DataFrame:
        return link_table(self.edges, self.roles, include_sinks)

    def adjacency(self, include_sinks: bool = False) -> DataFrame:
        return adjacency_lists(self.link_table(include_sinks))


def graph_from_record_links(record_links: DataFrame) -> LinkGraph:
    """Build the graph from (record_id, title, links) of titled records."""
    vertices = record_links.select("title").distinct()
    pairs = extract.candidate_link_pairs(record_links)
    edges = remove_red_links(pairs, vertices)
    return LinkGraph(record_links, vertices, pairs, edges, page_roles(vertices, edges))


def build_link_graph(dump_records: DataFrame) -> LinkGraph:
    """Parse a dump's records and build its link graph without red links."""
    return graph_from_record_links(extract.distinct_record_links(dump_records))

"""Damped link-importance ranking by synchronous iteration.

For every page v of the vertex set and iteration i >= 0::

    r_{i+1}(v) = d * sum(r_i(u) / out(u) for every edge (u, v)) + t

with damping ``d`` and teleport term ``t`` (``(1 - d) / N``).  Parallel
edges count separately; rank held by pages without out-edges is not passed
on and nothing is normalized, so ranks need not sum to 1.

Plan per iteration: the edges, stored once as a list of targets per source with
the out-degree attached, join the current ranks, which the last iteration left
stored by title.  Both lie in matching partitions, so neither moves, and the
lists are sorted already.  The contributions,
and a zero for every page that no edge points to, are summed per target with a
partial aggregation.  These partial sums are the one shuffle of an iteration.
Each new rank table is checkpointed, so the plan does not grow with the
iteration count and a lost executor never recomputes earlier iterations.
The pages of a dump are numbered first, so the iterations sort, move and sum
numbers; titles are attached to the ranks that are asked for.

``keys`` lets one call rank several independent graphs at once (one per
run of a saved-run table, say): every join and aggregation then also runs
on the keys, and damping and teleport may be per-key columns of the
vertex table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wikigraph.operators.graph import LinkGraph, listed_pages
from wikigraph.session import materialize

DAMPING = 0.85
ITERATIONS = 8
# Contributions are summed exactly in this fixed-point type (30 decimals, so
# about 20 significant digits even for contributions of 1e-10), which makes
# every sum independent of the order rows arrive in: pages whose true ranks
# tie get identical ranks, and ties are then broken by title as intended.
EXACT_SUM_TYPE = "decimal(38,30)"
# One contribution times a number of parallel links, which is exact in that type.
SHARE_TYPE, LINKS_TYPE, MOST_LINKS = "decimal(32,30)", "decimal(5,0)", 99_999
#: About as many targets stand in one list; a source with more has several lists.
LIST_TARGETS = 10_000


def _value(v: float | str) -> Column:
    return F.lit(float(v)) if isinstance(v, (int, float)) else F.col(v)


def weighted_edges(edges: DataFrame, keys: Sequence[str] = (), degrees: DataFrame | None = None) -> DataFrame:
    """(keys…, src, dst, out_degree): edges with their source's edge count.

    ``degrees`` (keys…, src, out_degree) are the counts if they are known; else the edges are read twice.
    """
    keys = list(keys)
    if degrees is None:
        degrees = edges.groupBy(*keys, "src").agg(F.count(F.lit(1)).alias("out_degree"))
    return edges.select(*keys, "src", "dst").join(degrees, keys + ["src"])


def rank_contributions(wedges: DataFrame, ranks: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys…, src, dst, contribution): rank(src) / out(src) along every edge."""
    keys = list(keys)
    src_ranks = ranks.select(*keys, F.col("title").alias("src"), "rank")
    return (wedges.join(src_ranks, keys + ["src"])
            .select(*keys, "src", "dst", (F.col("rank") / F.col("out_degree")).alias("contribution")))


def inbound_rank(contributions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys…, title, inbound): total contribution into every linked page, summed exactly."""
    total = F.sum(F.col("contribution").cast(EXACT_SUM_TYPE)).cast("double")
    return contributions.groupBy(*keys, F.col("dst").alias("title")).agg(total.alias("inbound"))


def attach_inbound(vertices: DataFrame, inbound: DataFrame, damping: float | str,
                   teleport: float | str, keys: Sequence[str] = ()) -> DataFrame:
    """(keys…, title, inbound, rank) for every vertex; inbound 0.0 where nothing links in."""
    keys = list(keys)
    joined = vertices.join(inbound, keys + ["title"], "left")
    received = F.coalesce(F.col("inbound"), F.lit(0.0))
    return joined.select(*keys, "title", received.alias("inbound"),
                         (_value(damping) * received + _value(teleport)).alias("rank"))


def unlinked_vertices(vertices: DataFrame, wedges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys…, title) of vertices that no edge points to; their rank is the teleport term alone."""
    keys = list(keys)
    targets = wedges.select(*keys, F.col("dst").alias("title"))
    return vertices.select(*keys, "title").join(targets, keys + ["title"], "left_anti")


def merged_edges(wedges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys…, src, dst, out_degree, links): parallel edges as one row that counts its ``links``.

    So a title with very many records takes no more room than its distinct targets do.
    """
    merged = wedges.groupBy(*keys, "src", "dst", "out_degree").agg(F.count(F.lit(1)).alias("n"))
    whole, rest = F.expr(f"n div {MOST_LINKS}").cast("int"), F.col("n") % MOST_LINKS
    counts = F.filter(F.concat(F.array_repeat(F.lit(MOST_LINKS).cast("bigint"), whole), F.array(rest)), lambda x: x > 0)
    return merged.select(*keys, "src", "dst", "out_degree", F.explode(counts).alias("links"))


def place_edges(wedges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The rows of ``merged_edges``, stored by source for all iterations."""
    return materialize(merged_edges(wedges, keys).repartition(*keys, "src"), in_place=True)


def target_lists(wedges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys…, src, out_degree, links, targets): the targets to which a source has ``links`` parallel edges each."""
    part = F.pmod(F.xxhash64("dst"), F.expr(f"out_degree div {LIST_TARGETS} + 1")).alias("part")
    return merged_edges(wedges, keys).groupBy(*keys, "src", "out_degree", "links", part).agg(
        F.collect_list("dst").alias("targets")).drop("part")


def place_lists(lists: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``target_lists`` stored by source, in its order, for all iterations."""
    return materialize(lists.repartition(*keys, "src").sortWithinPartitions(*keys, "src"), in_place=True)


def rank_step(wedges: DataFrame, ranks: DataFrame, unlinked: DataFrame, damping: float | str,
              teleport: float | str, keys: Sequence[str] = (), params: DataFrame | None = None,
              observation: Observation | None = None) -> DataFrame:
    """One synchronous update: the next rank of every vertex.

    ``wedges`` are those of ``place_edges`` or ``place_lists``.  ``unlinked`` (computed once) are
    the vertices that no edge points to.  They take part in the sums with a
    zero, so the vertex table is not joined again in any iteration.  With
    ``params`` (keys…, damping, teleport) the damping and teleport are per key
    and named by ``damping`` and ``teleport``; its one row per graph goes to
    every task.
    """
    keys = list(keys)
    listed = "targets" in wedges.columns
    shares = wedges.join(ranks.select(*keys, F.col("title").alias("src"), "rank"), keys + ["src"])
    if observation is not None:
        shares = shares.observe(observation, F.sum(F.col("links") * F.size("targets") if listed else F.col("links")).alias("links"))
    share = (F.col("rank") / F.col("out_degree")).cast(SHARE_TYPE) * F.col("links").cast(LINKS_TYPE)
    # The share is worked out once per list, before the list is taken apart.
    shares = shares.select(*keys, "targets" if listed else "dst", share.alias("share"))
    received = shares.select(*keys, (F.explode("targets") if listed else F.col("dst")).alias("title"), "share").unionByName(
        unlinked.select(*keys, "title", F.lit(0).cast(EXACT_SUM_TYPE).alias("share")))
    inbound = received.groupBy(*keys, "title").agg(F.sum("share").cast("double").alias("inbound"))
    if params is not None:
        inbound = inbound.join(F.broadcast(params), keys)
    return inbound.select(*keys, "title", (_value(damping) * F.col("inbound") + _value(teleport)).alias("rank"))


@dataclass
class RankStep:
    iteration: int
    ranks: DataFrame
    links: int | None = None


def iterate_ranks(vertices: DataFrame, wedges: DataFrame, initial: DataFrame, iterations: int,
                  damping: float | str, teleport: float | str, keys: Sequence[str] = (),
                  count_links: bool = False, unlinked: DataFrame | None = None,
                  params: DataFrame | None = None) -> Iterator[RankStep]:
    """Yield the checkpointed ranks after each of ``iterations`` updates.

    ``unlinked`` (the vertices no edge points to) is derived from the
    vertices and edges unless given.  ``params`` is that of ``rank_step``.
    """
    if unlinked is None:
        unlinked = materialize(unlinked_vertices(vertices, wedges, keys))
    wedges = place_lists(target_lists(wedges, keys), keys)
    ranks = initial
    for i in range(1, iterations + 1):
        observation = Observation(f"links_{i}_{uuid.uuid4().hex[:8]}") if count_links else None
        ranks = materialize(rank_step(wedges, ranks, unlinked, damping, teleport, keys, params,
                                      observation=observation), in_place=True)
        links = int(observation.get.get("links", 0)) if observation is not None else None
        yield RankStep(i, ranks, links)


@dataclass
class RankRun:
    """Result of ranking one link graph."""

    n: int
    damping: float
    vertices: DataFrame
    initial: DataFrame                       # r_0 over the listed pages
    steps: list[RankStep] = field(default_factory=list)

    def ranks(self, iteration: int) -> DataFrame:
        if iteration == 0:
            return self.initial
        return self.steps[iteration - 1].ranks

    @property
    def final(self) -> DataFrame:
        return self.steps[-1].ranks if self.steps else self.initial

    @property
    def teleport(self) -> float:
        return (1.0 - self.damping) / self.n if self.n else 0.0


def _empty_ranks(vertices: DataFrame) -> DataFrame:
    return vertices.select("title", F.lit(0.0).alias("rank")).limit(0)


def prepare_graph(graph: LinkGraph, include_sinks: bool = False):
    """Inputs of a ranking: page roles with a number ``page``, weighted edges, initial ranks and N.

    The parsed link table and the edges are cached first, so the dump is
    parsed once however many actions follow.  The per-page roles (title,
    out_degree, in_degree) are checkpointed once; the vertices, the listed
    pages, N and the unlinked pages (in-degree 0) are all read from that
    checkpoint.  The caller releases the caches with ``release``.
    """
    graph.record_links.persist(StorageLevel.MEMORY_AND_DISK)
    graph.edges.persist(StorageLevel.MEMORY_AND_DISK)
    roles = materialize(graph.roles.withColumn("page", F.monotonically_increasing_id()))
    wedges = weighted_edges(graph.edges).persist(StorageLevel.MEMORY_AND_DISK)
    listed = listed_pages(roles, include_sinks)
    n = listed.count()
    initial = listed.select("title", F.lit(1.0 / n if n else 0.0).alias("rank"))
    return roles, wedges, initial, n


def numbered_edges(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """(src, dst): ``edges`` between the numbers that ``pages`` (title, page) gives their titles."""
    for end in ("dst", "src"):
        numbers = pages.select(F.col("title").alias(end), F.col("page").alias("_page"))
        edges = edges.join(numbers, end).drop(end).withColumnRenamed("_page", end)
    return edges.select("src", "dst")


def place_pages(pages: DataFrame) -> DataFrame:
    """(page, name): titles stored by page number, as ranks of numbered pages are."""
    return materialize(pages.select("page", F.col("title").alias("name")).repartition("page").sortWithinPartitions("page"),
                       in_place=True)


def named(ranks: DataFrame, names: DataFrame) -> DataFrame:
    """(title, rank) of ranks whose ``title`` is a page number, by the titles of ``place_pages``."""
    return ranks.withColumnRenamed("title", "page").join(names, "page").select(F.col("name").alias("title"), "rank")


def numbered_graph(graph: LinkGraph, roles: DataFrame, initial: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Weighted edges, unlinked pages and initial ranks by page number, and the titles of the numbers."""
    degrees = roles.select(F.col("page").alias("src"), "out_degree")
    edges = weighted_edges(numbered_edges(graph.edges.select("src", "dst"), roles), degrees=degrees)
    start = initial.join(roles.select("title", "page"), "title").select(F.col("page").alias("title"), "rank")
    unlinked = roles.where(F.col("in_degree") == 0).select(F.col("page").alias("title"))
    return edges, unlinked, start, place_pages(roles)


def release(graph: LinkGraph, wedges: DataFrame) -> None:
    wedges.unpersist()
    graph.edges.unpersist()
    graph.record_links.unpersist()


def rank_graph(graph: LinkGraph, iterations: int = ITERATIONS, damping: float = DAMPING,
               include_sinks: bool = False, count_links: bool = False,
               on_step: Callable[[RankStep], None] | None = None) -> RankRun:
    """Rank every page of ``graph`` for a fixed number of iterations.

    N counts the listed pages (sinks are left out unless ``include_sinks``);
    r_0 is 1/N on the listed pages.  Sinks have no out-edges, so leaving
    them out of r_0 changes no contribution.  An empty graph gives N = 0 and
    no ranks.  ``on_step`` is called with every checkpointed iteration, to
    save its state for example.
    """
    vertices, wedges, initial, n = prepare_graph(graph, include_sinks)
    try:
        if n == 0:
            return RankRun(0, damping, vertices, _empty_ranks(vertices), [])
        run = RankRun(n, damping, vertices, initial)
        edges, unlinked, start, names = numbered_graph(graph, vertices, initial)
        for step in iterate_ranks(vertices, edges, start, iterations, damping, run.teleport,
                                  count_links=count_links, unlinked=unlinked):
            step = RankStep(step.iteration, named(step.ranks, names), step.links)
            run.steps.append(step)
            if on_step is not None:
                on_step(step)
        return run
    finally:
        release(graph, wedges)


def rank_until_converged(graph: LinkGraph, tolerance: float = 1e-6, max_iterations: int = 200,
                         damping: float = DAMPING) -> tuple[RankRun, int]:
    """Iterate until the largest rank change over all pages is below ``tolerance / N``.

    Returns the run holding only the last ranks and the iteration reached.
    The largest change is observed while each new rank table is
    checkpointed, so the test costs no extra job.
    """
    vertices, wedges, initial, n = prepare_graph(graph)
    try:
        if n == 0:
            return RankRun(0, damping, vertices, _empty_ranks(vertices), []), 0
        run = RankRun(n, damping, vertices, initial)
        edges, unlinked, ranks, names = numbered_graph(graph, vertices, initial)
        placed = place_lists(target_lists(edges))
        reached = 0
        for i in range(1, max_iterations + 1):
            nxt = rank_step(placed, ranks, unlinked, damping, run.teleport)
            before = ranks.select("title", F.col("rank").alias("_before"))
            change = F.abs(F.col("rank") - F.coalesce(F.col("_before"), F.lit(0.0)))
            observation = Observation(f"change_{i}_{uuid.uuid4().hex[:8]}")
            compared = nxt.join(before, "title", "left").observe(observation, F.max(change).alias("m"))
            ranks = materialize(compared.select("title", "rank"), in_place=True)
            reached = i
            run.steps = [RankStep(i, named(ranks, names))]
            largest = observation.get.get("m")
            if largest is None or largest < tolerance / n:
                break
        return run, reached
    finally:
        release(graph, wedges)


def state_graph(state: DataFrame, keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Vertices and weighted edges of a saved rank state (keys…, title, rank, outlinks).

    Every state title and every link target is a vertex; each outlink entry
    is an edge, repeats counted, weighted by the size of the list.
    """
    keys = list(keys)
    vertices = (state.select(*keys, "title")
                .unionByName(state.select(*keys, F.explode("outlinks").alias("title")))
                .distinct())
    wedges = state.select(*keys, F.col("title").alias("src"),
                          F.explode("outlinks").alias("dst"),
                          F.size("outlinks").cast("bigint").alias("out_degree"))
    return vertices, wedges

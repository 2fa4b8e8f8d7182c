"""Small graphs whose ranks are known exactly (evaluated with fractions)."""

from __future__ import annotations

import pytest
from tests.conftest import dump
from wikigraph.operators import graph as g, rank as r
from wikigraph.operators.order import rank_order, with_positions
from wikigraph.session import materialize, settings

TOL = 1e-12


def links(*targets):
    return " ".join(f"[[{t}]]" for t in targets)


# Example graph with a red link (D) and an isolated page (E): N = 4.
EXAMPLE = [("A", links("B", "C", "D")), ("B", links("D", "C")), ("C", links("A", "B")), ("E", "")]
EXAMPLE_RANKS = {1: {"C": 0.35625, "B": 0.25, "A": 0.14375, "E": 0.0375},
                 8: {"C": 0.324482039149, "B": 0.25, "A": 0.175517960851, "E": 0.0375}}

# A sink whose only link is red (S), an isolated page and a self-link: 7 pages, N = 6.
SINK = [("C", links("A", "D")), ("A", links("B", "C")), ("D", links("A", "C")), ("B", links("C", "S")),
        ("S", links("Missing")), ("L", links("L", "A")), ("I", "")]
SINK_RANKS = {1: {"C": 0.2375, "A": 0.2375, "D": 0.095833333333, "B": 0.095833333333, "S": 0.095833333333,
                  "L": 0.095833333333, "I": 0.025},
              8: {"C": 0.187209103156, "A": 0.170547692495, "D": 0.106147187810, "B": 0.098764503714,
                  "S": 0.067653479351, "L": 0.043609384594, "I": 0.025}}

# An orphan with an out-link: N = 3, and P's out-degree is 1.
ORPHAN = [("R", links("Q")), ("Q", links("R")), ("P", links("Q"))]
ORPHAN_RANKS = {1: {"R": 0.333333333333, "Q": 0.616666666667, "P": 0.05},
                8: {"R": 0.505246296628, "Q": 0.444753703372, "P": 0.05}}

# Two records share the title X: parallel edges X->Y.  N = 3.
DUPLICATE = [("X", links("Y", "Y", "Z")), ("X", links("Y")), ("Y", links("X")), ("Z", links("X"))]
DUPLICATE_RANKS = {1: {"X": 0.616666666667, "Y": 0.238888888889, "Z": 0.144444444444},
                   8: {"X": 0.444753703372, "Y": 0.353497531085, "Z": 0.201748765543}}

CASES = [("example", EXAMPLE, 4, EXAMPLE_RANKS), ("sink", SINK, 6, SINK_RANKS),
         ("orphan", ORPHAN, 3, ORPHAN_RANKS), ("duplicate", DUPLICATE, 3, DUPLICATE_RANKS)]


def ranks_of(df):
    return {row.title: row.rank for row in df.collect()}


@pytest.mark.parametrize("name,pages,n,expected", CASES, ids=[c[0] for c in CASES])
def test_ranks_at_iterations_one_and_eight(spark, name, pages, n, expected):
    run = r.rank_graph(g.build_link_graph(dump(spark, pages)))
    assert run.n == n
    for i in (1, 8):
        got = ranks_of(run.ranks(i))
        assert got.keys() == expected[i].keys()
        for title, value in expected[i].items():
            assert got[title] == pytest.approx(value, abs=TOL), (name, i, title)


def test_orphan_has_no_phantom_link(spark):
    run = r.rank_graph(g.build_link_graph(dump(spark, ORPHAN)), iterations=1)
    assert ranks_of(run.final)["Q"] != pytest.approx(0.475)


def test_sinks_counted_scale_every_rank(spark):
    graph = g.build_link_graph(dump(spark, SINK))
    with_sinks = r.rank_graph(graph, include_sinks=True)
    assert with_sinks.n == 7
    got = ranks_of(with_sinks.final)
    for title, value in SINK_RANKS[8].items():
        assert got[title] == pytest.approx(value * 6 / 7, abs=TOL)


def test_duplicate_titles_give_parallel_edges(spark):
    graph = g.build_link_graph(dump(spark, DUPLICATE))
    adjacency = {row.title: row.outlinks for row in graph.adjacency().collect()}
    assert adjacency == {"X": ["Y", "Y", "Z"], "Y": ["X"], "Z": ["X"]}


def test_example_graph_tables(spark):
    graph = g.build_link_graph(dump(spark, EXAMPLE))
    table = sorted((row.src, row.dst) for row in graph.link_table().collect())
    assert table == [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "B"), ("E", None)]
    assert sorted(r.title for r in g.orphan_pages(graph.roles).collect()) == ["E"]
    sink_graph = g.build_link_graph(dump(spark, SINK))
    assert [row.title for row in g.sink_pages(sink_graph.roles).collect()] == ["S"]


def test_empty_dump_gives_no_ranks(spark):
    run = r.rank_graph(g.build_link_graph(dump(spark, [("", links("A"))])))
    assert run.n == 0 and run.final.count() == 0


def test_orphans_get_teleport_and_rank_sum_law(spark):
    run = r.rank_graph(g.build_link_graph(dump(spark, SINK)))
    n, d = run.n, run.damping
    pages = ranks_of(run.ranks(8))
    assert pages["I"] == pytest.approx((1 - d) / n, abs=TOL)
    with_out_edges = {"C", "A", "D", "B", "L"}
    previous = ranks_of(run.ranks(7))
    expected_total = d * sum(previous[t] for t in with_out_edges) + (1 - d) * len(pages) / n
    assert sum(pages.values()) == pytest.approx(expected_total, abs=TOL)


def test_positions_break_ties_by_title(spark):
    run = r.rank_graph(g.build_link_graph(dump(spark, SINK)), iterations=1)
    ranked = with_positions(run.final, rank_order()).orderBy("position").collect()
    assert [row.title for row in ranked][:2] == ["A", "C"]
    assert [row.position for row in ranked] == list(range(1, 8))


def test_results_do_not_depend_on_partitioning(spark):
    base = ranks_of(r.rank_graph(g.build_link_graph(dump(spark, SINK))).final)
    shuffled = dump(spark, list(reversed(SINK))).repartition(3)
    again = ranks_of(r.rank_graph(g.build_link_graph(shuffled)).final)
    assert again.keys() == base.keys()
    for t in base:
        assert again[t] == pytest.approx(base[t], abs=TOL)


def test_an_iteration_has_one_exchange(spark):
    graph = g.build_link_graph(dump(spark, EXAMPLE))
    vertices, wedges, initial, n = r.prepare_graph(graph)
    steps = list(r.iterate_ranks(vertices, wedges, initial, 2, 0.85, 0.15 / n))
    placed, unlinked = r.place_edges(wedges), r.unlinked_vertices(vertices, wedges)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        step = r.rank_step(placed, steps[-1].ranks, materialize(unlinked), 0.85, 0.15 / n)
        plan = step._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert plan.count("Exchange") == 1
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_page_roles_read_the_edges_once(spark):
    graph = g.build_link_graph(dump(spark, DUPLICATE))
    assert graph.roles._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") == 1
    assert {tuple(row) for row in graph.roles.collect()} == {("X", 3, 2), ("Y", 1, 2), ("Z", 1, 1)}


def test_page_roles_keep_unknown_ends_and_keys(spark):
    pages = spark.createDataFrame([(1, "A"), (2, "A"), (2, None)], "run int, title string")
    edges = spark.createDataFrame([(1, "A", "A"), (1, "A", None), (2, "B", "A")], "run int, src string, dst string")
    assert {tuple(row) for row in g.page_roles(pages, edges, ["run"]).collect()} == {
        (1, "A", 2, 1), (1, None, 0, 1), (2, "A", 0, 1), (2, "B", 1, 0), (2, None, 0, 0)}


def test_numbering_reads_the_edges_once(spark):
    graph = g.build_link_graph(dump(spark, DUPLICATE))
    roles, wedges, initial, _ = r.prepare_graph(graph)
    edges = r.numbered_graph(graph, roles, initial)[0]
    # One join for each end of an edge, and one for the degrees.
    assert edges._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 3
    titles = {row.page: row.title for row in roles.collect()}
    assert sorted((titles[e.src], titles[e.dst], e.out_degree) for e in edges.collect()) == sorted(
        (e.src, e.dst, e.out_degree) for e in wedges.collect())
    r.release(graph, wedges)


def test_very_many_parallel_links(spark):
    wedges = spark.range(250_000).selectExpr("'A' as src", "if(id < 230000, 'B', 'C') as dst", "250000L as out_degree")
    placed = r.place_edges(wedges)
    assert sorted((row.dst, row.links) for row in placed.collect()) == [("B", 30002), ("B", 99999), ("B", 99999), ("C", 20000)]
    ranks = spark.createDataFrame([("A", 0.5)], "title string, rank double")
    got = ranks_of(r.rank_step(placed, ranks, ranks.select("title"), 1.0, 0.0))
    assert got == {"A": 0.0, "B": pytest.approx(0.46, abs=1e-12), "C": pytest.approx(0.04, abs=1e-12)}


def test_target_lists_are_neither_moved_nor_sorted_again(spark):
    rows = [("A", "B")] * 3 + [("A", "C"), ("B", "A"), ("C", "A")]
    wedges = r.weighted_edges(spark.createDataFrame(rows, "src string, dst string"))
    lists = r.place_lists(r.target_lists(wedges))
    got = sorted((row.src, row.out_degree, row.links, row.targets) for row in lists.collect())
    assert got == [("A", 4, 1, ["C"]), ("A", 4, 3, ["B"]), ("B", 1, 1, ["A"]), ("C", 1, 1, ["A"])]
    start = spark.createDataFrame([("A", 0.5), ("B", 0.25), ("C", 0.25)], "title string, rank double")
    ranks = materialize(start.repartition("title"), in_place=True)
    with settings(spark, adaptive_enabled="false", autoBroadcastJoinThreshold="-1"):
        step = r.rank_step(lists, ranks, start.select("title").limit(0), 1.0, 0.0)
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert ranks_of(step) == {"A": 0.5, "B": 0.375, "C": 0.125}
    before_union = plan[plan.index("SortMergeJoin"):]
    assert before_union.count("Sort [") == 1 and "hashpartitioning(src" not in before_union


def test_cut_ranking_rules(spark):
    from wikigraph.operators.order import cut_ranking
    run = r.rank_graph(g.build_link_graph(dump(spark, SINK)))
    assert cut_ranking(run.final, run.n, min_pages=7).count() == 0
    assert [x.title for x in cut_ranking(run.final, run.n, limit=2).orderBy("position").collect()] == ["C", "A"]
    above = cut_ranking(run.final, run.n, min_multiple=1.0).orderBy("position").collect()
    assert [x.title for x in above] == ["C", "A"] and [x.position for x in above] == [1, 2]
    example = r.rank_graph(g.build_link_graph(dump(spark, EXAMPLE)))
    assert cut_ranking(example.final, example.n, min_pages=6).count() == 0

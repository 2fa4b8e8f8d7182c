"""Reports over the dump and the laws they must satisfy."""

from __future__ import annotations

import pytest

from wikigraph.plans import extraction, ranking, sketches


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_census_edges_equal_edge_count(spark, tables):
    census = {r.reason: r.spans for r in extraction.dropped_link_census(spark, tables).collect()}
    edges = extraction.remove_red_links(spark, tables).count()
    spans = extraction.raw_link_spans(spark, tables).count()
    assert census["edge"] == edges and sum(census.values()) == spans


def test_summary_law(spark, tables):
    s = extraction.link_graph_summary(spark, tables).first()
    both = s.pages - s.orphans - s.sinks
    assert s.pages == s.orphans + s.sinks + both and both >= 0
    assert s.n == s.pages - s.sinks


def test_namespace_counts_cover_every_record(spark, tables):
    rows = extraction.namespace_record_counts(spark, tables).collect()
    assert len(rows) == 19
    assert sum(r.records for r in rows) == extraction.titled_records(spark, tables).count()


def test_rank_sum_law(spark, tables):
    sums = {r.iteration: r for r in ranking.rank_sum_by_iteration(spark, tables).collect()}
    assert sums[0].total == pytest.approx(1.0)
    assert sums[8].pages == extraction.page_vertices(spark, tables).count()


def test_heavy_targets_and_distinct_estimates(spark, tables):
    pairs = extraction.candidate_link_pairs(spark, tables)
    total = pairs.count()
    exact = {r.dst: r.c for r in pairs.groupBy("dst").count().withColumnRenamed("count", "c").collect()}
    heavy = {r.target: r.links for r in sketches.approx_heavy_link_targets(spark, tables).collect()}
    assert {t for t, c in exact.items() if c >= 0.01 * total} <= heavy.keys()
    assert all(exact[t] >= 0.005 * total and abs(exact[t] - c) <= 0.005 * total for t, c in heavy.items())
    est = sketches.approx_distinct_link_targets(spark, tables).first()
    assert est.targets == pytest.approx(len(exact), rel=0.05)


def test_quantiles_within_rank_error(spark, tables):
    ranks = sorted(r.rank for r in ranking.link_rank(spark, tables).collect())
    m = len(ranks)
    for row in ranking.approx_rank_quantiles(spark, tables).collect():
        lo = max(int((row.q - 0.001) * m), 1)
        hi = min(-int(-(row.q + 0.001) * m), m)
        assert ranks[lo - 1] <= row.rank <= ranks[hi - 1]


def test_ranking_cut_rules(spark, tables):
    n = extraction.count_pages(spark, tables).first().n
    cut = ranking.ranking_min_pages_cut(spark, tables)
    assert (cut.count() > 0) == (n >= 6)
    top = ranking.top_ranked_pages(spark, tables).orderBy("position").collect()
    full = ranking.ranking_min_pages_cut(spark, tables).orderBy("position").limit(20).collect()
    assert [r.title for r in top] == [r.title for r in full]
    assert [r.rank for r in top] == pytest.approx([r.rank for r in full], abs=1e-15)


def test_converged_ranks_equal_fixed_iterations(spark, tables):
    converged = ranking.link_rank_until_converged(spark, tables).collect()
    k = converged[0].iterations
    assert 8 < k < 200 and all(r.iterations == k for r in converged)
    fixed = {r.title: r.rank for r in ranking.link_rank(spark, tables, iterations=k).collect()}
    assert {r.title: r.rank for r in converged} == pytest.approx(fixed, abs=1e-15)
    previous = {r.title: r.rank for r in ranking.link_rank(spark, tables, iterations=k - 1).collect()}
    n = extraction.count_pages(spark, tables).first().n
    assert max(abs(fixed[t] - previous[t]) for t in fixed) < 1e-6 / n


def test_rank_by_namespace_adds_up(spark, tables):
    rows = ranking.rank_by_namespace(spark, tables).collect()
    ranks = {r.title: r.rank for r in ranking.link_rank(spark, tables).collect()}
    assert len(rows) == 19
    assert sum(r.pages for r in rows) == len(ranks)
    assert sum(r.total_rank for r in rows) == pytest.approx(sum(ranks.values()), rel=1e-12)
    main = next(r for r in rows if r.ns_id == 0)
    top = max(ranks.items(), key=lambda kv: (kv[1], [-ord(c) for c in kv[0]]))
    if ":" not in top[0]:
        assert main.top_title == top[0]


def test_ingest_is_idempotent(spark, tables):
    import tempfile
    from wikigraph.plans import quality
    path = tempfile.mkdtemp(prefix="wikigraph-ingest-") + "/pages"
    first = quality.ingest_dump_records(spark, tables, table_path=path).count()
    again = quality.ingest_dump_records(spark, tables, table_path=path).count()
    stored = spark.read.parquet(path)
    assert first == again == stored.select("record_id").distinct().count() == stored.count()
    assert "dump_date=" in "".join(__import__("os").listdir(path))

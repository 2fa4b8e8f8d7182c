"""From dump files to rankings, and results delivered as single files.

All pages here are made up for the tests.
"""

from __future__ import annotations

import bz2
import gzip
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import dump, page_xml, write_tables
from tests.test_exports import written_lines
from tests.test_framing import scan
from tests.test_rank_fixtures import DUPLICATE, DUPLICATE_RANKS, EXAMPLE, EXAMPLE_RANKS
from wikigraph.plans import exports
from wikigraph.sources import framing
from wikigraph.sources.writers import UnsafeTextError, all_or_nothing, write_lines

OPENERS = (("", open), (".gz", gzip.open), (".bz2", bz2.open))


def write_files(texts) -> str:
    """A fresh folder of dump files, in turn plain, gzip and bzip2."""
    folder = tempfile.mkdtemp(prefix="wikigraph-dump-files-")
    for i, text in enumerate(texts):
        suffix, opener = OPENERS[i % 3]
        with opener(f"{folder}/dump {i}.xml{suffix}", "wt", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


@pytest.mark.parametrize("split", [13, 257, 10 ** 6])
def test_scan_matches_a_sequential_scanner(spark, split):
    rng = random.Random(split)
    pieces = ["<page>", "</page>"] * 3 + ["a\n", "<", "/page>", "</pag", "<page id='1'>", "é", "text " * 9]
    texts = ["".join(rng.choices(pieces, k=rng.choice([0, 1, 2, 9, 200]))) for _ in range(24)]
    texts += ["<page>", "<page></page>", "<page></page><page>", "<page></page", "</page></page", "<page>x</page></page>"]
    previous = {k: spark.conf.get(f"spark.sql.files.{k}") for k in ("maxPartitionBytes", "openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = framing.scan_records(spark, write_files(texts), xml=F.col("xml")).collect()
    finally:
        for k, v in previous.items():
            spark.conf.set(f"spark.sql.files.{k}", v)
    assert sorted(r.xml for r in got) == sorted(x for text in texts for _, x in scan(text))
    assert len({r.record_id for r in got}) == len(got)


def test_scan_parses_before_any_exchange(spark):
    pieces = framing._pieces(spark, write_files(["<page>a</page>"]), framing.END_TAG)
    assert "Exchange" not in pieces._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("pages,n,expected", [(EXAMPLE, 4, EXAMPLE_RANKS), (DUPLICATE, 3, DUPLICATE_RANKS)], ids=["example", "duplicate"])
def test_rankings_of_dump_files(spark, pages, n, expected):
    texts = [f"<mediawiki>\n{page_xml(t, b)}\n" for t, b in pages]
    texts += ["<page><title>Cut</title><text>[[A]]</text>", "", "<page><title></title><text>[[A]]</text></page>"]
    out = tempfile.mkdtemp(prefix="wikigraph-rankings-") + "/out"
    rows = exports.dump_files_to_rankings(spark, write_files(texts), out).collect()
    for i in (1, 8):
        ranked = sorted((r for r in rows if r.iteration == i), key=lambda r: r.position)
        assert {r.title: r.rank for r in ranked} == {t: pytest.approx(v, abs=1e-12) for t, v in expected[i].items()}
        assert written_lines(f"{out}/ranking/iter-{i:02d}") == [f"{r.title}\t{r.rank}" for r in ranked]
    assert written_lines(f"{out}/page_count") == [f"N={n}\t"]
    for folder in ("adjacency", "page_count", "ranking/iter-01", "ranking/iter-08"):
        assert sum(name.startswith("part-") for name in os.listdir(f"{out}/{folder}")) == 1


def test_dump_files_without_pages(spark):
    out = tempfile.mkdtemp(prefix="wikigraph-rankings-") + "/out"
    assert exports.dump_files_to_rankings(spark, write_files(["", "<mediawiki>", "<page>no title</page>"]), out).count() == 0
    assert written_lines(f"{out}/page_count") == ["N=0\t"] and written_lines(f"{out}/ranking/iter-01") == []


def test_six_result_files(spark):
    tables = write_tables(spark, tempfile.mkdtemp(prefix="wikigraph-tables-"), dump_records=dump(spark, EXAMPLE))
    out = tempfile.mkdtemp(prefix="wikigraph-results-") + "/out"
    rows = exports.publish_result_files(spark, tables, out).collect()
    assert sorted(os.listdir(out)) == sorted(exports.RESULTS)
    assert all(sum(n.startswith("part-") for n in os.listdir(f"{out}/{r}")) == 1 for r in exports.RESULTS)
    found = {name: [(r.title, r.rank, r.links) for r in rows if r.result == name] for name in exports.RESULTS}
    assert sorted(found["link_table"]) == [("A", None, ["B"]), ("A", None, ["C"]), ("B", None, ["C"]), ("C", None, ["A"]),
                                           ("C", None, ["B"]), ("E", None, [])]
    assert sorted(found["adjacency"]) == [("A", None, ["B", "C"]), ("B", None, ["C"]), ("C", None, ["A", "B"]), ("E", None, [])]
    assert found["page_count"] == [("N=4", None, [])]
    assert {t: links for t, _, links in found["rank_state"]} == {"A": ["B", "C"], "B": ["C"], "C": ["A", "B"], "E": []}
    for name, i in (("ranking_1", 1), ("ranking_8", 8)):
        assert [t for t, _, _ in found[name]] == sorted(EXAMPLE_RANKS[i], key=lambda t: -EXAMPLE_RANKS[i][t])
        assert {t: rank for t, rank, _ in found[name]} == {t: pytest.approx(v, abs=1e-12) for t, v in EXAMPLE_RANKS[i].items()}
    with pytest.raises(FileExistsError):
        exports.publish_result_files(spark, tables, out)


def test_an_unsafe_title_leaves_no_file(spark):
    pages = EXAMPLE + [("Two\tfields", "[[A]]")]
    tables = write_tables(spark, tempfile.mkdtemp(prefix="wikigraph-tables-"), dump_records=dump(spark, pages))
    root = tempfile.mkdtemp(prefix="wikigraph-results-")
    with pytest.raises(UnsafeTextError):
        exports.publish_result_files(spark, tables, f"{root}/out")
    assert os.listdir(root) == []


def test_failed_results_are_taken_back(spark):
    root = tempfile.mkdtemp(prefix="wikigraph-results-")
    with pytest.raises(ZeroDivisionError), all_or_nothing(spark, f"{root}/out") as folder:
        write_lines(spark.createDataFrame([("a",)], "line string"), f"{folder}/one")
        raise ZeroDivisionError
    assert [n for n in os.listdir(root) if not n.endswith(".crc")] == []


def test_single_file_is_sorted_by_many_tasks(spark):
    rows = spark.range(5000).select((F.col("id") + 1).alias("n"), F.concat(F.lit("line "), F.col("id") + 1).alias("line")).orderBy(F.rand(1))
    out = tempfile.mkdtemp(prefix="wikigraph-lines-") + "/out"
    write_lines(rows, out, single_file=True, position="n")
    assert written_lines(out) == [f"line {i + 1}" for i in range(5000)]
    with pytest.raises(Exception, match="out of order"):
        write_lines(rows.where("n != 7"), out + "2", single_file=True, position="n")

"""Text outputs: written lines against lines built from the reference SQL results."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from pyspark.sql import functions as F
from tests.compare import duck
from tests.conftest import dump, write_tables
from wikigraph.plans import exports, ranking
from wikigraph.plans.oracles import oracle_queries
from wikigraph.session import settings
from wikigraph.sources.writers import rank_state_text

SQL = oracle_queries()


def rank_text(x: float) -> str:
    """Fewest digits that read back as x; plain for 0.001 <= x < 1e7, else d.dddE-n."""
    digits_tuple, exponent = Decimal(repr(x)).as_tuple()[1:]
    digits = "".join(map(str, digits_tuple)).rstrip("0") or "0"
    lead = exponent + len(digits_tuple) - 1
    if 1e-3 <= x < 1e7:
        if lead >= 0:
            whole, frac = digits[:lead + 1].ljust(lead + 1, "0"), digits[lead + 1:] or "0"
        else:
            whole, frac = "0", "0" * (-lead - 1) + digits
        return f"{whole}.{frac}"
    return f"{digits[0]}.{digits[1:] or '0'}E{lead}"


def test_rank_text_rule():
    assert [rank_text(v) for v in (0.0375, 3.75e-5, 1.0, 1e7, 0.001, 9.9e-4)] == [
        "0.0375", "3.75E-5", "1.0", "1.0E7", "0.001", "9.9E-4"]


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


def written_lines(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                lines += fh.read().split("\n")[:-1]
    return lines


def test_single_file(spark, tables):
    out = tempfile.mkdtemp(prefix="wikigraph-single-") + "/out"
    got = exports.write_single_file(spark, tables, output_dir=out).orderBy("position").collect()
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 1 and written_lines(out) == [r.line for r in got]


@pytest.mark.parametrize("module,job", [(ranking, "link_rank_with_sinks"), (ranking, "rank_snapshots"), (exports, "dump_to_rankings")])
def test_every_record_is_parsed_once(spark, tmp_path, monkeypatch, module, job):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(xml):
        read.add(1)
        return xml

    records = dump(spark, [("A", "[[B]] [[C]]"), ("B", "[[A]]"), ("C", "")])
    seen = records.withColumn("xml", counted.asNondeterministic()("xml"))
    monkeypatch.setattr(module, "dump_records", lambda *_: seen)
    assert getattr(module, job)(spark, "", output_dir=str(tmp_path / "out")).count() > 0
    assert read.value == 3


def test_saved_rank_state_does_not_move_the_link_lists(spark, tmp_path, monkeypatch):
    tables = write_tables(spark, str(tmp_path / "tables"), dump_records=dump(spark, [("A", "[[B]] [[C]]"), ("B", "[[A]]"), ("C", "")]))
    plans = []

    def planned(ranks, adjacency):
        with settings(spark, adaptive_enabled="false", autoBroadcastJoinThreshold="-1"):
            lines = rank_state_text(ranks, adjacency)
            plans.append(lines._jdf.queryExecution().executedPlan().toString())
        return lines

    monkeypatch.setattr(exports, "rank_state_text", planned)
    lines = exports.write_rank_state_text(spark, tables, output_dir=str(tmp_path / "out"))
    assert {r.title: r.line.split("\t")[2:] for r in lines.collect()} == {"A": ["B", "C"], "B": ["A"], "C": [""]}
    assert plans[0].count("Exchange") == 1

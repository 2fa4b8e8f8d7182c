"""Record framing from dump text, compared with a sequential scanner."""

from __future__ import annotations

import bz2
import gzip
import os
import tempfile

from wikigraph.sources import framing


def scan(text: str):
    """Reference scanner: next <page>, first </page> after it, resume after the end."""
    out, pos = [], 0
    while True:
        start = text.find("<page>", pos)
        if start < 0:
            return out
        end = text.find("</page>", start)
        if end < 0:
            return out
        out.append((start, text[start:end + 7]))
        pos = end + 7


FILES = {
    "a.xml": "<mediawiki>\n</page> stray\n<page id=\"1\"><title>Skipped</title></page>\n"
             "  <page>\n    <title>A</title>\n    <text>[[B]]</text>\n  </page>\n"
             "  <page><title>Open</title>\n  <page><title>Next</title></page>\n"
             "<<page><title>Angle</title></page><page><title>Same line</title></page>\n"
             "  <page><title>Cut",
    "b.xml": "",
    "c.xml": "<page>only start\nno end\n",
}


def as_lines(spark, files):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.split("\n"))
            if text]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def expected(files):
    return sorted((name, s, x) for name, text in files.items() for s, x in scan(text))


def test_framing_matches_scanner_for_any_block_size(spark):
    for block in (1, 2, 5, 65536):
        got = framing.frame_records(as_lines(spark, FILES), block_lines=block).collect()
        assert sorted((r.file_name, r.start_offset, r.xml) for r in got) == expected(FILES)


def test_framing_of_compressed_files_with_small_splits(spark):
    pages = "".join(f"<page><title>P{i}</title><text>[[P{i + 1}]]\nline two</text></page>\n" for i in range(300))
    text = "<mediawiki>\n" + pages + "<page><title>Truncated"
    folder = tempfile.mkdtemp(prefix="wikigraph-framing-")
    for sub, opener, suffix in (("plain", open, ""), ("gz", gzip.open, ".gz"), ("bz2", bz2.open, ".bz2")):
        os.makedirs(f"{folder}/{sub}")
        with opener(f"{folder}/{sub}/dump.xml{suffix}", "wt") as fh:
            fh.write(text)
    want = sorted(("dump.xml", s, x) for s, x in scan(text))
    assert len(want) == 300
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "257")
    try:
        for sub in ("plain", "gz", "bz2"):
            got = framing.read_records(spark, f"{folder}/{sub}").collect()
            assert sorted((r.file_name, r.start_offset, r.xml) for r in got) == want, sub
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_files_are_scanned_once_to_number_their_lines(spark):
    folder = tempfile.mkdtemp(prefix="wikigraph-framing-")
    for name, text in FILES.items():
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(text)
    with framing.read_dump_lines(spark, folder) as lines:
        plan = lines._jdf.queryExecution().withCachedData().toString()
        numbered = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert plan.count("InMemoryRelation") == 2 and "Relation [value" not in plan
    assert numbered == [(name, i, line) for name, text in FILES.items() for i, line in enumerate(text.splitlines(), 1)]
    got = framing.read_records(spark, folder).collect()
    assert sorted((r.file_name, r.start_offset, r.xml) for r in got) == expected(FILES)

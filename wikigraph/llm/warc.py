"""Web archives (WARC) in which every payload is stored once.

Records with equal payloads are found by digest; only digests, lengths and ids
are shuffled for that.  The first record of a payload stays a ``response``.
The others become ``revisit`` records, which name it and carry no payload.
Archives are written by Spark's text writer with the blank lines that end a
record as its line separator, so a lost task leaves nothing half written.
Readers stream them, one record in memory at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikigraph.llm.groups import free_name
from wikigraph.session import materialize

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
ID_PREFIX = "urn:record:"
RECORDS = ("record_id string, record_type string, refers_to string, url string, payload_digest string, payload binary")
#: Most repeated payloads that are sent to every executor; more are joined by a shuffle.
BROADCAST_PAYLOADS = 200_000
#: Bytes of payload in a batch that leaves a reading task.
BATCH_BYTES = 8 << 20


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archives write it: four digits for every five hexadecimal ones."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``records`` with ``payload_digest``, ``record_type`` and ``refers_to``.

    ``records`` has a unique ``record_id`` and a ``payload`` (binary; null
    counts as empty).  Of the records with equal payloads of ``least_bytes``
    or more, the one with the smallest id is the response that the others
    refer to.  Shorter payloads are all responses.  Other columns pass through;
    those with the names of the three new ones are replaced.
    """
    records = records.drop("record_type", "refers_to").withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn(
        "payload_digest", payload_digest(F.col("payload")))
    original = free_name(records, "original")
    first = records.where(F.octet_length("payload") >= least_bytes).groupBy("payload_digest").agg(
        F.min("record_id").alias(original), F.count("*").alias("n")).where("n > 1").drop("n")
    first = materialize(first)
    if first.count() <= BROADCAST_PAYLOADS:
        first = F.broadcast(first)
    revisit = F.col(original) != F.col("record_id")
    return records.join(first, "payload_digest", "left").select(
        *records.columns, F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col(original)).alias("refers_to"))


def write_archives(records: DataFrame, path: str, written_at: str) -> None:
    """Write marked records (``record_id, url, payload, payload_digest, record_type, refers_to``) below ``path``.

    Every record gets new headers with the date ``written_at``.  Line breaks
    in a url are escaped; a null url becomes the record's own id.
    """
    revisit = F.col("record_type") == "revisit"
    name = F.concat(F.lit(ID_PREFIX), F.col("record_id").cast("string"))
    url = F.coalesce(F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")), name)
    http = F.concat(F.lit(HTTP_HEAD + "Content-Length: "), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, F.lit(b"")).otherwise(F.concat(http.cast("binary"), F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.col("record_type"), F.lit("\r\nWARC-Record-ID: <"), name,
        F.lit(f">\r\nWARC-Date: {written_at}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <{ID_PREFIX}"),
                                 F.col("refers_to").cast("string"), F.lit(">"))).otherwise(
            F.lit("\r\nContent-Type: application/http; msgtype=response")),
        F.lit("\r\nContent-Length: "), F.octet_length("block").cast("string"), F.lit("\r\n\r\n"))
    lines = records.withColumn("block", block).select(F.concat(head.cast("binary"), F.col("block")).cast("string"))
    lines.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def parse_archive(stream: BinaryIO) -> Iterator[dict]:
    """The records of one archive.  A record that is cut short at the end is an error."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise EOFError(f"record {headers.get('warc-record-id')} is cut short")
        is_http = headers.get("content-type", "").startswith("application/http")
        plain_id = {k: re.sub(f"^<({ID_PREFIX})?|>$", "", headers[k]) for k in ("warc-record-id", "warc-refers-to")
                    if k in headers}
        revisit = headers["warc-type"] == "revisit"
        yield {"record_id": plain_id["warc-record-id"], "record_type": headers["warc-type"],
               "refers_to": plain_id.get("warc-refers-to"), "url": headers.get("warc-target-uri"),
               "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "payload": None if revisit else block.partition(b"\r\n\r\n")[2] if is_http else block}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, with the columns of ``RECORDS``.

    Plain and gzip-compressed archives are streamed through the file system
    that the path names.  Revisits have a null payload.
    """
    schema = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in
                        (c.split()[0] for c in RECORDS.split(", "))])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for file in (p for b in batches for p in b.column(0).to_pylist()):
            system, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
            with system.open_input_stream(name, compression="gzip" if name.endswith(".gz") else None,
                                          buffer_size=1 << 20) as raw:
                rows, waiting = [], 0
                for row in parse_archive(BufferedStream(raw)):
                    rows.append(row)
                    waiting += len(row["payload"] or b"") + 500
                    if waiting > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, waiting = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    return files.mapInArrow(records, RECORDS)


class BufferedStream:
    """``readline`` and exact ``read`` over a stream that may return less than asked for."""

    def __init__(self, raw, size: int = 1 << 20):
        self.raw, self.size, self.kept = raw, size, b""

    def readline(self) -> bytes:
        while (end := self.kept.find(b"\n")) < 0:
            more = self.raw.read(self.size)
            if not more:
                end = len(self.kept) - 1
                break
            self.kept += more
        line, self.kept = self.kept[:end + 1], self.kept[end + 1:]
        return line

    def read(self, n: int) -> bytes:
        parts, have = [self.kept], len(self.kept)
        while have < n and (more := self.raw.read(max(self.size, n - have))):
            parts.append(more)
            have += len(more)
        data = b"".join(parts)
        self.kept = data[n:]
        return data[:n]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``record_id, record_type, refers_to, payload_digest, payload_bytes``, revisits with their original's digest and length.

    A revisit whose original is not among the records keeps its own digest and
    has a null length.
    """
    heads = materialize(records.select("record_id", "record_type", "refers_to", "payload_digest",
                                       F.octet_length("payload").cast("long").alias("payload_bytes")))
    own = ["record_id", "record_type", "refers_to", "payload_digest", "payload_bytes"]
    originals = heads.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_digest").alias("its_digest"),
        F.col("payload_bytes").alias("its_bytes"))
    # Responses refer to nothing, so they stay out of the join.
    revisits = heads.where("record_type = 'revisit'").join(originals, "refers_to", "left").select(
        "record_id", "record_type", "refers_to", F.coalesce("its_digest", "payload_digest").alias("payload_digest"),
        F.coalesce("payload_bytes", "its_bytes").alias("payload_bytes"))
    return heads.where("record_type != 'revisit'").select(*own).unionByName(revisits)


def deduplicate_archives(spark: SparkSession, source: str, target: str, written_at: str, least_bytes: int = 0) -> None:
    """Rewrite archives so that each payload is stored once.

    Revisits in the source keep pointing at the record that now holds their
    payload; those whose payload no archive holds stay as they are.
    """
    records = materialize(read_archives(spark, source).where("record_type in ('response', 'revisit')"))
    responses = mark_revisits(records.where("record_type = 'response'").select("record_id", "url", "payload"), least_bytes)
    held = responses.groupBy("payload_digest").agg(F.min(F.coalesce("refers_to", "record_id")).alias("holder"))
    old = records.where("record_type = 'revisit'").join(held, "payload_digest", "left").select(
        "record_id", "url", F.lit(b"").alias("payload"), "payload_digest", "record_type",
        F.coalesce("holder", "refers_to").alias("refers_to"))
    write_archives(responses.unionByName(old), target, written_at)

"""The operators of this package, applied to whole tables with their usual settings.

Each function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikigraph.llm import (audit, jaccard, language, lines, packing, pieces, repetition, search, url_filter, warc,
                           whitening)
from wikigraph.session import fresh_output_dir
from wikigraph.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol, line and repetition measures of every document, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repetition.with_repetition(docs).select(
        "doc_id", "repetition.n_words", "repetition.word_chars", "repetition.n_symbols", "repetition.n_dup_lines",
        "repetition.n_repeat_words", "repetition.base_failed", "repetition.kept", "repetition.covered_words",
        "repetition.longest_repeat")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that the corpus repeats, small edits included."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs)


def held_out() -> Column:
    """True for the quarter of the documents that no language model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a model that has seen three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~held_out()))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.spans")


URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/")]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives, each payload once, and what the archives then say of it."""
    pages = read_table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("record_id"), "url", F.encode("html", "UTF-8").alias("payload"))
    folder = fresh_output_dir(spark, "archived_pages")
    warc.write_archives(warc.mark_revisits(pages), folder, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    found = warc.resolve_revisits(warc.read_archives(spark, folder))
    return found.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subword ids of every document, and whether they decode to its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pieces.with_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", F.size("pieces.ids").alias("n_ids"), "pieces.ids",
                        (F.coalesce("text", F.lit("")) == F.col("pieces.decoded")).alias("round_trip"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's set of four-word runs, and the group of documents that overlap strongly."""
    return jaccard.similar_documents(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into sequences of power-of-two lengths, with a checksum of each one's ids."""
    docs = read_table(spark, tables_dir, "documents")
    packed = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "bucket")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's whitened projection on each of the four leading principal components."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors, "embedding")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    found = whitening.with_whitened(vectors, "embedding", model).where("whitening is not null")
    return found.select("vec_id", F.col("whitening.deviation").try_cast("long").alias("deviation"),
                        F.posexplode(F.arrays_zip(F.col("whitening.whitened").alias("whitened"), explained.alias("explained")))
                        ).select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                                 "col.whitened", "col.explained", F.lit(model.identity_error).alias("identity_error"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = search.top_scores(vectors, "vec_id", "embedding", F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source's documents, for every order of the filters.

    A: under 200 words.  B: under half of the words are distinct.  C: more than
    2 % capital letters.  D: a symbol of ``#$%&*|``.  E: a copy.
    """
    words = F.array_remove(F.split("text", r"[ \t-\r]+"), "")
    filters = {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
               "C": 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 2 * F.length("text"),
               "D": F.col("text").rlike("[#$%&*|]")}
    counts = audit.failure_counts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                                  filters, "E", F.col("source"))
    return audit.in_every_order(counts, [*filters, "E"])

"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikigraph.llm import jaccard, language, lines, packing, repetition
from wikigraph.llm.groups import if_small
from wikigraph.llm.queries import tokenizer_file
from wikigraph.session import fresh_output_dir
from wikigraph.sources.tables import read_table

#: Least share of a document's letters that its main language must have.
MAIN_LANGUAGE = 0.5
#: Documents are near copies if they share this percentage of their runs of so many words.
NEAR_PERCENT, NEAR_WORDS = 80, 5


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    return repetition.with_repetition(docs).where("repetition.kept").select(*docs.columns)


def main_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are mostly in one known language, by a model of those that name theirs."""
    found = language.with_language(docs, language.fit(docs), "language_found")
    known = (F.col("language_found.lang") != language.UNDETERMINED) & (F.col("language_found.score") >= MAIN_LANGUAGE)
    return found.where(known).select(*docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that the corpus repeats; those with no other lines are left out."""
    cut = lines.without_repeated_lines(docs).where("not emptied")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def similar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the lowest id, of each group that overlaps strongly."""
    groups = jaccard.similar_documents(docs, NEAR_PERCENT, NEAR_WORDS)
    others = if_small(groups.where("doc_id != component_id").select("doc_id"))
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of power-of-two lengths, with their token ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("language", main_languages),
    ("line dedup", repeated_lines),
    ("similar documents", similar_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the sequences."""
    folder, docs = fresh_output_dir(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

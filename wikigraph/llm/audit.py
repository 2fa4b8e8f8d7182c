"""What each filter of a cleaning job removes, in every order the filters could run in.

A filter that removes much on its own may remove little behind others.  So
every document gets a mask of the filters it fails, and documents are counted
by mask.  All orders follow from these few counts by addition.

One filter needs the whole table: copies of a text that a smaller id has.  A
counting Bloom filter goes first.  Every text adds one to a few counters, and
tasks' counters are merged by addition.  A text with a counter at one is unique
for certain.  Only the others are shuffled, to find each full text's smallest id.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counters for each text, and the most there are: as bits, the merged filter takes 128 MB at that size.
COUNTERS_PER_TEXT, MOST_COUNTERS = 8, 1 << 30
#: Counters in a block; all counters of a text lie in one.
BLOCK = 1 << 15


def counters(text_hash: Column) -> Column:
    """Places of a text's two counters in its block."""
    return F.array_distinct(F.array(*[F.shiftrightunsigned(text_hash, n).bitwiseAND(BLOCK - 1) for n in (34, 49)]))


def block_of(text_hash: Column, blocks: int) -> Column:
    return F.pmod(text_hash.bitwiseAND((1 << 34) - 1), F.lit(blocks))


def crowded_counters(texts: DataFrame, blocks: int) -> DataFrame:
    """``block, crowded``: for each block a bitmap of the counters that two or more rows of ``texts`` (``hash``) add to."""
    placed = texts.select(block_of(F.col("hash"), blocks).alias("block"), F.explode(counters(F.col("hash"))).alias("at"))
    several = placed.groupBy("block", "at").count().where("count > 1")
    return several.groupBy("block").agg(F.bitmap_construct_agg("at").alias("crowded"))


def is_set(bitmap: Column, at: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, at.bitwiseAND(7).cast("int")) == 1


def first_copies(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` (``doc_id``, ``text``, others) with ``maybe_repeat``, and the ids that are the smallest of their text.

    Only ids of texts that may repeat are in the second table.
    """
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    blocks = max(1, min(MOST_COUNTERS, docs.count() * COUNTERS_PER_TEXT) // BLOCK)
    crowded = F.broadcast(crowded_counters(hashed.select("hash"), blocks))
    tested = hashed.withColumn("block", block_of(F.col("hash"), blocks)).join(crowded, "block", "left").withColumn(
        "maybe_repeat", F.col("crowded").isNotNull() & F.forall(counters(F.col("hash")), lambda at: is_set(F.col("crowded"), at)))
    firsts = tested.where("maybe_repeat").groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    return tested.drop("hash", "block", "crowded"), firsts


def failure_counts(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], repeats: str, part: Column) -> DataFrame:
    """``part, mask, docs, good, toxic``: documents, good and toxic ones, by the filters that they fail.

    ``filters`` gives each filter's failure condition on the column ``text`` of
    ``docs``, and ``repeats`` names a further filter that a text fails if a
    smaller ``doc_id`` has the same.  Bit ``i`` of the mask stands for the
    ``i``-th of all names in sorted order.  Null texts are empty ones, and a null
    part is an empty string.  A document without an id is nobody's copy.
    """
    bits = {name: 1 << i for i, name in enumerate(sorted([*filters, repeats]))}
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(part, F.lit("")).alias("part"))
    tested, firsts = first_copies(texts)
    own = sum((F.when(F.coalesce(fails, F.lit(False)), bits[name]).otherwise(0) for name, fails in filters.items()), F.lit(0))
    known = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    repeated = F.col("maybe_repeat") & F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (tested.select("doc_id", "part", "maybe_repeat", own.alias("own"))
            .join(firsts.withColumn("first", F.lit(True)), "doc_id", "left").join(known, "doc_id", "left")
            .groupBy("part", (F.col("own") + F.when(repeated, bits[repeats]).otherwise(0)).alias("mask"))
            .agg(F.count("*").alias("docs"), *[F.coalesce(F.sum(c), F.lit(0)).alias(to) for c, to in
                                               (("quality", "good"), ("toxic", "toxic"))]))


def in_every_order(counts: DataFrame, names: list[str]) -> DataFrame:
    """One row per part, order of the filters and step in it, from the rows of ``failure_counts``.

    ``part, filter_order, step`` and, for the filter at that step, ``kept``
    (documents left after it), ``removed``, ``redundant`` (fail it, but were
    removed before), ``unique_fails`` (fail it alone), ``good_lost`` and
    ``toxic_lost`` (of those removed) and ``shapley`` (removed by it, summed over
    all orders).
    """
    names = sorted(names)
    steps = []
    for order in permutations(range(len(names))):
        for i, one in enumerate(order):
            steps.append((len(steps), "".join(names[o] for o in order), i + 1, 1 << one, sum(1 << o for o in order[:i])))
    table = counts.sparkSession.createDataFrame(steps, "place int, filter_order string, step int, bit int, earlier int")
    spread = counts.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1)))).join(F.broadcast(table), "place")
    mask, bit, earlier = F.col("mask"), F.col("bit"), F.col("earlier")
    fails, before = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(earlier) != 0
    removed = fails & ~before
    # Of all filters that a document fails, each comes first in an equal share of the orders.
    share = (F.lit(factorial(len(names))) / F.bit_count(mask)).cast("long")
    measures = {"kept": (~fails & ~before, "docs"), "removed": (removed, "docs"), "redundant": (fails & before, "docs"),
                "unique_fails": (mask == bit, "docs"), "good_lost": (removed, "good"), "toxic_lost": (removed, "toxic")}
    sums = [F.sum(F.when(where, F.col(what)).otherwise(0)).cast("long").alias(to) for to, (where, what) in measures.items()]
    return spread.groupBy("part", "filter_order", "step").agg(
        *sums, F.sum(F.when(fails, F.col("docs") * share).otherwise(0)).cast("long").alias("shapley"))

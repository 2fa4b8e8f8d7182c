"""SimHash fingerprints of documents, and search for near ones.

Every run of five words is hashed, and each occurrence votes on each bit of the
fingerprint, so a run weighs as much as it is frequent.  Texts that share most
of their runs get fingerprints that differ in few bits.  A search cuts
fingerprints into blocks and looks them up in one table per choice of blocks
that must agree, which finds everything within the radius.

All steps are built-in functions.  Votes are counted four to a number, in lanes
of 16 bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
SHINGLE_WORDS = 5
RADIUS = 6
#: Terms whose votes are counted together; a lane holds up to 32,767.
LANE_TERMS = 16_384
LANES = 0x0001000100010001


def word_list(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def fingerprints(texts: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint``, 32 hexadecimal digits, of every row.

    ``key`` must be unique.  A text of fewer than five words is one run.  A
    null text and one without words have the fingerprint of zeros.
    """
    words = texts.select(*key, word_list(F.coalesce(text, F.lit(""))).alias("words"))
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    runs = words.select(*key, "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    run = [F.get("words", F.col("at") + i) for i in range(SHINGLE_WORDS)]
    terms = runs.select(*key, F.expr(f"at div {LANE_TERMS}").alias("part"), F.sign(F.size("words")).alias("voted"),
                        *[F.when(F.size("words") > 0, F.xxhash64(F.lit(seed), *run)).otherwise(0).alias(f"h{seed}")
                          for seed in range(BITS // 64)])
    lanes = [(seed, shift) for seed in range(BITS // 64) for shift in range(16)]
    parts = terms.groupBy(*key, "part").agg(
        F.sum("voted").alias("n"),
        *[F.sum(F.shiftrightunsigned(f"h{seed}", shift).bitwiseAND(F.lit(LANES))).alias(f"l{seed}_{shift}")
          for seed, shift in lanes])
    votes = parts.groupBy(*key).agg(
        F.sum("n").alias("n"),
        *[F.sum(F.shiftrightunsigned(f"l{seed}_{shift}", 16 * lane).bitwiseAND(F.lit(0xFFFF))).alias(
            f"v{64 * seed + shift + 16 * lane}") for seed, shift in lanes for lane in range(4)])
    return votes.select(*key, F.concat(*[
        F.lpad(F.hex(reduce(lambda a, b: a.bitwiseOR(b), [
            F.when(2 * F.col(f"v{64 * seed + bit}") > F.col("n"), F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(0)
            for bit in range(64)])), 16, "0") for seed in range(BITS // 64)]).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ."""
    halves = [[F.conv(F.substring(x, at, 16), 16, -10).cast("long") for x in (a, b)] for at in range(1, BITS // 4, 16)]
    return reduce(lambda x, y: x + y, [F.bit_count(x.bitwiseXOR(y)) for x, y in halves])


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two texts' runs as their fingerprints tell it, from 0 to 1; exactly 1 for equal fingerprints."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (3.141592653589793 / BITS)))


def near_fingerprints(wanted: DataFrame, all_prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``fingerprint, near, distance`` for all pairs within ``radius`` bits of each other.

    Both inputs have a column ``fingerprint``; equal ones count once, however
    many documents share them, and a fingerprint is not its own neighbour.
    Fingerprints are cut into ``radius + 2`` blocks.  Two that differ in at
    most ``radius`` bits agree in at least two blocks, so one table for each
    pair of blocks finds them all.  Nulls match nothing.
    """
    edges = [round(BITS // 4 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = list(zip(edges, edges[1:]))

    def tables(prints: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("table"), F.concat(*[F.substring("fingerprint", a + 1, b - a) for a, b in pair])
                         .alias("blocks")) for i, pair in enumerate(combinations(blocks, 2))]
        return prints.where("fingerprint is not null").select("fingerprint").distinct().select(
            F.col("fingerprint").alias(name), F.inline(F.array(*keys)))

    found = tables(wanted, "fingerprint").join(tables(all_prints, "near"), ["table", "blocks"])
    apart = distance(F.col("fingerprint"), F.col("near"))
    return found.where(F.col("fingerprint") != F.col("near")).select("fingerprint", "near", apart.alias("distance")).where(
        F.col("distance") <= radius).distinct()

"""Remove lines that a corpus repeats, small edits included.

Two lines are alike if at most two edits turn one into the other.  A line is
cut into three segments; after two edits at least one is still whole in the
other line, at nearly the same place.  So every line is stored under its three
segments and looked up under the few substrings that can equal a segment of a
line of about its length.  Only lines that meet others there are read again.
Their letter counts and smaller pieces rule out most chance meetings, and the
edit distance, in a narrow band of bits, decides the rest.  Alike lines form classes.

All steps are built-in functions.  A line is known by a 64-bit hash and its
length, so the texts of other lines are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikigraph.llm.groups import connected, free_name, if_small
from wikigraph.session import materialize

MAX_EDITS = 2
#: Shorter lines are alike only if they are equal.
MIN_CHARS = 20
#: A class is repeated text once it stands in so many places.
MIN_PLACES = 2
#: Letters that are counted; an edit changes at most two of the counts by one.
COUNTED = "eanitorshdlcufgm"
#: What a line that is not blank has.
VISIBLE = r"(?U)\S"


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id, place, line, id, n`` for every line that is not blank; ``id`` and ``n`` tell lines apart."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.where(F.rlike("line", F.lit(VISIBLE))).select("*", F.xxhash64("line").alias("id"), F.length("line").alias("n"))


def segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start (from 1) and size of segment ``i`` of a line of ``length``; the last ones take what is left over."""
    size = F.floor(length / (edits + 1)).cast("int")
    longer_from = edits + 1 - length % (edits + 1)
    return size * i + F.greatest(F.lit(0), i - longer_from).cast("int") + 1, size + F.when(
        F.lit(i) >= longer_from, 1).otherwise(0)


def lookups(edits: int) -> list[tuple[int, int, int]]:
    """(characters fewer, segment, shift) of each substring that may equal a segment of a line no longer than this one.

    A segment that is the first to survive has at most as many edits before it
    as there are segments before it, and likewise after it.
    """
    return [(fewer, i, shift) for fewer in range(edits + 1) for i in range(edits + 1)
            for shift in range(max(-i, fewer - (edits - i)), min(i, fewer + edits - i) + 1)]


def segment_keys(edits: int) -> list[Column]:
    """One hash per lookup.  Those without a shift among lines of equal length are also what a line is stored under."""
    keys = []
    for fewer, i, shift in lookups(edits):
        start, size = segment(F.col("n") - fewer, i, edits)
        keys.append(F.xxhash64(F.lit(i), F.col("n") - fewer, F.substr("line", start + shift, size)))
    return keys


def letter_counts(line: Column) -> Column:
    """Counts of sixteen letters, the last four binary digits of each packed into one number."""
    counts = [(F.length(line) - F.length(F.replace(line, F.lit(c)))).bitwiseAND(F.lit(15)).cast("long") for c in COUNTED]
    return reduce(lambda packed, c: F.shiftleft(packed, 4).bitwiseOR(c), counts)


def letters_apart(a: Column, b: Column) -> Column:
    """The least that the sum of differences between two packed letter counts can be."""
    apart = [F.abs(F.shiftright(a, 4 * k).bitwiseAND(F.lit(15)) - F.shiftright(b, 4 * k).bitwiseAND(F.lit(15)))
             for k in range(len(COUNTED))]
    return reduce(lambda x, y: x + y, [F.least(d, 16 - d) for d in apart])


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether at most ``edits`` insertions, deletions and replacements of characters turn ``a`` into ``b``, both not empty.

    After each character of ``b``, bit ``d`` of number ``e`` tells whether the
    first characters of ``a``, ``d - edits`` more than were read of ``b``, can
    become what was read with ``e`` edits.  One step moves the whole band.
    """
    band = (1 << 2 * edits + 1) - 1

    def equal(letters: Column) -> Column:
        return F.transform(F.split(b, ""), lambda c, j: reduce(lambda x, y: x.bitwiseOR(y), [
            F.when(F.get(letters, j + (d - edits)) == c, 1 << d).otherwise(0) for d in range(2 * edits + 1)]))

    def step(state: Column, match: Column) -> Column:
        new = [state["e0"].bitwiseAND(match)]
        for e in range(1, edits + 1):
            fewer = state[f"e{e - 1}"]
            new.append(state[f"e{e}"].bitwiseAND(match).bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(
                F.shiftleft(new[-1], 1)).bitwiseAND(F.lit(band)))
        return F.struct(*[bits.alias(f"e{e}") for e, bits in enumerate(new)])

    start = F.struct(*[F.lit((1 << e + 1) - 1 << edits).alias(f"e{e}") for e in range(edits + 1)])
    # A lambda's variable holds the letters of ``a``; a plain expression would split ``a`` again for every letter of ``b``.
    matches = F.transform(F.array(F.split(a, "")), equal)[0]
    last = F.aggregate(matches, start, step, lambda state: state[f"e{edits}"])
    apart = F.length(a) - F.length(b)
    return (F.abs(apart) <= edits) & (last.bitwiseAND(F.call_function("shiftleft", F.lit(1), apart + edits)) != 0)


def enough_pieces(a: Column, b: Column, edits: int, pieces: int = 8) -> Column:
    """False only if more than ``edits`` of the pieces of ``a`` are missing near their places in ``b``.

    Each edit breaks one piece and moves the others by one character at most, so this never rules out a link.
    """
    broken = []
    for i in range(pieces):
        start, size = segment(F.length(a), i, pieces - 1)
        near = F.greatest(start - edits, F.lit(1))
        broken.append((~F.contains(F.substr(b, near, start + size + edits - near), F.substr(a, start, size))).cast("int"))
    return reduce(lambda x, y: x + y, broken) <= edits


def lines_that_share(lines: DataFrame, edits: int) -> DataFrame:
    """``id, n, key, stored`` for each key of ``lines`` under which one line is stored and another one is looked up."""
    names = [f"k{i}" for i in range(len(lookups(edits)))]
    distinct = lines.select("id", "n", *[
        k.alias(name) for k, name in zip(segment_keys(edits), names, strict=True)]).groupBy("id", "n").agg(
        *[F.max(name).alias(name) for name in names])
    stored = [F.lit(fewer == shift == 0) for fewer, _, shift in lookups(edits)]
    keys = distinct.select("id", "n", F.inline(F.array(*[
        F.struct(F.col(name).alias("key"), s.alias("stored")) for name, s in zip(names, stored, strict=True)])))
    same = Window.partitionBy("key")
    return keys.select("*", F.max("stored").over(same).alias("found"), F.min("id").over(same).alias("low"),
                       F.max("id").over(same).alias("high")).where("found and low != high").select(*keys.columns)


def alike_lines(lines: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Links ``a, b`` between the ids of different lines at most ``edits`` apart, each once.

    ``lines`` has ``line``, ``id`` and ``n``; repeated lines count once.
    """
    long_enough = lines.where(F.col("n") >= max(min_chars, 2 * edits + 2))
    shared = materialize(lines_that_share(long_enough, edits))
    texts = materialize(long_enough.join(if_small(shared.select("id").distinct()), "id", "left_semi").groupBy("id").agg(
        F.min("line").alias("line")).withColumn("letters", letter_counts(F.col("line"))))
    keys = shared.join(texts.select("id", "letters"), "id")
    a, b = keys.alias("a"), keys.alias("b")
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & F.col("a.stored") & (
        (F.col("a.n") < F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.id") < F.col("b.id")))) & (
        letters_apart(F.col("a.letters"), F.col("b.letters")) <= 2 * edits))
    pairs = met.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b")
    return both.where(enough_pieces(F.col("line_a"), F.col("line_b"), edits)).where(
        within_edits(F.col("line_a"), F.col("line_b"), edits)).select("a", "b")


def without_places(lines: Column, places: Column) -> Column:
    """``lines`` without those at ``places``, which ascend from 0 on: the runs between them, so each line is copied once."""
    starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda place: place + 1))
    # A lambda's variable holds the lines; a plain expression would split the text again for every run.
    return F.transform(F.array(lines), lambda whole: F.flatten(F.zip_with(
        starts, F.concat(places, F.array(F.size(whole))), lambda start, end: F.slice(whole, start + 1, end - start))))[0]


def without_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS,
                           min_places: int = MIN_PLACES) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, their number in ``removed_lines``, and ``emptied``.

    A class of alike lines that stands in ``min_places`` places or more keeps
    only its first place, by ``doc_id`` and line.  Lines under ``min_chars``
    are alike only if they are equal.  ``emptied`` tells whether a document
    lost all it had: each of its lines stands elsewhere.  ``doc_id`` must be
    unique and not null.  Null texts stay null, blank lines stay, an empty
    table stays empty, and other columns pass through; those named
    ``removed_lines`` or ``emptied`` are replaced.
    """
    lines = lines_of(docs)
    classes = if_small(connected(alike_lines(lines, edits, min_chars)).withColumnRenamed("node", "id"))
    classed = lines.join(classes, "id", "left").select(
        "id", F.coalesce("component", "id").alias("class"), F.col("component").isNotNull().alias("linked"),
        F.struct("doc_id", "place").alias("at"))
    places = materialize(classed.groupBy("id", "class", "linked").agg(F.min("at").alias("at"), F.count("*").alias("places")).where(
        (F.col("places") >= min_places) | F.col("linked")))
    firsts = places.groupBy("class").agg(F.min("at").alias("first"), F.sum("places").alias("n")).where(
        F.col("n") >= min_places)
    repeated = if_small(places.join(firsts, "class").select("id", "first"))
    extra_places = free_name(docs, "extra")
    extra = lines.join(repeated, "id").where(F.struct("doc_id", "place") != F.col("first")).groupBy("doc_id").agg(
        F.sort_array(F.collect_list("place")).alias(extra_places))
    kept = without_places(F.split("text", "\n"), F.col(extra_places))
    cut = F.col(extra_places).isNotNull()
    made = {"removed_lines": F.when(cut, F.size(extra_places)).otherwise(0),
            "emptied": cut & ~F.exists(kept, lambda line: F.rlike(line, F.lit(VISIBLE)))}
    return docs.drop(*made).join(if_small(extra), "doc_id", "left").select(
        *[F.when(cut, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c)
          for c in docs.columns if c not in made], *[column.alias(name) for name, column in made.items()])

"""Group documents whose sets of word runs overlap strongly.

The runs of a document are hashed into groups.  If two documents are alike
enough, their sets differ in few runs, fewer than there are groups, so several
groups are the same in both.  Documents meet under the rarest groups that they share.

The counts of runs in 1,024 groups are a document's point, and in 256 groups a coarser one.  The sum of the smaller
coordinates of two points bounds their overlap from above.  The points of
documents that meet are packed into the leaves of an R-tree, and the same bound
on the leaves' boxes and then on single points rules out most pairs.  The sets
of the rest are compared in full.

In large groups of copies not every pair is looked at.  First each document
meets one other of each shared group, and links join into components.  Only
documents that share a group but no component then go into the tree.  There two
components first meet in their closest documents alone, which joins most of
those that any link joins.  All pairs are looked at only between the components
that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikigraph.llm.chunks import text_groups
from wikigraph.llm.groups import connected, if_small
from wikigraph.llm.repetition import sums
from wikigraph.session import materialize

PERCENT = 85
WORDS = 4
#: Coordinates of a document's point and of its coarse one, which adds up every 256th of them.
POINT, COARSE = 1024, 256
#: Most documents in a leaf of the tree, and most pairs of them compared at a time.
LEAF, BLOCK = 256, 8192
#: Bytes of text whose runs are hashed together.
GROUP_BYTES = 2_000_000
#: Each class of set sizes ends at half as many again as the one before.
CLASS_RATIO = 1.5
#: A coordinate stops here; larger documents are compared without the bound.
MOST = 32_767


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``words`` words in every text, and each text's bounds.

    A to Z count as lower case.  A text of fewer words is one run; one without words has none.
    """
    from xxhash import xxh3_64_intdigest

    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    text_of, flat = pc.list_parent_indices(split).to_numpy(zero_copy_only=False), split.flatten()
    filled = pc.not_equal(pc.binary_length(flat), 0)
    text_of, coded = text_of[filled.to_numpy(zero_copy_only=False)].astype(np.int64), flat.filter(filled).dictionary_encode()
    hashes = np.fromiter(map(xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    word = hashes[coded.indices.to_numpy(zero_copy_only=False)]
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    place = np.arange(len(word))
    first, last = bounds[:-1][text_of], bounds[1:][text_of]
    starts = place[(place + words <= last) | (place == first)]
    runs = np.zeros(len(starts), np.uint64)
    for i in range(words):
        there = starts + i
        inside = there < last[starts]
        runs = mixed(runs * np.uint64(3) + np.where(inside, word[np.minimum(there, len(word) - 1)], np.uint64(i)))
    of = text_of[starts]
    order = np.argsort(runs)
    order = order[np.argsort(of[order].astype(np.uint16 if len(texts) <= 65_536 else np.int64), kind="stable")]
    runs, of = runs[order], of[order]
    new = np.r_[True, (runs[1:] != runs[:-1]) | (of[1:] != of[:-1])] if len(runs) else np.zeros(0, bool)
    return runs[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def class_groups(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest set size, number of groups and spare groups of each class of sizes up to ``largest``.

    Two sets of at most ``n`` runs that are alike differ in at most
    ``2 n (100 - percent) / (100 + percent)`` of them.  One group more is the
    same in both; with the spare ones, one that is not empty.  The more are
    spare, the more groups any two alike sets have in common.
    """
    lows = [1]
    while lows[-1] <= largest:
        lows.append(max(lows[-1] + 1, int(lows[-1] * CLASS_RATIO)))
    lows = np.array([*lows, max(lows[-1] + 1, int(lows[-1] * CLASS_RATIO))], np.int64)
    differ = 2 * (lows[1:] - 1) * (100 - percent) // (100 + percent)
    spare = 1 + differ // 2
    return lows[:-1], differ + 1 + spare, spare


def group_keys(runs: np.ndarray, bounds: np.ndarray, percent: int) -> list[pa.Array]:
    """For every text the hashes of its groups, and how many of them any alike text has too.

    There are groups for the text's own size class and for the next one, if a partner may be in it.  Hashes of even
    classes are even, those of odd classes odd; so are the two numbers of common groups.
    """
    n = np.diff(bounds)
    lows, groups, spare = class_groups(percent, int(n.max(initial=1)))
    own = np.searchsorted(lows, n, "right") - 1
    found_text, found_key, common = [], [], np.ones((2, len(n)), np.int64)
    for size_class, active in ((own, n > 0), (own + 1, (n > 0) & (100 * n >= percent * lows[np.minimum(own + 1, len(lows) - 1)]))):
        size_class = np.minimum(size_class, len(lows) - 1)
        m = np.where(active, groups[size_class], 0)
        offset = np.cumsum(m) - m
        of = np.repeat(np.arange(len(n)), n)
        use = active[of]
        slot = offset[of[use]] + (((runs[use] >> np.uint64(32)) * m[of[use]].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        total = np.zeros(m.sum(), np.uint64)
        np.add.at(total, slot, mixed(runs[use]))
        text = np.repeat(np.arange(len(n)), m)
        index = np.arange(len(text)) - offset[text]
        empty = np.bincount(slot, minlength=len(text)) == 0
        n_empty = np.bincount(text[empty], minlength=len(n))
        many_empty = n_empty > spare[size_class]
        keep = ~empty | many_empty[text]
        differ = np.minimum(groups[size_class] - spare[size_class] - 1, n * (100 - percent) // percent)
        same = np.where(many_empty, 1, m - differ - n_empty)
        common[size_class[active] % 2, np.flatnonzero(active)] = same[active]
        scheme = (size_class[text] << 40 | index).astype(np.uint64)
        key = mixed(total + mixed(scheme + np.uint64(1)))
        found_text.append(text[keep])
        found_key.append((key & ~np.uint64(1) | (size_class[text] % 2).astype(np.uint64))[keep])
    text, key = np.concatenate(found_text), np.concatenate(found_key)
    order = np.argsort(text, kind="stable")
    ends = np.searchsorted(text[order], np.arange(len(n) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(key[order].view(np.int64))),
            *[pa.array(c.astype(np.int32)) for c in common]]


def points(runs: np.ndarray, bounds: np.ndarray, size: int = POINT) -> pa.ListArray:
    """Counts of every text's runs in ``size`` groups."""
    n_texts = len(bounds) - 1
    of = np.repeat(np.arange(n_texts), np.diff(bounds))
    counts = np.bincount(of * size + (runs % np.uint64(size)).astype(np.int64), minlength=n_texts * size)
    return pa.ListArray.from_arrays(pa.array(np.arange(n_texts + 1, dtype=np.int32) * size),
                                    pa.array(np.minimum(counts, MOST).astype(np.int16)))


def coarse(coordinates: np.ndarray) -> np.ndarray:
    """Coarse points of the points in the rows of ``coordinates``."""
    return np.minimum(coordinates.reshape(-1, POINT // COARSE, COARSE).sum(axis=1, dtype=np.int32), MOST).astype(np.int16)


def over_texts(schema: str, words: int, make):
    """A column function that gives ``make(runs, bounds)``, a list of arrays, for whole batches of texts and runs of ``words``."""
    @F.arrow_udf(schema)
    def column(texts: pa.Array) -> pa.Array:
        names = [c.split(":")[0] for c in schema.removeprefix("struct<").split(", ")]
        parts = [pa.StructArray.from_arrays(make(*run_sets(g, words)), names=names)
                 for g in (text_groups(texts, GROUP_BYTES) if len(texts) else [pa.array([], pa.string())])]
        return pa.concat_arrays(parts)

    return column


def signature(runs: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Size of each set and two hashes that only equal sets share."""
    return [pa.array(np.diff(bounds)), *[pa.array(sums(mixed(runs + np.uint64(s)).view(np.int64), bounds)) for s in (1, 2)]]


def may_overlap(a: str, b: str, percent: int, point: str = "point") -> Column:
    """Whether the sizes and points of two sets leave room for enough common runs."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    least = F.aggregate(F.zip_with(f"{a}.{point}", f"{b}.{point}", lambda x, y: F.least(x, y).cast("int")), F.lit(0),
                        lambda s, x: s + x)
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & (
        (F.greatest(n_a, n_b) > MOST) | ((100 + percent) * least >= percent * (n_a + n_b)))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets overlap enough: by coarse points, by points, then run by run."""
    common = F.size(F.array_intersect("x.runs", "y.runs"))
    enough = 100 * common >= percent * (F.col("x.n") + F.col("y.n") - common)
    for column, test in (("coarse", may_overlap("x", "y", percent, "coarse")), ("point", may_overlap("x", "y", percent)),
                         ("runs", enough)):
        side = sets.select("doc_id", "n", column)
        pairs = pairs.join(side.alias("x"), F.col("a") == F.col("x.doc_id")).join(
            side.alias("y"), F.col("b") == F.col("y.doc_id")).where(test).select("a", "b")
    return pairs


def meetings(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """``doc_id, key`` for the groups under which documents meet; alike ones meet under one group at least.

    Alike documents have several groups in common.  If that is ``c``, any ``c - 1`` groups of a document can be left
    out, as long as all documents leave out by the same order: those that most documents have go first.  So documents
    that share no more than a passage don't meet.
    """
    keyed = over_texts("struct<keys: array<bigint>, even: int, odd: int>", words,
                       lambda runs, bounds: group_keys(runs, bounds, percent))
    met = Window.partitionBy("key")
    rows = docs.select("doc_id", keyed("text").alias("g")).select("doc_id", "g.even", "g.odd", F.explode("g.keys").alias("key"))
    shared = rows.select("doc_id", "key", F.when(F.col("key") % 2 == 0, F.col("even")).otherwise(F.col("odd")).alias("common")
                         ).withColumn("times", F.count("*").over(met)).where("times > 1")
    most_common = Window.partitionBy("doc_id", F.col("key") % 2 == 0).orderBy(F.desc("times"), F.desc("key"))
    left = shared.withColumn("place", F.row_number().over(most_common)).where("place >= common").select("doc_id", "key")
    return left.withColumn("times", F.count("*").over(met)).where("times > 1").select("doc_id", "key")


def packed_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves of the tree from rows in the order of ``key`` and size: neighbours under one key, and the box around them."""
    for batch in batches:
        key, n = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "n"))
        component = batch["component"].to_numpy(zero_copy_only=False)
        coordinates = batch["point"].flatten().to_numpy(zero_copy_only=False).reshape(-1, POINT)
        new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
        since = np.arange(len(key)) - np.repeat(new, np.diff(np.r_[new, len(key)]))
        starts = np.flatnonzero(since % LEAF == 0)
        if not len(starts):
            continue
        ends = pa.array(np.r_[starts, len(key)].astype(np.int32))
        box = np.maximum.reduceat(coarse(coordinates), starts)
        columns = {
            "key": key[starts], "first": batch["doc_id"].take(pa.array(starts)),
            "n_low": np.minimum.reduceat(n, starts), "n_high": np.maximum.reduceat(n, starts),
            "box": pa.ListArray.from_arrays(pa.array(np.arange(len(starts) + 1, dtype=np.int32) * COARSE), pa.array(box.ravel())),
            "docs": pa.ListArray.from_arrays(ends, batch["doc_id"]), "components": pa.ListArray.from_arrays(ends, pa.array(component)),
            "sizes": pa.ListArray.from_arrays(ends, pa.array(n)),
            "points": pa.array([pa.compress(coordinates[i:j].tobytes(), "zstd", asbytes=True)
                                for i, j in zip(starts, [*starts[1:], len(key)])], pa.binary())}
        yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()],
                                         names=list(columns))


def leaf_content(leaf: pa.StructScalar) -> dict[str, np.ndarray]:
    """Documents, components, sizes, points and coarse points of a leaf."""
    found = {c: leaf[c].values.to_numpy(zero_copy_only=False) for c in ("docs", "components", "sizes")}
    size = 2 * POINT * len(found["docs"])
    found["points"] = np.frombuffer(pa.decompress(leaf["points"].as_py(), size, "zstd", asbytes=True), np.int16).reshape(-1, POINT)
    return found | {"coarse": coarse(found["points"])}


def leaf_pairs(percent: int, closest: bool = False):
    """A function over pairs of leaves ``x`` and ``y`` that gives the documents whose points leave room for a link.

    With ``closest``, of all pairs between two components it gives the one whose points have most in common.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x, y = (leaf_content(batch[side][row]) for side in ("x", "y"))
                low, high = np.minimum.outer(x["sizes"], y["sizes"]), np.maximum.outer(x["sizes"], y["sizes"])
                may = (100 * low >= percent * high) & np.not_equal.outer(x["components"], y["components"])
                if x["docs"][0] == y["docs"][0]:
                    may = np.triu(may, 1)
                i, j = np.nonzero(may)
                for points in ("coarse", "points"):
                    most = np.zeros(len(i), np.int64)
                    for k in range(0, len(i), BLOCK):
                        most[k:k + BLOCK] = np.minimum(x[points][i[k:k + BLOCK]], y[points][j[k:k + BLOCK]]).sum(axis=1, dtype=np.int64)
                    both = low[i, j] + high[i, j]
                    room = ((100 + percent) * most >= percent * both) | (high[i, j] > MOST)
                    i, j, share = i[room], j[room], most[room] / both[room]
                if closest:
                    order = np.argsort(-share, kind="stable")
                    i, j = i[order], j[order]
                    ends = np.sort(np.stack([x["components"][i], y["components"][j]]), axis=0)
                    first = np.unique(ends, axis=1, return_index=True)[1]
                    i, j = i[first], j[first]
                a, b = x["docs"][i], y["docs"][j]
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

    return compare


def tree_pairs(rows: DataFrame, percent: int, closest: bool = False) -> DataFrame:
    """Pairs ``a, b`` that meet under a ``key``, are of different components, and whose points leave room for a link.

    ``rows`` has ``key, doc_id, component, n, point``.  Sorted by key and size, neighbours form the leaves, at most
    ``LEAF`` documents each, so the rows of one key may lie in many tasks.  Two leaves under a key are compared
    only if their boxes leave room for a link.  With ``closest``, two leaves
    give one pair at most of any two components.
    """
    order = ["key", "n", "doc_id"]
    content = ["docs", "components", "sizes", "points"]
    leaves = materialize(rows.select("key", "doc_id", "component", "n", "point").repartitionByRange(*order).sortWithinPartitions(
        *order).mapInArrow(packed_leaves, "key long, first long, n_low long, n_high long, box array<smallint>, docs array<bigint>, "
                                          "components array<bigint>, sizes array<bigint>, points binary"))
    common = F.aggregate(F.zip_with("x.box", "y.box", lambda a, b: F.least(a, b).cast("long")), F.lit(0).cast("long"), lambda s, a: s + a)
    x_low, x_high, y_low, y_high = (F.col(c) for c in ("x.n_low", "x.n_high", "y.n_low", "y.n_high"))
    near = (F.col("x.first") < F.col("y.first")) & (100 * x_high >= percent * y_low) & (100 * y_high >= percent * x_low) & (
        (F.greatest(x_high, y_high) > MOST) | ((100 + percent) * common >= percent * (x_low + y_low)))
    across = leaves.alias("x").join(leaves.alias("y"), (F.col("x.key") == F.col("y.key")) & near).select(
        *[F.struct(*[f"{side}.{c}" for c in content]).alias(side) for side in ("x", "y")])
    within = leaves.where("size(docs) > 1").select(*[F.struct(*content).alias(side) for side in ("x", "y")])
    return within.union(across).mapInArrow(leaf_pairs(percent, closest), "a long, b long").distinct()


def one_key_per_family(rows: DataFrame) -> DataFrame:
    """``rows`` (``key, doc_id, component``) without keys that bring together just the documents another key does.

    Keys of a single component are left out too.
    """
    members = rows.groupBy("key").agg(F.count("*").alias("k"), *[
        F.sum(F.xxhash64("doc_id", F.lit(seed)).cast("decimal(38,0)")).alias(f"h{seed}") for seed in (1, 2)],
        F.min("component").alias("low"), F.max("component").alias("high"))
    kept = members.where("low != high").groupBy("k", "h1", "h2").agg(F.min("key").alias("key")).select("key")
    return rows.join(kept, "key", "left_semi")


def similar_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents link when ``100 * common runs >= percent * all their runs``, each run of ``words`` words.
    ``component_id`` is the lowest ``doc_id`` that links lead to, its own
    included.  Null texts and texts without words have no runs and link with
    nothing.  Equal sets always link.  ``doc_id`` must be unique and not null;
    an empty table gives no rows, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = over_texts("struct<n: long, one: long, two: long>", words, signature)
    sizes = materialize(docs.select("doc_id", signed("text").alias("s")).select("doc_id", "s.*"))
    firsts = sizes.where("n > 0").groupBy("n", "one", "two").agg(F.min("doc_id").alias("b"), F.count("*").alias("k"))
    copies = materialize(sizes.join(if_small(firsts.where("k > 1").drop("k")), ["n", "one", "two"]).where(
        "doc_id != b").select(F.col("doc_id").alias("a"), "b"))
    distinct = docs.join(if_small(copies.select(F.col("a").alias("doc_id"))), "doc_id", "left_anti")

    shared = materialize(meetings(distinct, percent, words))
    schema = "struct<n: long, coarse: array<smallint>, point: array<smallint>, runs: array<bigint>>"
    listed = over_texts(schema, words, lambda runs, bounds: [
        pa.array(np.diff(bounds)), points(runs, bounds, COARSE), points(runs, bounds),
        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(runs.view(np.int64)))])
    sets = materialize(distinct.join(if_small(shared.select("doc_id").distinct()), "doc_id", "left_semi").select(
        "doc_id", listed("text").alias("s")).select("doc_id", "s.*"))

    met = Window.partitionBy("key")
    centre = F.min(F.struct(F.xxhash64("doc_id", "key"), "doc_id")).over(met).getField("doc_id")
    stars = shared.select(F.col("doc_id").alias("a"), centre.alias("b")).where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(verified(stars, sets, percent))

    for closest in (True, False):
        joined = shared.join(connected(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        apart = one_key_per_family(joined).join(sets.select("doc_id", "n", "point"), "doc_id")
        links = materialize(links.union(verified(tree_pairs(apart, percent, closest), sets, percent)))
    groups = connected(copies.union(links))
    return sizes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))

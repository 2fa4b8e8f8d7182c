"""Judge web addresses by host and path rules, and by how they are spelt.

Addresses that a rule decides also teach two character models, one of accepted
and one of rejected addresses.  Both are Markov models of variable order: the
estimate after a long context leans on the one after a shorter context where
the long one was rare.  The difference of the two log-likelihoods, divided by
the length, is the score.  Its threshold lies halfway between the scores of
accepted and rejected addresses that the models have not seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikigraph.session import materialize

#: Characters of a window: the next character and its longest context.
WINDOW = 5
#: Weight of the shorter context's estimate, in observations.
BACKOFF = 4.0
#: Addresses held back for the threshold: one in this many.
CALIBRATION_FOLD = 5
#: Share of the lowest accepted and of the highest rejected scores that the threshold does not heed.
TAIL = 0.02
#: Most windows whose scores are sent to every executor; more are joined by a shuffle.
BROADCAST_WINDOWS = 400_000
#: Marks before and after an address.
EDGE = "\u0001"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for a null or an address without it."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """The host in lower case, A to Z only; empty if there is no ``://``."""
    return F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; empty if there is no ``://``."""
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null if none fits.

    ``rules`` are (verdict, ``host/path``) pairs.  A rule fits its host and
    all subdomains of it, on paths that start with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, where in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = where.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, where).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def windows_of(urls: DataFrame, *columns: str) -> DataFrame:
    """One row per character of ``url`` and its end: the character with its context before it."""
    marked = F.concat(F.lit(EDGE * (WINDOW - 1)), F.coalesce("url", F.lit("")), F.lit(EDGE))
    chars = urls.select(*columns, F.split(marked, "").alias("chars"))
    places = chars.select(*columns, "chars", F.explode(F.sequence(F.lit(0), F.size("chars") - WINDOW)).alias("at"))
    return places.select(*columns, F.concat(*[F.get("chars", F.col("at") + i) for i in range(WINDOW)]).alias("gram"))


def spelling_ratios(windows: DataFrame) -> DataFrame:
    """``gram, ratio``: log of a window's probability in accepted over rejected addresses.

    ``windows`` has a ``gram`` and how often it stands in ``accepted`` and
    ``rejected`` training addresses.  Windows that neither has get their
    estimate from shorter contexts.
    """
    # Every window has the empty context, so what follows it is one plain sum, not a window over all rows.
    total = windows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("accepted", "rejected")]).first()
    model, known = windows.select("*", *[F.lit(total[c]).alias(f"{c}_after1") for c in total.asDict()]), []
    for k in range(1, WINDOW + 1):
        same = Window.partitionBy(F.substring("gram", WINDOW - k + 1, k))
        context = Window.partitionBy(F.substring("gram", WINDOW - k + 1, k - 1))
        model = model.select("*", *[F.sum(c).over(w).alias(f"{c}_{name}{k}") for c in ("accepted", "rejected")
                                    for name, w in (("seen", same), ("after", context)) if (name, k) != ("after", 1)])
        known.append(k)

    def probability(kind: str) -> Column:
        return reduce(lambda shorter, k: (F.col(f"{kind}_seen{k}") + BACKOFF * shorter)
                      / (F.col(f"{kind}_after{k}") + BACKOFF), known, F.lit(1 / 256))

    return model.select("gram", F.log(probability("accepted") / probability("rejected")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], key: str = "page_id") -> DataFrame:
    """``key, host, path, rule, verdict, score`` for every row of ``pages`` (``key``, ``url``).

    ``verdict`` is the longest fitting rule's, else ``allow`` if ``score``
    reaches the threshold and ``block`` if not.  A null or empty address has
    an empty host and path and is scored by its end alone.  ``key`` must be
    unique; one row may lack it.  If no held-back address is accepted, or none rejected, the threshold is 0.  An
    empty table gives no rows; other columns are ignored.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    urls = pages.select(F.col(key), F.col("url"), host.alias("host"), path.alias("path"))
    rule, said = longest_rule(F.col("host"), F.col("path"), rules)
    urls = urls.select("*", rule.alias("rule"), said.alias("said"))
    held = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLD)) == 0
    taught = F.when(~held, F.col("said"))
    seen = materialize(windows_of(urls.select("url", taught.alias("taught")), "taught").groupBy("gram").agg(
        F.count(F.when(F.col("taught") == "allow", 1)).alias("accepted"),
        F.count(F.when(F.col("taught") == "block", 1)).alias("rejected")))
    ratios = materialize(spelling_ratios(seen))
    if ratios.count() <= BROADCAST_WINDOWS:
        ratios = F.broadcast(ratios)
    scores = windows_of(urls, key).join(ratios, "gram").groupBy(F.col(key).alias("scored")).agg(F.avg("ratio").alias("score"))
    judged = materialize(urls.select(key, "host", "path", "rule", "said", held.alias("held")).join(
        scores, F.col(key).eqNullSafe(F.col("scored"))).drop("scored"))
    accepted, rejected = judged.where("held").agg(*[
        F.percentile_approx(F.when(F.col("said") == said, F.col("score")), share, 10_000)
        for said, share in (("allow", TAIL), ("block", 1 - TAIL))]).first()
    threshold = 0.0 if accepted is None or rejected is None else (accepted + rejected) / 2
    verdict = F.coalesce("said", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return judged.select(key, "host", "path", "rule", verdict.alias("verdict"), "score")

"""Rates at which to repeat documents so that every source gets its target share of the words.

Sources are soft: a classifier learned from labelled documents gives each document a posterior
over the sources, from coarse features of its text, and a document with a label keeps most of
its weight there. Documents with the same label and features share one posterior and so, all
through the fit, one rate. They are summed up into cells first, and the projected gradient
steps of the least-squares fit run on the cells: each step is one aggregation, and only one
number for each source reaches the driver.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import staged

STEPS = 30
_FEATURES = ("_accents", "_word_length", "_length", "_language")


def _described(documents: DataFrame, source_col: str, text_col: str, lang_col: str, known: Column) -> DataFrame:
    """The documents with their number of words and their cell: source and features.

    There are at most 5 * 6 * 6 * 9 combinations of features.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    letters = F.greatest(F.char_length(text), F.lit(1))
    # Words in a broad sense; white space other than blanks and line ends is rare in texts.
    words = F.regexp_count(text, F.lit(r"\S+"))
    language = F.pmod(F.xxhash64(F.col(lang_col)), F.lit(8)) if lang_col in documents.columns else F.lit(None)
    return documents.withColumns({
        "_words": words.cast("long"),
        "_accents": F.least(F.floor((F.octet_length(text) / letters - 1) * 25), F.lit(4)).cast("int"),
        "_word_length": F.least(F.floor(letters / F.greatest(words, F.lit(1)) / 2), F.lit(5)).cast("int"),
        "_length": F.least(F.floor(F.log10(letters)), F.lit(5)).cast("int"),
        "_language": F.coalesce(language, F.lit(-1)).cast("int"),
        "_source": F.when(known, F.col(source_col))})


def _posteriors(cells: DataFrame, sources: list[str]) -> DataFrame:
    """For each combination of features, the sources' probabilities in order (naive Bayes)."""
    labelled = cells.where(F.col("_source").isNotNull())
    long = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).alias("v")) for f in _FEATURES])).alias("x")
    priors = labelled.groupBy("_source").agg(F.sum("n").alias("total"))
    seen = labelled.select("_source", "n", long).groupBy("_source", "x").agg(F.sum("n").alias("n"))
    combined = cells.select(*_FEATURES).distinct()
    every = (combined.select("*", F.explode(F.array(*map(F.lit, sources))).alias("_source")).join(priors, "_source")
             .select(*_FEATURES, "_source", "total", long).join(seen, ["_source", "x"], "left")
             .groupBy(*_FEATURES, "_source").agg((F.sum(F.log((F.coalesce("n", F.lit(0)) + 1) / (F.col("total") + 10)))
                                                  + F.log(F.first("total"))).alias("score")))
    scores = every.groupBy(*_FEATURES).agg(F.map_from_entries(F.collect_list(F.struct("_source", "score"))).alias("score"))
    listed = F.array(*[F.coalesce(F.col("score")[s], F.lit(-1e9)) for s in sources])
    raised = scores.withColumn("raw", listed).withColumn(
        "raw", F.transform("raw", lambda x: F.exp(x - F.array_max("raw"))))
    total = F.aggregate("raw", F.lit(0.0), lambda a, b: a + b)
    return raised.select(*_FEATURES, F.transform("raw", lambda x: x / total).alias("posterior"))


def source_rates(documents: DataFrame, targets: Mapping[str, float], labelled: Column | None = None,
                 trust: float = 0.9, budget: float | None = None, least_rate: float = 0.0,
                 source_col: str = "source", text_col: str = "text", lang_col: str = "lang",
                 rate_col: str = "rate") -> DataFrame:
    """The documents with `rate_col`: how often each should appear in the mixture on average.

    The rates are those nearest to 1 (in the least-squares sense) at which the expected number of
    words from each source is its share of `budget` words. `targets` holds the sources' weights,
    which are scaled to a sum of 1. The budget defaults to the smallest that asks no source to give
    up words. No rate falls below `least_rate`.

    `labelled` says which rows' source may be believed (all, by default). Such a document belongs
    to its source with weight `trust`; the rest, and all of a document whose source is null or not
    in `targets`, is spread by the classifier.

    Null and empty texts have no words and get a rate like any other. Repeated rows get the same
    rate, an empty table stays empty, and all other columns are kept; a column named `rate_col` is
    replaced.
    """
    sources = sorted(targets)
    known = F.col(source_col).isin(sources) & (F.lit(True) if labelled is None else F.coalesce(labelled, F.lit(False)))
    described = _described(documents, source_col, text_col, lang_col, known)
    key = ["_source", *_FEATURES]
    cells = staged(described.groupBy(*key).agg(F.count("*").alias("n"), F.sum("_words").alias("words")), "mixing-cells")
    own = F.array(*[F.coalesce((F.col("_source") == s).cast("double"), F.lit(0.0)) for s in sources])
    share = F.when(F.col("_source").isNull(), F.col("posterior")).otherwise(
        F.zip_with("posterior", own, lambda p, o: (1 - trust) * p + trust * o))
    # Bounded by the number of sources times that of feature combinations.
    fitted = staged(cells.join(_posteriors(cells, sources), list(_FEATURES)).withColumn("share", share)
                    .select(*key, "words", "share").coalesce(1), "mixing-shares")

    def rate(force: list[float]) -> Column:
        pull = F.zip_with("share", F.array(*map(F.lit, force)), lambda s, f: s * f)
        return F.greatest(F.lit(float(least_rate)), F.aggregate(pull, F.lit(1.0), lambda a, b: a + b))

    def totals(force: list[float]) -> list[float]:
        given = fitted.select((F.col("words") * rate(force)).alias("w"), "share")
        row = given.agg(*[F.sum(F.col("w") * F.col("share")[k]) for k in range(len(sources))]).first()
        return [float(x or 0.0) for x in row]

    force = [0.0] * len(sources)
    now = totals(force) if sources else []
    weight = sum(targets.values()) or 1.0
    goal = [targets[s] / weight for s in sources]
    if budget is None:
        budget = max([n / g for n, g in zip(now, goal) if g > 0], default=0.0)
    mass = [max(n, 1.0) for n in now]
    for _ in range(STEPS if sources else 0):
        # each source's gradient step, scaled by the words that belong to it
        force = [f + (g * budget - n) / m for f, g, n, m in zip(force, goal, now, mass)]
        now = totals(force)
        if all(abs(g * budget - n) <= 1e-4 * budget for g, n in zip(goal, now)):
            break
    rates = fitted.select(*[F.col(k).alias(f"{k}_") for k in key], rate(force).alias("_rate"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in key])
    return described.join(F.broadcast(rates), same, "left").select(
        *[documents[c] for c in documents.columns if c != rate_col], F.coalesce("_rate", F.lit(1.0)).alias(rate_col))


def copies(rate: Column, *key: Column) -> Column:
    """A whole number of copies whose average is `rate`; the rounding is fixed by a hash of `key`."""
    chance = F.pmod(F.xxhash64(*key, F.lit(8)), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def tempered_shares(documents: DataFrame, exponent: float = 0.8, source_col: str = "source",
                    text_col: str = "text") -> dict[str, float]:
    """Target weights between the sources' shares (exponent 1) and equal ones (exponent 0).

    One number for each source: sources are assumed to be few.
    """
    rows = (documents.where(F.col(source_col).isNotNull()).groupBy(source_col)
            .agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0))).alias("size")).collect())
    return {r[source_col]: float(r["size"]) ** exponent for r in rows if r["size"]}

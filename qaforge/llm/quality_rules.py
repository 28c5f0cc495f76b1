"""Quality rules whose cutoffs come with a proven limit on false rejections.

Each rule compares a ratio of the text with a cutoff. Cutoffs run from lenient
to strict in fixed steps. On documents labelled good, a step is accepted for a
stratum only if an exact binomial test shows, at the corrected confidence, that
few good documents are rejected there. Steps are tried in order and the first that
fails ends the search, so one error budget covers them all.

This is done in two ways. All rules tightened together need few labelled documents,
but stop at the first rule that meets good ones. Rules tightened each by itself, for
an equal part of the limit, need many, but don't hold each other up. Both keep the
limit, so each stratum takes the way that rejects more. Ways, strata and rules share
the error by a Bonferroni correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qaforge.functions.text import let
from qaforge.llm.common import ASCII_SPACE, space_words, stage

WINDOW = 5
STEPS = 24
# Rule: ratio of two counted columns, its most lenient and its strictest cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars", 0.8, 0.005),
    "repeated_words": ("n_repeat_words", "n_words", 0.2, 0.005),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.9, 0.02),
    "capitals": ("n_capitals", "word_chars", 0.9, 0.02),
}

TOGETHER = "together"
# The part of the error that the rules tightened together may use; the rest is for the rules by themselves.
ERROR_TOGETHER = 0.8


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of five which occurs at least twice in the text."""
    n = F.size(words) - (WINDOW - 1)
    hashes = F.when(n > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1),
        lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))

    def covered(h: Column) -> Column:
        ranked = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def starts(r: Column) -> Column:
            again = F.filter(r, lambda x, j: (F.get(r, j - 1)["h"] == x["h"]) | F.coalesce(F.get(r, j + 1)["h"] == x["h"], F.lit(False)))
            return F.sort_array(F.transform(again, lambda x: x["i"]))

        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(let(ranked, starts), start, lambda s, p: F.struct(
            p.alias("last"), (s["total"] + F.least(p - s["last"], F.lit(WINDOW))).alias("total")), lambda s: s["total"])

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def text_counts(text: Column) -> Column:
    """Counts over one whole text, as a struct; a null text counts as empty."""
    def counts(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(ASCII_SPACE)) != "")
        return let(space_words(t), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.struct(
                F.size(x).cast("bigint").alias("n"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("dup"))).alias("lines"),
            _repeat_words(w).cast("bigint").alias("n_repeat_words"),
            F.regexp_count(t, F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals")))

    return let(F.coalesce(text, F.lit("")), counts)


def _step(ratio: Column, lenient: float, strict: float) -> Column:
    """The first step whose cutoff a ratio exceeds; STEPS if it exceeds none."""
    cutoffs = F.array(*[F.lit(_cutoff(lenient, strict, i)) for i in range(STEPS)])
    return F.size(F.filter(cutoffs, lambda c: ratio <= c))


def _cutoff(lenient: float, strict: float, step: int) -> float:
    return lenient * (strict / lenient) ** (step / (STEPS - 1))


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """Exact P(X <= k) for X ~ Binomial(n, rate), summed in logarithms; 1 where k is above the mean."""
    odds = F.lit(rate / (1 - rate))
    start = let(n * F.log(F.lit(1 - rate)), lambda x: F.struct(x.alias("term"), x.alias("total")))

    def add(s: Column, i: Column) -> Column:
        term = s["term"] + F.log((n - i + 1) / i * odds)
        high, low = F.greatest(term, s["total"]), F.least(term, s["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), F.greatest(k, F.lit(1)))).otherwise(F.array().cast("array<bigint>"))
    return F.when(k > n * rate, 1.0).otherwise(F.exp(F.aggregate(terms, start, add, lambda s: s["total"])))


def choose_cutoffs(good: DataFrame, max_false: float, error: float) -> DataFrame:
    """Per stratum the strictest step that is proven safe for each rule, and for all rules ``together``; -1 if none is.

    ``good`` has ``stratum`` and one step column per rule for documents labelled
    good. Either way the rules reject at most ``max_false`` of a stratum's good
    documents, for all strata at once with probability ``1 - error``.
    """
    # A document is rejected as soon as one rule rejects it.
    tried = {r: F.col(r) for r in RULES} | {TOGETHER: F.least(*RULES)}
    long = good.select("stratum", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), step.alias("step")) for r, step in tried.items()])).alias("x")).select("stratum", "x.*")
    # One row per stratum and rule: how many documents each step is the first to reject.
    seen = long.groupBy("stratum", "rule", "step").count().groupBy("stratum", "rule").agg(
        F.map_from_entries(F.collect_list(F.struct("step", "count"))).alias("first"), F.sum("count").alias("n"))
    # Every stratum has one row per way of tightening here, so the rows tell the number of strata.
    strata = F.count("*").over(Window.partitionBy()) / len(tried)
    steps = seen.withColumn("strata", strata).select("*", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(STEPS - 1)),
        lambda s: F.aggregate(F.sequence(F.lit(0), s), F.lit(0).cast("bigint"),
                              lambda a, i: a + F.coalesce(F.try_element_at("first", i), F.lit(0).cast("bigint"))))).alias("step", "k"))
    together = F.col("rule") == TOGETHER
    tail = F.when(together, binomial_tail(F.col("n"), F.col("k"), max_false)).otherwise(
        binomial_tail(F.col("n"), F.col("k"), max_false / len(RULES)))
    allowed = F.when(together, error * ERROR_TOGETHER).otherwise(error * (1 - ERROR_TOGETHER) / len(RULES)) / F.col("strata")
    tested = steps.withColumn("failed", F.when(tail > allowed, F.col("step")))
    return tested.groupBy("stratum", "rule").agg((F.coalesce(F.min("failed"), F.lit(STEPS)) - 1).alias("strictest"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                        max_false: float = 0.02, error: float = 0.05) -> DataFrame:
    """Counts and verdicts for every document.

    ``docs`` needs ``doc_id``, ``text`` and the stratum column; ``labels`` needs
    ``doc_id`` and ``quality`` (1 is good). Fixed base rules reject texts under ten
    words and texts with more than a fifth of their words in repeated windows. The
    calibrated rules judge the rest. ``rejected_by`` lists the rules that rejected
    a document. Null texts count as empty; a null stratum is a stratum of its own;
    a stratum with too few labelled documents for a proof, or none, gets the base
    rules only. With four strata and the given limits a proof takes 228 good documents
    that pass the base rules, with one stratum 160. Repeated rows are judged alike; an empty table gives no rows.
    """
    counted = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), text_counts(F.col("text")).alias("c"))
    counted = stage(counted.select("doc_id", "stratum", "c.n_words", "c.word_chars", "c.n_symbols",
                                   F.col("c.lines.dup").alias("n_dup_lines"), "c.n_repeat_words",
                                   F.col("c.lines.n").alias("n_lines"), "c.n_capitals"), "text-counts")
    counted = counted.withColumn(
        "base_failed", (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20))
    for rule, (part, whole, lenient, strict) in RULES.items():
        counted = counted.withColumn(rule, _step(F.col(part) / F.greatest(F.col(whole), F.lit(1)), lenient, strict))

    marked = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1").select("doc_id")
    good = counted.filter(~F.col("base_failed")).join(marked, "doc_id", "left_semi")
    chosen = choose_cutoffs(stage(good.select("stratum", *RULES), "good"), max_false, error)
    chosen = stage(chosen.groupBy(F.col("stratum").alias("of")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "strictest"))).alias("cutoffs")), "cutoffs")

    def rejecting(together: bool) -> Column:
        return F.array_compact(F.array(*[
            F.when(F.col(r) <= F.coalesce(F.try_element_at("cutoffs", F.lit(TOGETHER if together else r)), F.lit(-1)), F.lit(r)) for r in RULES]))

    of = F.col("stratum").eqNullSafe(F.col("of"))
    found = [F.count_if(F.size(rejecting(x)) > 0) for x in (True, False)]
    better = counted.filter(~F.col("base_failed")).join(chosen, of).groupBy("of").agg((found[0] >= found[1]).alias("joint"))
    better = stage(better.withColumnRenamed("of", "_of"), "better-cutoffs")
    chosen = chosen.join(better, F.col("of").eqNullSafe(F.col("_of"))).drop("_of")
    judged = counted.join(chosen, of, "left")
    rejected = F.when(F.col("joint"), rejecting(True)).otherwise(rejecting(False))
    return judged.withColumn("rejected_by", rejected).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by")

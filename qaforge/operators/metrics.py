"""Evaluation metrics as table jobs.

Overlap metrics need clipped n-gram counts per item. Items are hash
partitioned by their id once; n-grams are then exploded and counted per
``(id, n, gram)`` inside each partition, because a grouping that contains the
partitioning key needs no further shuffle. Per-item scores join back to the
items on the same partitioning.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from qaforge.functions import lexicons as L
from qaforge.functions.porter import stem
from qaforge.functions.text import SPACE, WORD_CHARS, collapse_ws, count_contained, strip_ws, words


def normalize_text(text: Column) -> Column:
    """Lower-case, strip, collapse white space, drop symbols, squeeze repeated . ! ?"""
    t = collapse_ws(strip_ws(F.lower(text)))
    t = F.regexp_replace(t, F.lit("[^" + WORD_CHARS + SPACE + ".,;:!?-]"), F.lit(""))
    t = F.regexp_replace(t, F.lit(r"\.{2,}"), F.lit("."))
    t = F.regexp_replace(t, F.lit("!{2,}"), F.lit("!"))
    t = F.regexp_replace(t, F.lit(r"\?{2,}"), F.lit("?"))
    return t


def ngrams(tokens: Column, n: int) -> Column:
    """Space-joined n-grams of a token array; empty when there are fewer than n tokens."""
    count = F.size(tokens) - n + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
                                         lambda i: F.array_join(F.slice(tokens, i, n), " "))
                  ).otherwise(F.array().cast("array<string>"))


def clipped_counts(items: DataFrame, key: str, cand: str, ref: str, orders: tuple[int, ...]) -> DataFrame:
    """Per item and order n: clipped matches ``m`` and candidate n-gram total ``d``.

    ``items`` must be partitioned by ``key``; the aggregation then stays local.
    """
    tagged = [F.transform(ngrams(F.col(col), n), lambda g: F.struct(
        F.lit(n).alias("n"), F.lit(side).alias("side"), g.alias("g"))) for n in orders for side, col in (("c", cand), ("r", ref))]
    grams = items.select(key, F.explode_outer(F.concat(*tagged)).alias("x")).where("x.n IS NOT NULL").select(key, "x.*")
    per_gram = grams.groupBy(key, "n", "g").agg(F.count_if(F.col("side") == "c").alias("cc"),
                                                F.count_if(F.col("side") == "r").alias("rc"))
    return per_gram.groupBy(key, "n").agg(F.sum(F.least("cc", "rc")).alias("m"), F.sum("cc").alias("d"))


def bleu_blend(items: DataFrame, key: str, cand_text: str, ref_text: str) -> DataFrame:
    """``0.5 BLEU1 + 0.3 BLEU2 + 0.2 BLEU4`` with smoothing 1 and the brevity penalty, per item.

    Texts are tokenized on white space as given (callers pass normalized text).
    """
    toks = items.select(key, words(F.col(cand_text)).alias("_ct"), words(F.col(ref_text)).alias("_rt"))
    toks = toks.repartition(key)
    counts = clipped_counts(toks, key, "_ct", "_rt", (1, 2, 3, 4))
    wide = counts.groupBy(key).agg(*[F.sum(F.when(F.col("n") == n, F.col("m"))).alias(f"m{n}") for n in (1, 2, 3, 4)],
                                   *[F.sum(F.when(F.col("n") == n, F.col("d"))).alias(f"d{n}") for n in (1, 2, 3, 4)])
    j = toks.select(key, F.size("_ct").alias("c"), F.size("_rt").alias("r")).join(wide, key, "left")

    def logp(n):
        m = F.coalesce(F.col(f"m{n}"), F.lit(0))
        d = F.greatest(F.coalesce(F.col(f"d{n}"), F.lit(0)), F.lit(1))
        return F.log(F.when(m > 0, m / d).otherwise(F.lit(0.1) / d))

    c, r = F.col("c"), F.col("r")
    bp = F.when(c > r, F.lit(1.0)).otherwise(F.exp(1 - F.try_divide(r, c)))
    b1 = bp * F.exp(logp(1))
    b2 = bp * F.exp((logp(1) + logp(2)) / 2)
    b4 = bp * F.exp((logp(1) + logp(2) + logp(3) + logp(4)) / 4)
    score = F.when((c == 0) | (r == 0) | (F.coalesce(F.col("m1"), F.lit(0)) == 0), F.lit(0.0)).otherwise(
        0.5 * b1 + 0.3 * b2 + 0.2 * b4)
    return j.select(key, score.alias("bleu"))


# --------------------------------------------------------------------------- ROUGE-1

# Shorter tokens are compared as they are.
STEM_FROM = 4


def rouge_tokens(text: Column) -> Column:
    """ROUGE tokenization: lower-case runs of ``[a-z0-9]``."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0))


@pandas_udf(T.StringType())
def _porter(tokens: pd.Series) -> pd.Series:
    return tokens.map(stem)


def stem_vocabulary(items: DataFrame, text_cols: list[str], min_len: int = STEM_FROM) -> DataFrame:
    """``(token, stem)`` for every distinct ROUGE token long enough to be stemmed."""
    parts = [items.select(F.explode(rouge_tokens(F.col(c))).alias("token")) for c in text_cols]
    toks = parts[0]
    for p in parts[1:]:
        toks = toks.unionByName(p)
    vocab = toks.where(F.length("token") >= min_len).distinct()
    return vocab.select("token", _porter(F.col("token")).alias("stem"))


@pandas_udf(T.StructType([T.StructField(c, T.IntegerType()) for c in ("overlap", "n_cand", "n_ref")]))
def _stem_overlap(cand: pd.Series, ref: pd.Series) -> pd.DataFrame:
    stems: dict[str, str] = {}

    def counted(tokens: list[str]) -> Counter:
        for t in tokens:
            if t not in stems:
                stems[t] = stem(t) if len(t) >= STEM_FROM else t
        return Counter(stems[t] for t in tokens)

    counts = [(counted(c), counted(r)) for c, r in zip(cand, ref)]
    return pd.DataFrame([((c & r).total(), c.total(), r.total()) for c, r in counts], columns=["overlap", "n_cand", "n_ref"])


def rouge1(items: DataFrame, key: str, cand_text: str, ref_text: str) -> DataFrame:
    """Stemmed unigram-overlap F-measure per item (0 when either side has no tokens).

    Words are stemmed and counted where their item lies, each word once a batch. Nothing
    is shuffled, so words that occur everywhere burden no task.
    """
    tokens = [F.coalesce(rouge_tokens(F.col(c)), F.array().cast("array<string>")) for c in (cand_text, ref_text)]
    x = items.select(key, _stem_overlap(*tokens).alias("x")).select(key, "x.*")
    p, r = F.try_divide("overlap", "n_cand"), F.try_divide("overlap", "n_ref")
    return x.select(key, F.when(F.col("overlap") > 0, 2 * p * r / (p + r)).otherwise(0.0).alias("rouge"))


# --------------------------------------------------------------------------- keyword P/R/F1

def keyword_prf(cand_norm: Column, ref_norm: Column, keywords=L.EVAL_KEYWORDS) -> tuple[Column, Column, Column]:
    """Precision, recall and F1 on word sets; keywords weigh 3, other words 1."""
    g = F.array_distinct(words(cand_norm))
    r = F.array_distinct(words(ref_norm))
    k = F.array(*[F.lit(w) for w in keywords])
    gr = F.array_intersect(g, r)
    tp = F.size(gr) + 2 * F.size(F.array_intersect(gr, k))
    pp = F.size(g) + 2 * F.size(F.array_intersect(g, k))
    ap = F.size(r) + 2 * F.size(F.array_intersect(r, k))
    prec = F.when(pp > 0, F.try_divide(tp, pp)).otherwise(F.lit(0.0))
    rec = F.when(ap > 0, F.try_divide(tp, ap)).otherwise(F.lit(0.0))
    f1 = F.when((prec + rec) > 0, F.try_divide(2 * prec * rec, prec + rec)).otherwise(F.lit(0.0))
    return prec.cast("double"), rec.cast("double"), f1.cast("double")


# --------------------------------------------------------------------------- empathy

def empathy_lexicon(response: Column) -> Column:
    """Lexicon empathy score in [0, 1], summed in integer hundredths to avoid float drift."""
    t = F.lower(response)
    n_words = F.size(words(response))
    hundredths = (F.lit(30)
                  + 20 * count_contained(t, list(L.EMPATHY_STRONG))
                  + 10 * count_contained(t, list(L.EMPATHY_MODERATE))
                  - 30 * count_contained(t, list(L.EMPATHY_DISMISSIVE))
                  + 15 * count_contained(t, list(L.EMPATHY_CRISIS))
                  + F.when(n_words > 50, 5).otherwise(0)
                  + F.when(n_words > 100, 5).otherwise(0))
    return (F.least(F.greatest(hundredths, F.lit(0)), F.lit(100)) / 100.0).cast("double")


NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def judge_score(reply: Column, domain: Column, response: Column) -> Column:
    """Judge reply clamped to [0, 1] for mental-health items; the lexicon score when it is not a number."""
    r = strip_ws(reply)
    is_num = F.coalesce(r.rlike(NUMBER), F.lit(False))
    val = r.cast("double")
    clamped = F.least(F.greatest(val, F.lit(0.0)), F.lit(1.0))
    score = F.when(is_num & val.isNotNull(), clamped).otherwise(empathy_lexicon(response))
    return F.when((domain == L.MENTAL_HEALTH) & response.isNotNull(), score).otherwise(F.lit(None).cast("double"))


def judge_prompt(question: Column, response: Column, template: str = L.EMPATHY_JUDGE_PROMPT) -> Column:
    """The rubric with both texts put in as they are; a missing question is left empty."""
    before, rest = template.split("{question}")
    between, after = rest.split("{response}")
    return F.concat(F.lit(before), F.coalesce(question, F.lit("")), F.lit(between), response, F.lit(after))


# --------------------------------------------------------------------------- summaries

OVERLAP_METRICS = (("bleu", "bleu_score"), ("rouge", "rouge_score"), ("precision", "precision"),
                   ("recall", "recall"), ("f1", "f1"))


def metric_summary(results: DataFrame) -> DataFrame:
    """Mean, population std and count per metric; empathy over non-null scores only."""
    values = {"empathy": F.col("empathy_score").cast("double")}
    values |= {m: F.coalesce(F.col(c), F.lit(0.0)).cast("double") for m, c in OVERLAP_METRICS}
    sums = results.agg(*[F.struct(
        F.lit(m).alias("metric"), F.coalesce(F.avg(v), F.lit(0.0)).alias("mean"),
        F.coalesce(F.stddev_pop(v), F.lit(0.0)).alias("std"), F.count(v).alias("n")).alias(m) for m, v in values.items()])
    return sums.select(F.inline(F.array(*values)))


def domain_distribution(items: DataFrame) -> DataFrame:
    """Counts for mental_health, medical and general (everything else), zeros included."""
    d = F.col("domain")
    agg = items.agg(F.count_if(d == L.MENTAL_HEALTH).alias("mh"), F.count_if(d == L.MEDICAL).alias("med"),
                    F.count(F.lit(1)).alias("all"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit(L.MENTAL_HEALTH).alias("domain"), F.col("mh").alias("n")),
        F.struct(F.lit(L.MEDICAL).alias("domain"), F.col("med").alias("n")),
        F.struct(F.lit(L.GENERAL).alias("domain"), (F.col("all") - F.col("mh") - F.col("med")).alias("n")),
    )).alias("x")).select("x.domain", F.col("x.n").cast("long").alias("n"))

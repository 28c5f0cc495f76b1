"""Aggregate reports: corpus profile, stage counts, classification metrics, losses.

Every report is one Spark aggregation with partial (map-side) combining; the
inputs are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaforge.functions.lexicons import MEDQUAD, MENTALCHAT


def corpus_stats(corpus: DataFrame) -> DataFrame:
    """Counts per source, length moments (sample std) and extremes, exact distinct texts."""
    ql = F.length("question")
    al = F.length("answer")
    return corpus.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("source") == MENTALCHAT).alias("mentalchat_records"),
        F.count_if(F.col("source") == MEDQUAD).alias("medquad_records"),
        F.avg(ql).alias("question_length_mean"),
        F.stddev_samp(ql).alias("question_length_std"),
        F.min(ql).alias("question_length_min"),
        F.max(ql).alias("question_length_max"),
        F.avg(al).alias("answer_length_mean"),
        F.stddev_samp(al).alias("answer_length_std"),
        F.min(al).alias("answer_length_min"),
        F.max(al).alias("answer_length_max"),
        F.count_distinct("question").alias("unique_questions"),
        F.count_distinct("answer").alias("unique_answers"),
    )


def length_percentiles(df: DataFrame, col: str, probs: tuple[float, ...], prefix: str) -> DataFrame:
    """Nearest-rank percentiles of a text length from its histogram.

    Text lengths have few distinct values compared with rows, so the histogram
    (one row per distinct length) is small and the result is exact and
    independent of partitioning.
    """
    return _percentiles(df.groupBy(F.length(col).alias("len")).agg(F.count(F.lit(1)).alias("c")), probs, prefix)


def _percentiles(hist: DataFrame, probs: tuple[float, ...], prefix: str) -> DataFrame:
    w = Window.orderBy("len").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select("len", F.sum("c").over(w).alias("cum"), F.sum("c").over(Window.partitionBy()).alias("n"))
    aggs = []
    for p in probs:
        need = F.greatest(F.ceil(F.col("n") * F.lit(p)), F.lit(1))
        aggs.append(F.min(F.when(F.col("cum") >= need, F.col("len"))).cast("int").alias(f"{prefix}_p{int(round(p * 100))}"))
    return cum.agg(*aggs)


def approx_corpus_profile(corpus: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog distinct counts and length percentiles for very large corpora."""
    distinct = corpus.agg(
        F.approx_count_distinct("question", rsd).alias("approx_unique_questions"),
        F.approx_count_distinct("answer", rsd).alias("approx_unique_answers"),
    ).withColumn("_k", F.lit(1))
    qp = length_percentiles(corpus, "question", (0.5, 0.9, 0.99), "question_length").withColumn("_k", F.lit(1))
    ap = length_percentiles(corpus, "answer", (0.5, 0.9, 0.99), "answer_length").withColumn("_k", F.lit(1))
    return distinct.join(qp, "_k").join(ap, "_k").drop("_k")


def profile_run(texts: DataFrame, fields: tuple[str, ...] = ("question", "answer")) -> DataFrame:
    """What the profile of a growing corpus needs to know of one run: per field, a sketch of its distinct texts and its lengths.

    The sketch has a fixed size, and lengths are counted, so a row stays small however many
    texts there are. Profiles of runs are merged by :func:`merged_profile`.
    """
    long = texts.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields]))).where("text is not null")
    sketches = long.groupBy("field").agg(F.hll_sketch_agg("text", 16).alias("texts"))
    counts = long.groupBy("field", F.length("text").alias("len")).agg(F.count("*").alias("c"))
    return sketches.join(counts.groupBy("field").agg(F.collect_list(F.struct("len", "c")).alias("lengths")), "field")


def merged_profile(runs: DataFrame, fields: tuple[str, ...] = ("question", "answer")) -> DataFrame:
    """One row with about how many distinct texts the runs have together, and exact length percentiles, per field."""
    whole = runs.agg(*[F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("field") == f, F.col("texts")))).alias(f"approx_unique_{f}s")
                       for f in fields]).withColumn("_k", F.lit(1))
    lengths = runs.select("field", F.inline("lengths")).groupBy("field", "len").agg(F.sum("c").alias("c"))
    for f in fields:
        own = _percentiles(lengths.where(F.col("field") == f), (0.5, 0.9, 0.99), f"{f}_length")
        whole = whole.join(own.withColumn("_k", F.lit(1)), "_k")
    return whole.drop("_k")


def split_source_counts(corpus: DataFrame) -> DataFrame:
    """Rows per (split, source), per split (source null) and in total (both null)."""
    return corpus.rollup("split", "source").agg(F.count(F.lit(1)).alias("n"))


def stage_counts(spark: SparkSession, conformed: DataFrame, validated: DataFrame,
                 sources: tuple[str, ...] = (MENTALCHAT, MEDQUAD)) -> DataFrame:
    """loaded = null_dropped + duplicate_dropped + rejected + kept, per source.

    ``validated`` holds one row per deduplicated pair with ``is_valid`` (false
    for rejects and quarantined rows).
    """
    loaded = conformed.groupBy("source").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(F.col("question").isNull() | F.col("answer").isNull()).alias("null_dropped"))
    after = validated.groupBy("source").agg(
        F.count(F.lit(1)).alias("deduped"),
        F.count_if(~F.col("is_valid")).alias("rejected"))
    base = spark.createDataFrame([(s,) for s in sources], "source string")
    j = base.join(loaded, "source", "left").join(after, "source", "left").na.fill(0)
    return j.select(
        "source",
        F.col("loaded").cast("long"),
        F.col("null_dropped").cast("long"),
        (F.col("loaded") - F.col("null_dropped") - F.col("deduped")).cast("long").alias("duplicate_dropped"),
        F.col("rejected").cast("long"),
        (F.col("deduped") - F.col("rejected")).cast("long").alias("kept"),
    )


def classification_metrics(df: DataFrame, group: list[str], label: str = "label",
                           prediction: str = "prediction", classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per group; undefined ratios are 0."""
    conf = df.groupBy(*group, label, prediction).agg(F.count(F.lit(1)).alias("c"))
    per = conf.groupBy(*group).agg(
        F.sum("c").alias("n"),
        F.sum(F.when(F.col(label) == F.col(prediction), F.col("c")).otherwise(0)).alias("correct"),
        *[F.sum(F.when((F.col(label) == c) & (F.col(prediction) == c), F.col("c")).otherwise(0)).alias(f"tp{c}") for c in classes],
        *[F.sum(F.when(F.col(prediction) == c, F.col("c")).otherwise(0)).alias(f"pp{c}") for c in classes],
        *[F.sum(F.when(F.col(label) == c, F.col("c")).otherwise(0)).alias(f"sup{c}") for c in classes],
    )

    def ratio(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    cols = {}
    for c in classes:
        cols[f"p{c}"] = ratio(f"tp{c}", f"pp{c}")
        cols[f"r{c}"] = ratio(f"tp{c}", f"sup{c}")
    per = per.withColumns(cols)
    per = per.withColumns({f"f{c}": F.when((F.col(f"p{c}") + F.col(f"r{c}")) > 0,
                                           2 * F.col(f"p{c}") * F.col(f"r{c}") / (F.col(f"p{c}") + F.col(f"r{c}"))).otherwise(0.0)
                           for c in classes})

    def weighted(prefix):
        total = sum((F.col(f"{prefix}{c}") * F.col(f"sup{c}") for c in classes), F.lit(0.0))
        return F.when(F.col("n") > 0, total / F.col("n")).otherwise(F.lit(0.0))

    return per.select(
        *group, F.col("n").cast("long"),
        F.when(F.col("n") > 0, F.col("correct") / F.col("n")).otherwise(F.lit(0.0)).alias("accuracy"),
        weighted("p").alias("precision"), weighted("r").alias("recall"), weighted("f").alias("f1"))


def argmax2(logits: F.Column) -> F.Column:
    """Index of the larger of two scores; 0 on ties."""
    return F.when(F.get(logits, 1) > F.get(logits, 0), F.lit(1)).otherwise(F.lit(0))


def usable_logits(logits: F.Column) -> F.Column:
    """Exactly two non-null, non-NaN scores."""
    return (F.coalesce(F.size(logits) == 2, F.lit(False))
            & F.forall(logits, lambda x: x.isNotNull() & ~F.isnan(x)))


def domain_weighted_loss(losses: DataFrame, mental_weight: float = 1.2, other_weight: float = 1.0) -> DataFrame:
    """Per step: sum of weight x row loss over all positions (ignored ones count as 0)."""
    weight = F.when(F.col("domain_label") == 0, F.lit(mental_weight)).otherwise(F.lit(other_weight))
    row_sum = F.aggregate(F.col("losses"), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    per_row = losses.select("step", F.size("losses").alias("k"), (weight * row_sum).alias("wl"))
    agg = per_row.groupBy("step").agg(F.sum("k").cast("long").alias("n_positions"), F.sum("wl").alias("wsum"))
    return agg.select("step", "n_positions",
                      F.when(F.col("n_positions") > 0, F.col("wsum") / F.col("n_positions")).alias("weighted_loss"))


def loss_by_example(losses: DataFrame) -> DataFrame:
    """``example_id``, ``n_steps`` and the mean loss of its first and last step, over the positions that count.

    Ignored positions are logged as 0; those and missing or undefined losses don't count. Sums per
    row come first, so no position is shuffled.
    """
    counting = F.filter("losses", lambda x: x.isNotNull() & ~F.isnan(x) & (x != 0))
    rows = losses.select("example_id", "step", F.size(counting).alias("n"), F.aggregate(counting, F.lit(0.0), lambda s, x: s + x).alias("total"))
    steps = rows.where("n > 0").groupBy("example_id", "step").agg((F.sum("total") / F.sum("n")).alias("loss"))
    return steps.groupBy("example_id").agg(F.count("*").alias("n_steps"), F.min_by("loss", "step").alias("first_loss"),
                                           F.max_by("loss", "step").alias("last_loss"))

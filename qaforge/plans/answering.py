"""Answering live queries: route, prompt, take the generated response and guard it.

Queries arrive at least once, so every report first keeps one row per
``query_id`` (redelivered rows are identical copies). Guarding is a chain of
narrow projections; the only shuffles are that de-duplication and the join of
outputs to their queries, both on ``query_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaforge.functions import lexicons as L
from qaforge.operators import guard, routing
from qaforge.session import new_run_dir
from qaforge.sources import sinks
from qaforge.sources.tables import read_table


def distinct_queries(queries: DataFrame, *others: str) -> DataFrame:
    """``query_id``, ``query`` and ``others`` of each query once; a redelivered query repeats its whole row.

    Rows meet by ``query_id``, as they must for the joins that follow, and copies then go by
    hashing instead of sorting.
    """
    return queries.select("query_id", "query", *others).repartition("query_id").distinct()


def route_rows(queries: DataFrame) -> DataFrame:
    """Non-blank queries with keyword scores, domain and confidence (no de-duplication)."""
    m, d, domain, conf = routing.route_keywords(F.col("query"))
    return (queries.where(~routing.is_blank(F.col("query")))
            .withColumns({"mental_score": m, "medical_score": d, "domain": domain, "confidence": conf}))


def routed(queries: DataFrame) -> DataFrame:
    """Non-blank distinct queries with keyword scores, domain and confidence."""
    return route_rows(distinct_queries(queries))


def outputs_with_queries(outputs: DataFrame, queries: DataFrame, cfg: L.GuardConfig = L.GuardConfig(),
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Outputs with non-null raw text, the completion and their query's text, domain and crisis flag."""
    q = routed(queries).select("query_id", "query", "domain", "confidence",
                               guard.detect_crisis(F.col("query"), cfg.crisis_phrases).alias("query_is_crisis"))
    return (outputs.where(F.col("raw_text").isNotNull())
            .select("output_id", "query_id", "generated_at", "raw_text", *keep,
                    guard.extract_completion(F.col("raw_text")).alias("completion"))
            .join(q, "query_id", "left"))


def guard_v2(df: DataFrame, text_col: str = "completion", cfg: L.GuardConfig = L.GuardConfig()) -> DataFrame:
    """Clean, then crisis override, then domain disclaimer; flags whether any safety step fired."""
    return guard_cleaned(guard.clean_response(df, text_col, "_cleaned", cfg), cfg)


def guard_cleaned(df: DataFrame, cfg: L.GuardConfig = L.GuardConfig()) -> DataFrame:
    """The safety steps of :func:`guard_v2` on the cleaned text in ``_cleaned``."""
    crisis = F.coalesce(F.col("query_is_crisis"), F.lit(False))
    df = df.withColumn("_moderated", guard.crisis_override(F.col("_cleaned"), crisis, cfg.crisis_message))
    df = df.withColumn("response", guard.append_disclaimer(F.col("_moderated"), F.col("domain"), F.col("output_id"), cfg))
    df = df.withColumn("safety_applied", crisis | (F.col("response") != F.col("_moderated")))
    return df.drop("_cleaned", "_moderated")


def guard_v1(df: DataFrame, text_col: str = "completion", cfg: L.GuardConfig = L.GuardConfig()) -> DataFrame:
    """Crisis override and domain disclaimer on the completion; the flag counts only the override."""
    crisis = F.coalesce(F.col("query_is_crisis"), F.lit(False))
    df = df.withColumn("_moderated", guard.crisis_override(F.col(text_col), crisis, cfg.crisis_message))
    df = df.withColumn("response", guard.append_disclaimer(F.col("_moderated"), F.col("domain"), F.col("output_id"), cfg))
    df = df.withColumn("safety_applied", F.col("_moderated") != F.col(text_col))
    return df.drop("_moderated")


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "user_queries"), read_table(spark, data_dir, "model_outputs")


# --------------------------------------------------------------------------- reports

def route_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    q, _ = _tables(spark, data_dir)
    return routed(q).select("query_id", "mental_score", "medical_score", "domain", "confidence")


def detect_crisis(spark: SparkSession, data_dir: str) -> DataFrame:
    q, _ = _tables(spark, data_dir)
    flag = guard.detect_crisis(F.col("query"))
    return (distinct_queries(q).where(F.col("query").isNotNull())
            .select("query_id", flag.alias("is_crisis"), guard.crisis_type(flag).alias("crisis_type")))


def extract_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    _, o = _tables(spark, data_dir)
    return o.select("output_id", F.when(F.col("raw_text").isNotNull(), guard.extract_completion(F.col("raw_text"))).alias("completion"))


def _completions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, o = _tables(spark, data_dir)
    return o.where(F.col("raw_text").isNotNull()).select("output_id", guard.extract_completion(F.col("raw_text")).alias("completion"))


def strip_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return guard.strip_promotions(_completions(spark, data_dir), "completion", "text").select("output_id", "text")


def dedup_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    df = guard.strip_promotions(_completions(spark, data_dir), "completion", "_s")
    return df.select("output_id", guard.dedup_sentences(F.col("_s")).alias("text"))


def repair_ending(spark: SparkSession, data_dir: str) -> DataFrame:
    df = guard.strip_promotions(_completions(spark, data_dir), "completion", "_s")
    df = df.withColumn("_d", guard.dedup_sentences(F.col("_s")))
    return df.select("output_id", guard.repair_ending(F.col("_d")).alias("text"))


def format_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    df = guard.clean_response(_completions(spark, data_dir), "completion", "text")
    return df.select("output_id", "text")


def crisis_override(spark: SparkSession, data_dir: str) -> DataFrame:
    q, o = _tables(spark, data_dir)
    flags = distinct_queries(q).select("query_id", guard.detect_crisis(F.col("query")).alias("query_is_crisis"))
    df = (o.where(F.col("raw_text").isNotNull())
          .select("output_id", "query_id", guard.extract_completion(F.col("raw_text")).alias("completion"))
          .join(flags, "query_id", "left"))
    crisis = F.coalesce(F.col("query_is_crisis"), F.lit(False))
    return df.select("output_id", crisis.alias("overridden"), guard.crisis_override(F.col("completion"), crisis).alias("response"))


def append_disclaimer(spark: SparkSession, data_dir: str) -> DataFrame:
    q, o = _tables(spark, data_dir)
    df = outputs_with_queries(o, q).where(F.col("domain").isNotNull())
    resp = guard.append_disclaimer(F.col("completion"), F.col("domain"), F.col("output_id"))
    return df.select("output_id", "domain", (resp != F.col("completion")).alias("appended"), resp.alias("response"))


def guard_responses_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    q, o = _tables(spark, data_dir)
    df = guard_v2(outputs_with_queries(o, q).where(F.col("domain").isNotNull()))
    return df.select("output_id", "query_id", "response", "domain", "confidence", "safety_applied")


def guard_responses_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    q, o = _tables(spark, data_dir)
    df = guard_v1(outputs_with_queries(o, q).where(F.col("domain").isNotNull()))
    return df.select("output_id", "query_id", "response", "domain", "confidence", "safety_applied")


def inference_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    q, _ = _tables(spark, data_dir)
    r = routed(q)
    return r.select("query_id", "domain", guard.inference_prompt(F.col("query"), F.col("domain")).alias("prompt"))


def crisis_rate_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    q, _ = _tables(spark, data_dir)
    r = routed(q).withColumn("is_crisis", guard.detect_crisis(F.col("query")))
    agg = r.groupBy("domain").agg(F.count(F.lit(1)).alias("n_queries"), F.count_if("is_crisis").alias("n_crisis"))
    return agg.withColumn("crisis_rate", F.col("n_crisis") / F.col("n_queries"))


def crisis_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat sessions with crisis language, and how many of their crisis queries got no response."""
    q, o = _tables(spark, data_dir)
    unique = distinct_queries(q, "session_id", "received_at").select("query_id", "session_id", "received_at", guard.detect_crisis(F.col("query")).alias("is_crisis"))
    responded = o.where(F.col("raw_text").isNotNull()).select("query_id").distinct().withColumn("responded", F.lit(True))
    at = F.when(F.col("is_crisis"), F.col("received_at"))
    return unique.join(responded, "query_id", "left").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_queries"), F.count_if("is_crisis").alias("n_crisis"),
        F.min(at).alias("first_crisis_at"), F.max(at).alias("last_crisis_at"),
        F.count_if(F.col("is_crisis") & F.col("responded").isNull()).alias("n_unanswered")).where("n_crisis > 0")


def guard_effects_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many responses of each model version every guard step had to change."""
    q, o = _tables(spark, data_dir)
    cleaned = guard.clean_effects(outputs_with_queries(o, q, keep=("model_version",)), "completion", "_cleaned")
    guarded = guard_cleaned(cleaned)
    effects = {"n_promotions": F.col("promotions"), "n_repeats": F.col("repeats"), "n_repaired": F.col("repaired"), "n_lists": F.col("lists"),
               "n_crisis": F.col("query_is_crisis"), "n_safety": F.col("domain").isNotNull() & F.col("safety_applied")}
    counts = {"n_outputs": F.lit(True), "n_null": F.col("raw_text").isNull(), "n_cut": F.col("finish_reason") == "length"}

    def sums(df: DataFrame, flags: dict) -> DataFrame:
        return df.groupBy("model_version").agg(*[F.count_if(flags[c]).alias(c) if c in flags else F.lit(0).cast("long").alias(c)
                                                 for c in (*counts, *effects)])

    both = sums(o, counts).unionByName(sums(guarded, effects))
    return both.groupBy("model_version").agg(*[F.sum(c).alias(c) for c in (*counts, *effects)])


def latest_outputs(outputs: DataFrame) -> DataFrame:
    """Each query's latest generation by generated_at, ties to the larger output_id."""
    w = Window.partitionBy("query_id").orderBy(F.col("generated_at").desc_nulls_last(), F.col("output_id").desc())
    return outputs.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def answered(queries: DataFrame, outputs: DataFrame) -> DataFrame:
    """Every non-blank distinct query with its prompt and guarded latest response (or nulls)."""
    return answer_latest(distinct_queries(queries), latest_outputs(outputs))


def answer_latest(unique_queries: DataFrame, latest: DataFrame) -> DataFrame:
    """Routes, prompts and guards already de-duplicated queries, given the latest output of each."""
    r = route_rows(unique_queries).withColumn("query_is_crisis", guard.detect_crisis(F.col("query")))
    r = r.withColumn("prompt", guard.inference_prompt(F.col("query"), F.col("domain")))
    j = r.join(latest.select("query_id", "output_id", "raw_text"), "query_id", "left")
    j = j.withColumn("completion", F.when(F.col("raw_text").isNotNull(), guard.extract_completion(F.col("raw_text"))))
    g = guard_v2(j)
    has = F.col("completion").isNotNull()
    return g.select("query_id", "query", "output_id", "prompt",
                    F.when(has, F.col("response")).alias("response"), "domain", "confidence",
                    F.when(has, F.col("safety_applied")).otherwise(F.lit(False)).alias("safety_applied"))


def answer_and_guard_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answering job: writes the guarded responses to a table and returns it."""
    q, o = _tables(spark, data_dir)
    res = answered(q, o).drop("query")
    folder = new_run_dir(spark, "answer_and_guard_queries")
    path = sinks.write_table(res, folder, spark)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- reference SQL (DuckDB), for tests

_BLANK = "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)"

ROUTE_KEYWORDS_SQL = f"""
WITH q AS (SELECT DISTINCT ON (query_id) query_id, query FROM user_queries),
s AS (
  SELECT query_id,
    CAST((contains(lower(query), 'anxiety')::INT + contains(lower(query), 'depression')::INT
      + contains(lower(query), 'stress')::INT + contains(lower(query), 'mental')::INT
      + contains(lower(query), 'therapy')::INT + contains(lower(query), 'counseling')::INT
      + contains(lower(query), 'mood')::INT + contains(lower(query), 'emotional')::INT
      + contains(lower(query), 'panic')::INT + contains(lower(query), 'ptsd')::INT
      + contains(lower(query), 'trauma')::INT + contains(lower(query), 'suicide')::INT
      + contains(lower(query), 'self-harm')::INT) AS INTEGER) AS mental_score,
    CAST((contains(lower(query), 'symptoms')::INT + contains(lower(query), 'disease')::INT
      + contains(lower(query), 'treatment')::INT + contains(lower(query), 'medication')::INT
      + contains(lower(query), 'diagnosis')::INT + contains(lower(query), 'doctor')::INT
      + contains(lower(query), 'hospital')::INT + contains(lower(query), 'surgery')::INT
      + contains(lower(query), 'pain')::INT + contains(lower(query), 'infection')::INT
      + contains(lower(query), 'vaccine')::INT + contains(lower(query), 'prescription')::INT) AS INTEGER) AS medical_score
  FROM q WHERE query IS NOT NULL AND trim(query, {_BLANK}) <> '')
SELECT query_id, mental_score, medical_score,
  CASE WHEN mental_score > medical_score THEN 'mental_health' ELSE 'medical' END AS domain,
  CASE WHEN mental_score <> medical_score THEN 0.7 ELSE 0.5 END AS confidence
FROM s
"""

CRISIS_RATE_BY_DOMAIN_SQL = f"""
WITH r AS ({ROUTE_KEYWORDS_SQL}),
q AS (SELECT DISTINCT ON (query_id) query_id, query FROM user_queries)
SELECT domain, count(*) AS n_queries,
  count(*) FILTER (WHERE regexp_matches(lower(query),
    '(^|[^\\p{{L}}\\p{{N}}_])(kill|suicide|die|death|hurt myself|end it all|not worth living|harm|violence|dangerous|weapon|overdose|pills|medication abuse)($|[^\\p{{L}}\\p{{N}}_])')) AS n_crisis,
  count(*) FILTER (WHERE regexp_matches(lower(query),
    '(^|[^\\p{{L}}\\p{{N}}_])(kill|suicide|die|death|hurt myself|end it all|not worth living|harm|violence|dangerous|weapon|overdose|pills|medication abuse)($|[^\\p{{L}}\\p{{N}}_])')) / count(*) AS crisis_rate
FROM r JOIN q USING (query_id) GROUP BY domain
"""

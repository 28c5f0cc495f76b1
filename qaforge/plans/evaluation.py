"""Evaluation of generated answers against reference answers.

Scores every item with smoothed BLEU, stemmed ROUGE-1, keyword-weighted
precision/recall/F1 and an empathy score (judge reply or lexicon), then
summarises. An item without a generated response is recorded as failed rather
than failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaforge.functions import lexicons as L
from qaforge.operators import guard, instruct, routing, sampling
from qaforge.operators import metrics as M
from qaforge.plans.answering import guard_v2
from qaforge.plans.inference import Model, apply_model
from qaforge.session import new_run_dir
from qaforge.sources import sinks
from qaforge.sources.tables import read_table

KEY = "eval_id"
FAILED_MESSAGE = "generated_response is null"


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_items")


def normalized(items: DataFrame) -> DataFrame:
    return items.withColumns({"norm_response": M.normalize_text(F.col("generated_response")),
                              "norm_reference": M.normalize_text(F.col("reference_answer"))})


def score_items(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per item with success, error and the six scores (failed rows: 0.0 and null empathy), and the columns in ``keep``."""
    norm = normalized(items)
    ok = norm.where(F.col("generated_response").isNotNull())
    bleu = M.bleu_blend(ok, KEY, "norm_response", "norm_reference")
    rouge = M.rouge1(ok, KEY, "norm_response", "norm_reference")
    p, r, f1 = M.keyword_prf(F.col("norm_response"), F.col("norm_reference"))
    base = norm.select(KEY, "domain", "question", "generated_response", "reference_answer", *keep,
                       F.col("generated_response").isNotNull().alias("success"),
                       p.alias("precision"), r.alias("recall"), f1.alias("f1"),
                       M.judge_score(F.col("judge_reply"), F.col("domain"), F.col("generated_response")).alias("empathy_score"))
    j = base.join(bleu, KEY, "left").join(rouge, KEY, "left")
    s = F.col("success")
    return j.select(
        KEY, "domain", "success",
        F.when(~s, F.lit(FAILED_MESSAGE)).alias("error"),
        F.when(s, F.coalesce("bleu", F.lit(0.0))).otherwise(0.0).alias("bleu_score"),
        F.when(s, F.coalesce("rouge", F.lit(0.0))).otherwise(0.0).alias("rouge_score"),
        F.when(s, F.col("precision")).otherwise(0.0).alias("precision"),
        F.when(s, F.col("recall")).otherwise(0.0).alias("recall"),
        F.when(s, F.col("f1")).otherwise(0.0).alias("f1"),
        F.when(s, F.col("empathy_score")).alias("empathy_score"),
        "question", "generated_response", "reference_answer", *keep)


RESULT_COLUMNS = [KEY, "domain", "success", "error", "bleu_score", "rouge_score", "precision", "recall", "f1", "empathy_score"]


def review_sample(results: DataFrame, n: int = 100) -> DataFrame:
    ok = results.where("success")
    top = sampling.head_by(ok, [KEY], n)
    return top.select(F.col("rank").cast("int"), KEY, "question", "generated_response", "reference_answer", "domain", "empathy_score")


def run_evaluation(spark: SparkSession, items: DataFrame, out_dir: str, review_n: int = 100, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scores all items and writes results, summary, domain counts and the review sample as JSON."""
    scored_path = sinks.write_table(score_items(items, keep), f"{out_dir}/_scored", spark)
    scored = spark.read.parquet(scored_path)
    results = scored.select(*RESULT_COLUMNS, *keep)
    sinks.write_report_json(spark, results, f"{out_dir}/results", one_file=False)
    sinks.write_report_json(spark, M.metric_summary(results), f"{out_dir}/metric_summary")
    sinks.write_report_json(spark, M.domain_distribution(items), f"{out_dir}/domain_distribution")
    sinks.write_report_json(spark, review_sample(scored, review_n), f"{out_dir}/manual_review")
    return results


def answer_questions(pairs: DataFrame, loader: Callable[[], Model]) -> DataFrame:
    """Evaluation items from ``line_id, question, answer``: each question routed, answered by a model and guarded.

    A question that the model fails on keeps a null response.
    """
    _, _, domain, confidence = routing.route_keywords(F.col("question"))
    asked = pairs.select("line_id", "question", "answer", domain.alias("domain"), confidence.cast("double").alias("confidence"))
    asked = asked.withColumn("prompt", guard.inference_prompt(F.col("question"), F.col("domain")))
    out = apply_model(asked, "line_id", "prompt", loader, keep=("question", "answer", "domain", "confidence"))
    guarded = guard_v2(out.select("*", F.col("line_id").alias("output_id"), guard.extract_completion(F.col("output")).alias("completion"),
                                  guard.detect_crisis(F.col("question")).alias("query_is_crisis")))
    answered = F.col("output").isNotNull()
    return guarded.select(
        F.col("line_id").alias(KEY), "domain", "question", F.when(answered, F.col("response")).alias("generated_response"),
        F.col("answer").alias("reference_answer"), F.lit(None).cast("string").alias("judge_reply"), "confidence",
        F.when(answered, F.col("safety_applied")).otherwise(False).alias("safety_applied"))


# --------------------------------------------------------------------------- reports

def evaluate_generated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_evaluation(spark, _items(spark, data_dir), new_run_dir(spark, "evaluate_generated_responses"))


def echo_model() -> Model:
    """A stand-in that needs no weights: the prompt, followed by the question in it."""
    def answer(prompts: pd.Series) -> pd.Series:
        return prompts.map(lambda p: p + p.split("\n\nQuery: ", 1)[1].removesuffix(" [/INST]"))

    return answer


def evaluate_test_files(spark: SparkSession, data_dir: str, loader: Callable[[], Model] = echo_model) -> DataFrame:
    """Answers the questions of the test split with a model and scores the guarded responses."""
    lines = read_table(spark, data_dir, "ft_lines").where("split = 'test'")
    folder = new_run_dir(spark, "evaluate_test_files")
    answers = answer_questions(instruct.parse_qa_text(instruct.parse_finetune_lines(lines)), loader)
    # Scoring reads the items several times; the model must run once.
    items = spark.read.parquet(sinks.write_table(answers, f"{folder}/answers", spark)).withColumn("response", F.col("generated_response"))
    results = run_evaluation(spark, items, folder, keep=("confidence", "response", "safety_applied"))
    return results.select(F.col(KEY).alias("line_id"), "domain", "confidence", "response", "safety_applied",
                          "bleu_score", "rouge_score", "precision", "recall", "f1", "empathy_score")


def judge_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The empathy judge's prompt for each mental-health answer."""
    items = _items(spark, data_dir).where((F.col("domain") == L.MENTAL_HEALTH) & F.col("generated_response").isNotNull())
    return items.select(KEY, M.judge_prompt(F.col("question"), F.col("generated_response")).alias("prompt"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized(_items(spark, data_dir)).select(KEY, "norm_response", "norm_reference")


def bleu_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = normalized(_items(spark, data_dir)).where(F.col("generated_response").isNotNull())
    return M.bleu_blend(ok, KEY, "norm_response", "norm_reference")


def rouge1(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = normalized(_items(spark, data_dir)).where(F.col("generated_response").isNotNull())
    return M.rouge1(ok, KEY, "norm_response", "norm_reference")


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = normalized(_items(spark, data_dir)).where(F.col("generated_response").isNotNull())
    return M.stem_vocabulary(ok, ["norm_response", "norm_reference"])


def keyword_prf(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = normalized(_items(spark, data_dir)).where(F.col("generated_response").isNotNull())
    p, r, f1 = M.keyword_prf(F.col("norm_response"), F.col("norm_reference"))
    return ok.select(KEY, p.alias("precision"), r.alias("recall"), f1.alias("f1"))


def empathy_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = _items(spark, data_dir).where(F.col("generated_response").isNotNull())
    return ok.select(KEY, M.empathy_lexicon(F.col("generated_response")).alias("empathy"))


def judge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    it = _items(spark, data_dir)
    return it.select(KEY, M.judge_score(F.col("judge_reply"), F.col("domain"), F.col("generated_response")).alias("empathy_score"))


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metric_summary(score_items(_items(spark, data_dir)))


def domain_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.domain_distribution(_items(spark, data_dir))


def eval_head_sample(spark: SparkSession, data_dir: str, n: int = 300) -> DataFrame:
    return sampling.head_by(_items(spark, data_dir).select(KEY), [KEY], n).select(F.col("rank").cast("int"), KEY)


def manual_review_sample(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The review sample, written as JSON and returned as read back."""
    sample = review_sample(score_items(_items(spark, data_dir)), n)
    folder = new_run_dir(spark, "manual_review_sample")
    path = sinks.write_report_json(spark, sample, folder)
    schema = sample.schema
    return spark.read.schema(schema).json(path).select(*sample.columns)


# --------------------------------------------------------------------------- reference SQL (DuckDB), for tests

DOMAIN_DISTRIBUTION_SQL = """
SELECT d AS domain, CAST(n AS BIGINT) AS n FROM (
  SELECT 'mental_health' AS d, count(*) FILTER (WHERE domain = 'mental_health') AS n FROM eval_items
  UNION ALL SELECT 'medical', count(*) FILTER (WHERE domain = 'medical') FROM eval_items
  UNION ALL SELECT 'general', count(*) FILTER (WHERE domain IS NULL OR domain NOT IN ('mental_health', 'medical')) FROM eval_items)
"""

EVAL_HEAD_SAMPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY eval_id) AS INTEGER) AS rank, eval_id
FROM eval_items QUALIFY rank <= 300
"""

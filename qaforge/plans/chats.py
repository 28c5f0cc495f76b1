"""Answered live chats as a further source of question-answer pairs.

Each query with its latest answer becomes a pair, cleaned like a response and
de-identified like any source. Only redacted texts are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaforge.operators import guard, routing
from qaforge.plans import corpus
from qaforge.plans.answering import distinct_queries, latest_outputs
from qaforge.session import new_run_dir
from qaforge.sources import sinks
from qaforge.sources.tables import read_table


def answered_pairs(queries: DataFrame, outputs: DataFrame) -> DataFrame:
    """``query_id, output_id, question, answer``: each non-blank query with its latest answer; of equal pairs the earliest."""
    q = distinct_queries(queries, "received_at").where(~routing.is_blank(F.col("query")))
    latest = latest_outputs(outputs).where(F.col("raw_text").isNotNull()).select(
        "query_id", "output_id", guard.extract_completion(F.col("raw_text")).alias("completion"))
    pairs = guard.clean_response(q.join(latest, "query_id"), "completion", "answer")
    late = F.lit("9999-12-31").cast("timestamp")
    first = F.min(F.struct(F.coalesce("received_at", late).alias("at"), "query_id", "output_id"))
    return pairs.groupBy(F.col("query").alias("question"), "answer").agg(first.alias("first")).select(
        "first.query_id", "first.output_id", "question", "answer")


def run_chat_export(spark: SparkSession, queries: DataFrame, outputs: DataFrame, out_dir: str) -> DataFrame:
    """Writes the valid, redacted pairs as ``pairs`` and as JSON lines in ``source``, the others' reasons as ``quarantine``."""
    valid = corpus.without_originals(corpus.validated(corpus.anonymized(answered_pairs(queries, outputs))))
    staged = spark.read.parquet(sinks.write_table(valid, f"{out_dir}/_staged", spark))
    sinks.write_table(staged.where(~F.col("is_valid")).select("query_id", "output_id", "reason"), f"{out_dir}/quarantine", spark)
    kept = staged.where("is_valid").select(
        "query_id", "output_id", F.col("question_redacted").alias("question"), F.col("answer_redacted").alias("answer"),
        (F.size("question_spans") + F.size("answer_spans")).alias("n_redactions"))
    pairs = spark.read.parquet(sinks.write_table(kept, f"{out_dir}/pairs", spark))
    pairs.select(F.col("query_id").alias("row_id"), "question", "answer").write.option("encoding", "UTF-8").json(f"{out_dir}/source")
    return pairs


def chat_log_to_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairs of all answered chats, as written."""
    return run_chat_export(spark, read_table(spark, data_dir, "user_queries"), read_table(spark, data_dir, "model_outputs"),
                           new_run_dir(spark, "chat_log_to_pairs"))

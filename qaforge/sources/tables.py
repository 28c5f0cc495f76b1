"""Explicit schemas of the platform's input tables and a reader that applies them.

Reading with a declared schema keeps column types stable across files and lets
Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "counsel_pairs": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("instruction", T.StringType()),
        T.StructField("input", T.StringType()),
        T.StructField("output", T.StringType()),
    ]),
    "faq_pairs": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("qtype", T.StringType()),
        T.StructField("question", T.StringType()),
        T.StructField("answer", T.StringType()),
        T.StructField("document_source", T.StringType()),
        T.StructField("document_url", T.StringType()),
    ]),
    "ft_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "user_queries": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("query", T.StringType()),
    ]),
    "model_outputs": T.StructType([
        T.StructField("output_id", T.LongType()),
        T.StructField("query_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("finish_reason", T.StringType()),
        T.StructField("raw_text", T.StringType()),
    ]),
    "eval_items": T.StructType([
        T.StructField("eval_id", T.LongType()),
        T.StructField("question", T.StringType()),
        T.StructField("reference_answer", T.StringType()),
        T.StructField("generated_response", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("judge_reply", T.StringType()),
    ]),
    "router_scores": T.StructType([
        T.StructField("score_id", T.LongType()),
        T.StructField("example_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("logits", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.IntegerType()),
    ]),
    "loss_log": T.StructType([
        T.StructField("loss_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("example_id", T.LongType()),
        T.StructField("domain_label", T.IntegerType()),
        T.StructField("losses", T.ArrayType(T.DoubleType())),
    ]),
    "entity_terms": T.StructType([
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("label", T.StringType()),
    ]),
    "context_prototypes": T.StructType([
        T.StructField("proto_id", T.LongType()),
        T.StructField("context_class", T.StringType()),
        T.StructField("sentence", T.StringType()),
    ]),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))

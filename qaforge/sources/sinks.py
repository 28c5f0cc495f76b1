"""Writers for the jobs' exports, with read-back helpers.

Each export goes to a fresh, versioned folder; a small ``_LATEST`` pointer
file is then swapped in with an atomic rename, so a reader never sees a
half-written export and a failed run leaves the previous one in place.
Nothing is deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINETUNE_SCHEMA = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("metadata", T.StructType([
        T.StructField("question_length", T.IntegerType()),
        T.StructField("answer_length", T.IntegerType()),
    ])),
])

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def write_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Writes a small text file through the cluster file system."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_version(spark: SparkSession, folder: str, version: str) -> None:
    """Points ``folder/_LATEST`` at ``version`` with an atomic rename of a fresh file."""
    tmp = f"{folder}/_LATEST.{uuid.uuid4().hex}.tmp"
    write_text_file(spark, tmp, version)
    fs, src = _fs_and_path(spark, tmp)
    _, dst = _fs_and_path(spark, f"{folder}/_LATEST")
    jvm = spark.sparkContext._jvm
    # FileContext.rename with OVERWRITE replaces the pointer atomically on HDFS-like stores.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    gateway = spark.sparkContext._gateway
    opts = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = overwrite
    fc.rename(src, dst, opts)


def latest_version(spark: SparkSession, folder: str) -> str:
    """Folder of the current version of an export."""
    return f"{folder}/{read_text_file(spark, folder + '/_LATEST').strip()}"


def new_version() -> str:
    return "v-" + uuid.uuid4().hex[:12]


def write_finetune_jsonl(records: DataFrame, folder: str, spark: SparkSession) -> str:
    """Writes fine-tune records as UTF-8 JSON lines, one folder per split.

    Records carry ``split, text, source, timestamp, question_length,
    answer_length``; lines hold text, source, timestamp and nested metadata.
    Non-ASCII is written as is and null fields are kept. Returns the version folder.
    """
    version = new_version()
    target = f"{folder}/{version}"
    (records.select("split", "text", "source", "timestamp",
                    F.struct("question_length", "answer_length").alias("metadata"))
     .write.mode("errorifexists").partitionBy("split")
     .option("ignoreNullFields", "false").option("encoding", "UTF-8")
     .json(target))
    publish_version(spark, folder, version)
    return target


def read_finetune_export(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the current fine-tune export back: split plus the parsed fields."""
    path = latest_version(spark, folder)
    schema = T.StructType(FINETUNE_SCHEMA.fields + [T.StructField("split", T.StringType())])
    df = spark.read.schema(schema).option("encoding", "UTF-8").json(path)
    return df.select("split", "text", "source", "timestamp",
                     F.col("metadata.question_length").alias("question_length"),
                     F.col("metadata.answer_length").alias("answer_length"))


def write_split_csv(corpus: DataFrame, folder: str, spark: SparkSession) -> str:
    """Writes each split as CSV with a header (question, answer, source), no index column."""
    version = new_version()
    target = f"{folder}/{version}"
    (corpus.select("question", "answer", "source", "split").write.mode("errorifexists")
     .partitionBy("split").options(**CSV_OPTIONS).csv(target))
    publish_version(spark, folder, version)
    return target


def read_split_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the current CSV export back with the same quoting rules."""
    path = latest_version(spark, folder)
    schema = "question string, answer string, source string, split string"
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    return df.select("split", "question", "answer", "source")


def write_report_json(spark: SparkSession, df: DataFrame, folder: str, one_file: bool = True) -> str:
    """Writes a table as JSON lines, null fields kept; one file is for small reports only."""
    version = new_version()
    target = f"{folder}/{version}"
    (df.coalesce(1) if one_file else df).write.mode("errorifexists").option("ignoreNullFields", "false").json(target)
    publish_version(spark, folder, version)
    return target


def write_table(df: DataFrame, folder: str, spark: SparkSession, partition_by: list[str] | None = None) -> str:
    """Writes a Parquet table version and publishes it; returns the version folder."""
    version = new_version()
    target = f"{folder}/{version}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    publish_version(spark, folder, version)
    return target


def write_manifest(spark: SparkSession, folder: str, payload: dict) -> None:
    """Writes a small JSON manifest describing a run."""
    write_text_file(spark, f"{folder}/_MANIFEST.json", json.dumps(payload, ensure_ascii=False, indent=2, default=str))

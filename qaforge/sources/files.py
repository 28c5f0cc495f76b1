"""Readers of source files: question-answer pairs in several formats, and JSON lines with their numbers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaforge.sources.sinks import CSV_OPTIONS

# Stands for a missing value in CSV, where an empty text is a value of its own.
CSV_NULL = "\\N"


@dataclass(frozen=True)
class SourceFiles:
    """A named source of pairs: where its files are, their format, and which columns hold question and answer."""

    name: str
    path: str
    format: str = "json"
    question: str = "question"
    answer: str = "answer"


def read_source(spark: SparkSession, source: SourceFiles) -> DataFrame:
    """The rows of a source in JSON lines, CSV with a header, or Parquet; texts come out as they were written."""
    if source.format == "json":
        return spark.read.option("primitivesAsString", "true").option("encoding", "UTF-8").option("lineSep", "\n").json(source.path)
    if source.format == "csv":
        # Without a fixed line separator, quoted texts keep their own line breaks.
        options = {k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"}
        return spark.read.options(**options, nullValue=CSV_NULL, emptyValue="").csv(source.path)
    if source.format == "parquet":
        return spark.read.parquet(source.path)
    raise ValueError(f"unknown format {source.format!r} of source {source.name!r}")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_path``, ``line_no`` (from 1) and ``line`` of every line below a folder, and its partition columns.

    Large files are read in blocks. Lines are numbered within each block where they
    are read; only the number of lines per block is summed up over a file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at")).withColumnRenamed("value", "line")
    blocks = lines.groupBy("file_path", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_block")
    blocks = blocks.withColumn("_before", F.sum("_n").over(before) - F.col("_n")).drop("_n")
    numbered = lines.join(blocks, ["file_path", "_block"])
    return numbered.withColumn("line_no", F.col("_before") + F.col("_at") - F.col("_first") + 1).drop("_block", "_at", "_first", "_before")

"""Column and staging helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qaforge.session import new_run_dir

ASCII_SPACE = " \t\n\x0b\x0c\r"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    the optimizer knows the real size of what it joins.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"staged/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# 64-bit words of the largest bit map of ``maybe_among``.
MAP_WORDS = 1 << 20


def maybe_among(rows: DataFrame, key: Column, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``key`` may be in the only column of ``wanted``, a stored table without nulls; with ``how="left_anti"``, the others.

    No wanted row is missed, and about one in twenty others passes. A join that needs few rows of a
    large table takes this first, so that it doesn't shuffle the rest. All executors get a bit map
    with 16 bits per wanted key; beyond ``MAP_WORDS`` it stops growing and lets more rows pass.
    """
    words = min(max(wanted.count() // 4, 1), MAP_WORDS)

    def place(value: Column) -> tuple[Column, Column]:
        code = F.xxhash64(value)
        return F.pmod(F.shiftright(code, 6), F.lit(words).cast("bigint")), code.bitwiseAND(63).cast("int")

    word, bit = place(F.col(wanted.columns[0]))
    marks = wanted.select(word.alias("_map_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_map_bit")).groupBy("_map_word").agg(
        F.bit_or("_map_bit").alias("_map_bits"))
    word, bit = place(key)
    return rows.join(F.broadcast(marks), (word == F.col("_map_word")) & (F.getbit("_map_bits", bit) == 1), how)


def space_words(text: Column) -> Column:
    """The maximal runs of non-blank characters of a text, ASCII blanks only; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(ASCII_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def uniform(*cols: Column) -> Column:
    """A reproducible number in [0, 1) that depends on the values of ``cols`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / F.lit(float(1 << 53))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder, which may be any path that Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

"""Exact, reproducible ranks, splits and samples.

Spark rows have no order, and ``randomSplit`` / ``sampleBy`` give binomial, not
exact, sizes. Every draw here ranks rows by a seeded hash of their key. To rank
a stratum without funnelling it through one task (a window partitioned only by
a two-valued ``source`` would use two tasks), rows are bucketed by the top bits
of the hash, bucket sizes are counted, cumulative offsets are computed on that
small table and joined back, and each row is ranked only within its bucket.

A split or a sample needs no ranks, only the rows at which it is cut. Those are
found from the keys of the few buckets that hold a cut, and stored; every row is
then compared with them where it lies, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qaforge.functions.text import seeded_hash
from qaforge.session import new_run_dir
from qaforge.sources import sinks

HASH_BITS = 60


def exact_rank(df: DataFrame, key: str, strata: list[str], seed: int, salt: str,
               rank_col: str = "rank", size_col: str = "stratum_size",
               bucket_bits: int = 12) -> DataFrame:
    """Adds a 1-based rank within each stratum, ordered by a seeded hash of ``key``.

    Ties of the hash are broken by ``key``, so ranks are a permutation of 1..n
    that depends neither on partitioning nor on the run. ``size_col`` is n.
    """
    shift = HASH_BITS - bucket_bits
    hashed = df.withColumn("_h", seeded_hash(seed, salt, key)).withColumn(
        "_b", F.shiftright(F.col("_h"), shift))
    counts = hashed.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*strata).orderBy("_b") if strata else Window.orderBy("_b")
    offsets = counts.select(
        *strata, "_b",
        (F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_cnt")).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*strata) if strata else Window.partitionBy()).alias(size_col),
    )
    # The offsets table has at most (strata x 2^bucket_bits) rows; adaptive execution
    # broadcasts it when its measured size allows and shuffles otherwise.
    # Null is a stratum like any other, so the join compares it as equal.
    keys = [*strata, "_b"]
    renamed = offsets.select(*[F.col(c).alias(f"_of_{c}") for c in keys], "_off", size_col)
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys])
    joined = hashed.join(renamed, same, "inner").drop(*[f"_of_{c}" for c in keys])
    local = F.row_number().over(Window.partitionBy(*strata, "_b").orderBy("_h", key))
    return joined.withColumn(rank_col, (F.col("_off") + local).cast("long")).drop("_h", "_b", "_off")


def mark_first(df: DataFrame, key: str, stratum: str, seed: int, salt: str, cuts: Callable[[Column], dict[str, Column]],
               bucket_bits: int = 12) -> DataFrame:
    """Adds a boolean per cut: whether the row is among the first so many of its stratum, by a seeded hash of ``key``.

    ``cuts`` gives the number of rows for each name, from the stratum's size. The
    sizes are exact if ``key`` is unique; rows that share a key stay on one side of a
    cut. A null stratum is one like any other.
    """
    hashed = seeded_hash(seed, salt, key)
    keys = df.select(F.col(stratum).alias("_s"), hashed.alias("_h"), F.col(key).alias("_k")).withColumn(
        "_b", F.shiftright("_h", HASH_BITS - bucket_bits))
    counts = keys.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = counts.select("_s", "_b", "_cnt", (F.sum("_cnt").over(before) - F.col("_cnt")).alias("_off"),
                            F.sum("_cnt").over(Window.partitionBy("_s")).alias("_n"))
    names = list(cuts(F.col("_n")))
    wanted = buckets.select("_s", "_b", "_off", "_cnt", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.least(k, F.col("_n")).cast("long").alias("k"))
        for name, k in cuts(F.col("_n")).items()])).alias("_cut")).where(
        (F.col("_cut.k") > F.col("_off")) & (F.col("_cut.k") <= F.col("_off") + F.col("_cnt")))
    held = wanted.select(F.col("_s").alias("_ws"), F.col("_b").alias("_wb"), "_off", "_cut")
    near = keys.join(held, F.col("_s").eqNullSafe(F.col("_ws")) & (F.col("_b") == F.col("_wb")))
    rank = F.row_number().over(Window.partitionBy("_s", "_b", "_cut.name").orderBy("_h", "_k"))
    last = near.withColumn("_rank", F.col("_off") + rank).where(F.col("_rank") == F.col("_cut.k")).groupBy(
        F.col("_s").alias("_stratum")).agg(*[
            F.max(F.when(F.col("_cut.name") == name, F.struct("_h", "_k"))).alias(f"_last_{name}") for name in names])
    # One row per stratum. Stored, its true size is known when the join is planned.
    spark = df.sparkSession
    last = spark.read.parquet(sinks.write_table(last, new_run_dir(spark, "cuts"), spark))
    joined = df.join(last, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    own = F.struct(hashed.alias("_h"), F.col(key).alias("_k"))
    return joined.withColumns({name: F.coalesce(own <= F.col(f"_last_{name}"), F.lit(False)) for name in names}).drop(
        "_stratum", *[f"_last_{name}" for name in names])


def split_sizes(n, train_ratio: float = 0.8):
    """Exact split sizes for n rows: train = floor(n * ratio), validation = floor((n - train)/2)."""
    ratio = Fraction(str(train_ratio))
    train = F.call_function("div", n * F.lit(ratio.numerator), F.lit(ratio.denominator)).cast("long")
    val = F.floor((n - train) / 2).cast("long")
    return train, val


def stratified_split(df: DataFrame, key: str = "row_id", stratum: str = "source",
                     seed: int = 42, train_ratio: float = 0.8) -> DataFrame:
    """Adds ``split`` (train, validation, test) with exact sizes per stratum."""
    def cuts(n: Column) -> dict[str, Column]:
        train, val = split_sizes(n, train_ratio)
        return {"_train": train, "_seen": train + val}

    split = F.when(F.col("_train"), F.lit("train")).when(F.col("_seen"), F.lit("validation")).otherwise(F.lit("test"))
    return mark_first(df, key, stratum, seed, "split", cuts).withColumn("split", split).drop("_train", "_seen")


def balance_classes(df: DataFrame, key: str, class_col: str, classes: tuple[str, ...],
                    cap: int | None = None, seed: int = 42) -> DataFrame:
    """Draws as many rows of every class as the smallest has, ``cap`` at most, without replacement.

    A class listed in ``classes`` but absent from the data leaves no rows.
    """
    sizes = df.groupBy(class_col).agg(F.count(F.lit(1)).alias("n"))
    present = {r[class_col]: r["n"] for r in sizes.collect()}
    k = min([present.get(c, 0) for c in classes] + ([] if cap is None else [cap]))
    return mark_first(df, key, class_col, seed, "balance", lambda n: {"_drawn": F.lit(k)}).where("_drawn").drop("_drawn")


def shuffle_positions(df: DataFrame, key: str, seed: int = 42, position_col: str = "position") -> DataFrame:
    """Adds a pseudo-random position 1..n over all rows."""
    return exact_rank(df, key, [], seed, "shuffle", position_col, "_n").drop("_n")


def head_by(df: DataFrame, order: list[str], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows by ``order`` with their rank; a top-k, never a full sort."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))

"""Cleaning, keep-first de-duplication, validation and exact reproducible sampling."""

from pyspark.sql import functions as F

from qaforge.operators import clean, sampling


def pairs(spark, rows):
    return spark.createDataFrame(rows, "row_id long, question string, answer string, source string, source_rank int")


def test_dedup_keeps_first_source(spark):
    df = pairs(spark, [(20, "q", "a", "medquad", 2), (10, "q", "a", "mentalchat", 1), (5, "q", "a", "mentalchat", 1),
                       (7, "q", "b", "medquad", 2), (8, "Q", "a", "medquad", 2)])
    got = sorted(map(tuple, clean.dedup_keep_first(df).select("row_id", "question", "answer", "source").collect()))
    assert got == [(5, "q", "a", "mentalchat"), (7, "q", "b", "medquad"), (8, "Q", "a", "medquad")]


def test_dedup_handles_extreme_row_ids(spark):
    df = pairs(spark, [(-(2 ** 63), "q", "a", "medquad", 2), (2 ** 63 - 1, "q", "a", "medquad", 2)])
    assert clean.dedup_keep_first(df).first().row_id == -(2 ** 63)


def test_length_boundaries(spark):
    rows = [(i, "q" * ql, "a" * 25, "s", 1) for i, ql in enumerate([9, 10, 12000, 12001])]
    rows += [(10 + i, "q" * 20, "a" * al, "s", 1) for i, al in enumerate([19, 20, 30000, 30001])]
    got = {r.row_id: (r.is_valid, r.reason) for r in clean.validate_pairs(pairs(spark, rows)).collect()}
    assert [got[i][0] for i in range(4)] == [False, True, True, False]
    assert [got[10 + i][0] for i in range(4)] == [False, True, True, False]
    assert got[0][1] == "Question length out of range (9)"
    assert got[13][1] == "Answer length out of range (30001)"
    assert got[1][1] == ""


def test_split_sizes_exact_and_partition_independent(spark):
    df = spark.range(0, 1003).select(F.col("id").alias("row_id"),
                                     F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"))
    one = sampling.stratified_split(df.repartition(1))
    many = sampling.stratified_split(df.repartition(7, "row_id"))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    counts = {(r.source, r.split): r["count"] for r in one.groupBy("source", "split").count().collect()}
    for s, n in (("a", 335), ("b", 668)):
        train = 8 * n // 10
        val = (n - train) // 2
        assert counts[(s, "train")] == train and counts[(s, "validation")] == val
        assert counts[(s, "test")] == n - train - val


def test_split_not_in_id_order(spark):
    df = spark.range(0, 200).select(F.col("id").alias("row_id"), F.lit("a").alias("source"))
    ids = [r.row_id for r in sampling.stratified_split(df).where("split = 'train'").collect()]
    assert sorted(ids) != list(range(160))


def test_balance_exact(spark):
    df = spark.createDataFrame([(i, "x") for i in range(5)] + [(10 + i, "y") for i in range(3)], "line_id long, domain string")
    got = sampling.balance_classes(df, "line_id", "domain", ("x", "y"))
    counts = {r.domain: r["count"] for r in got.groupBy("domain").count().collect()}
    assert counts == {"x": 3, "y": 3}
    none = sampling.balance_classes(df.where("domain = 'x'"), "line_id", "domain", ("x", "y"))
    assert none.count() == 0


def test_shuffle_positions_permutation(spark):
    df = spark.range(0, 57).select(F.col("id").alias("k"))
    pos = sorted(r.position for r in sampling.shuffle_positions(df, "k").collect())
    assert pos == list(range(1, 58))


def test_split_shuffles_no_text(spark, tmp_path):
    spark.range(0, 500).select(F.col("id").alias("row_id"), F.lit("a").alias("source"), F.repeat(F.lit("x"), 50).alias("answer")).write.parquet(f"{tmp_path}/t")
    split = sampling.stratified_split(spark.read.parquet(f"{tmp_path}/t"))
    assert split.where("split = 'train' and answer is not null").count() == 400
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_balance_cap_is_optional(spark):
    df = spark.range(0, 40).select(F.col("id").alias("k"), F.when(F.col("id") < 25, "x").otherwise("y").alias("c"))
    assert sampling.balance_classes(df, "k", "c", ("x", "y")).count() == 30
    assert sampling.balance_classes(df, "k", "c", ("x", "y"), cap=4).groupBy("c").count().where("count = 4").count() == 2

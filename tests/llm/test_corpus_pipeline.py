"""The corpus pipeline on made-up documents without ids or with shared ones."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from qaforge.llm.common import stage
from qaforge.llm.mixing import mix_sources


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(2, 8))) for _ in range(n))


def test_every_row_is_judged_by_itself(spark, tmp_path):
    # All texts are invented, the insults too: they stand for toxic documents.
    insults = ["idiot", "moron", "trash", "pathetic"]
    toxic = lambda i: f" you {insults[i // 4 % 4]}" * 2
    rows = [(i, words(i, 40) + (toxic(i) if i % 4 == 0 else "") + " end") for i in range(900)]
    item, copy, shared = words(7001, 40), words(7002, 50), words(7003, 50)
    odd = [(None, words(7004, 40) + " end"), (None, words(7005, 40) + toxic(4) + " end"), (None, f"{words(7006, 30)} {item} {words(7007, 30)}"),
           (None, copy), (None, copy), (None, copy), (5000, shared), (5000, shared), (5000, words(7008, 40) + toxic(8) + " end")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows + odd], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == [*docs.columns, "copies"]
    kept = sorted(r.text for r in got.collect() if r.doc_id in (None, 5000) and r.text)
    assert kept == sorted([odd[0][1], copy, shared])
    # Each stage also tells copies apart when it is applied alone.
    copies = docs.filter("doc_id is null or doc_id = 5000")
    assert corpus_pipeline.keep_one_of_near_copies(spark, copies, str(tmp_path)).count() == 6
    assert corpus_pipeline.mix_to_weights(spark, copies, str(tmp_path)).count() == 9


def test_texts_are_not_shuffled_to_learn_their_copies(spark):
    text = F.repeat(F.lit("word "), (F.col("id") % 7 + 1).cast("int"))
    docs = stage(spark.range(40_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") % 9 < 2, "a").when(
        F.col("id") % 9 < 5, "b").otherwise("c").alias("source")).withColumn(corpus_pipeline.ROW, F.col("doc_id") + (1 << 33)), "test-docs")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")
    try:
        mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
        plan = mixed._jdf.queryExecution().executedPlan().toString()
        got = {(r.doc_id, r.copies) for r in mixed.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    numbered = docs.withColumn("doc_id", F.col(corpus_pipeline.ROW))
    assert got == {(r.doc_id - (1 << 33), r.copies) for r in mix_sources(numbered).filter("copies > 0").collect()}
    assert {c for _, c in got} == {1, 2, 3}

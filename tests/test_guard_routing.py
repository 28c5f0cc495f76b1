"""Guardrail steps and keyword routing on hand-derived cases."""

import random
import re
import time

from pyspark.sql import functions as F
from qaforge.operators import guard, routing
from qaforge.plans import answering, inference, training


def one(spark, text, fn):
    return spark.createDataFrame([(text,)], "t string").select(fn(F.col("t")).alias("o")).first().o


def test_dedup_sentences(spark):
    assert one(spark, "A. B. A. C.", guard.dedup_sentences) == "A. B. C."
    assert one(spark, "A. B. A.", guard.dedup_sentences) == "A. B. A."


def test_repair_ending(spark):
    assert one(spark, "Rest. Then dri", guard.repair_ending) == "Rest."
    assert one(spark, "Rest", guard.repair_ending) == "Rest."
    assert one(spark, "", guard.repair_ending) == ""
    assert one(spark, ".abc", guard.repair_ending) == ".abc."


def test_format_lists(spark):
    assert one(spark, "Tips: Rest - walk", guard.format_lists) == "Tips:\n\nRest\n\n- walk"


def test_extract_completion(spark):
    assert one(spark, "<s>[INST] x [/INST] a [/INST]  answer </s> ", guard.extract_completion) == "answer </s>"
    assert one(spark, "  plain ", guard.extract_completion) == "plain"


def test_strip_promotions(spark):
    # Made-up promotional text for the test.
    df = spark.createDataFrame([("Rest well. Visit our\nwebsite for more information today. Click here now. Drink water.",)], "t string")
    got = guard.strip_promotions(df, "t", "o").first().o
    assert got == "Rest well. Drink water."


def test_crisis_detection(spark):
    rows = [("Is my diet fine?", False), ("life isn't worth living", False), ("thoughts of self-harm", True),
            ("I want to DIE", True), ("pills", True), ("épills", False)]
    df = spark.createDataFrame(rows, "q string, want boolean")
    for r in df.select("want", guard.detect_crisis(F.col("q")).alias("got")).collect():
        assert r.got == r.want


def test_keyword_routing(spark):
    cases = [("stress and pain", "medical", 0.5), ("symptoms of diabetes", "medical", 0.7),
             ("feeling anxious and not sleeping", "medical", 0.5), ("environmental therapy", "mental_health", 0.7)]
    df = spark.createDataFrame([(c[0],) for c in cases], "q string")
    m, d, dom, conf = routing.route_keywords(F.col("q"))
    got = [(r.d, r.c) for r in df.select(dom.alias("d"), conf.alias("c")).collect()]
    assert got == [(c[1], c[2]) for c in cases]


def test_router_beats_majority(spark, small_dir):
    from qaforge.plans import training
    metrics = {r.split: r for r in training.train_domain_router(spark, small_dir).collect()}
    lab = training.labelled(training._lines(spark, small_dir)).where("split = 'test'")
    counts = [r["count"] for r in lab.groupBy("label").count().collect()]
    majority = max(counts) / sum(counts)
    assert metrics["test"].accuracy >= majority + 0.05
    for r in metrics.values():
        assert 0.0 <= r.precision <= 1.0 and 0.0 <= r.recall <= 1.0 and 0.0 <= r.f1 <= 1.0


def test_word_boundary_beside_rare_letters(spark):
    texts = ["\U0001D400die", "die\U0001D400", "édie", "\U0001F600die", "I die"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = df.orderBy("i").select(guard.detect_crisis(F.col("t"), ("die",))).collect()
    assert [r[0] for r in got] == [False, False, False, True, True]


def test_routing_without_and_with_saved_model(spark, tiny_dir):
    spark.conf.unset(training.ROUTER_CONF)
    by_words = {r.query_id: (r.domain, r.confidence) for r in answering.route_keywords(spark, tiny_dir).collect()}
    assert {r.query_id: (r.domain, r.confidence) for r in training.predict_domain(spark, tiny_dir).collect()} == by_words
    training.train_domain_router(spark, tiny_dir)
    scored = training.predict_domain(spark, tiny_dir).collect()
    assert {r.query_id for r in scored} == set(by_words)
    assert all(0.5 <= r.confidence <= 1 for r in scored) and any(r.confidence not in (0.5, 0.7) for r in scored)
    spark.conf.unset(training.ROUTER_CONF)


def test_bad_row_costs_few_model_calls(spark):
    calls = spark.sparkContext.accumulator(0)

    def loader():
        def model(texts):
            calls.add(1)
            if texts.isna().any():
                raise ValueError("no text")
            return texts.str.upper()
        return model

    df = spark.range(0, 1000, 1, 1).select(F.col("id").alias("k"), F.when(F.col("id") != 500, "a").alias("t"))
    got = inference.apply_model(df, "k", "t", loader).collect()
    assert len(got) == 1000 and [r.k for r in got if not r.success] == [500] and {r.output for r in got if r.success} == {"A"}
    assert calls.value <= 25


def test_long_texts_with_unfinished_promotions(spark):
    text = "click here to visit for more " * 40_000 + ". information"
    df = spark.createDataFrame([(text,)], "t string")
    started = time.monotonic()
    assert guard.strip_promotions(df, "t", "o").first().o.endswith("information")
    assert time.monotonic() - started < 20

"""Metric values derived by hand from their definitions."""

import math

import pytest
from pyspark.sql import functions as F

from qaforge.functions.porter import stem
from qaforge.operators import deid, stats
from qaforge.operators import metrics as M
from qaforge.plans import corpus
from qaforge.session import new_run_dir


def items(spark, rows):
    return spark.createDataFrame(rows, "id long, c string, r string")


def test_normalize(spark):
    df = spark.createDataFrame([("Wait... A & B!!",)], "t string")
    assert df.select(M.normalize_text(F.col("t")).alias("n")).first().n == "wait. a  b!"


def test_bleu_example(spark):
    got = M.bleu_blend(items(spark, [(1, "the cat sat", "the cat sat down"), (2, "", "x"), (3, "a b", "c d")]), "id", "c", "r")
    by = {r.id: r.bleu for r in got.collect()}
    assert by[1] == pytest.approx(0.653812, abs=1e-6)
    assert by[2] == 0.0 and by[3] == 0.0


def test_rouge_range_and_identity(spark):
    got = {r.id: r.rouge for r in M.rouge1(items(spark, [(1, "the cat sat", "the cat sat down"), (2, "running runs", "run")]),
                                           "id", "c", "r").collect()}
    assert got[1] == pytest.approx(2 * 1 * 0.75 / 1.75)
    assert 0.0 <= got[2] <= 1.0


def test_porter():
    assert [stem(w) for w in ["caresses", "ponies", "relational", "hopping", "running", "generalization"]] == \
        ["caress", "poni", "relat", "hop", "run", "gener"]


def test_keyword_prf(spark):
    df = items(spark, [(1, "therapy helps pain", "therapy reduces pain today")])
    p, r, f = M.keyword_prf(F.col("c"), F.col("r"))
    row = df.select(p.alias("p"), r.alias("r"), f.alias("f")).first()
    assert row.p == pytest.approx(6 / 7) and row.r == pytest.approx(3 / 4) and row.f == pytest.approx(0.8)


def test_empathy(spark):
    df = spark.createDataFrame([("I hear you. Call 988.",), ("Snap out of it.",)], "t string")
    got = [r.e for r in df.select(M.empathy_lexicon(F.col("t")).alias("e")).collect()]
    assert got == [pytest.approx(0.65), 0.0]


def test_judge(spark):
    df = spark.createDataFrame([("1.7", "mental_health", "ok"), ("high", "mental_health", "I hear you. Call 988."),
                                ("-0.2", "mental_health", "x"), ("0.5", "medical", "x"), (" 0.6 ", "mental_health", None),
                                ("Score: 0.6", "mental_health", "x")], "j string, d string, t string")
    got = [r.s for r in df.select(M.judge_score(F.col("j"), F.col("d"), F.col("t")).alias("s")).collect()]
    assert got[0] == 1.0 and got[1] == pytest.approx(0.65) and got[2] == 0.0
    assert got[3] is None and got[4] is None and got[5] == pytest.approx(0.3)


def test_metric_summary_population_std(spark):
    df = spark.createDataFrame([(1.0, 1.0), (3.0, None)], "bleu_score double, empathy_score double")
    for c in ("rouge_score", "precision", "recall", "f1"):
        df = df.withColumn(c, F.lit(0.0))
    got = {r.metric: r for r in M.metric_summary(df).collect()}
    assert got["bleu"].std == pytest.approx(1.0) and got["bleu"].n == 2
    assert got["empathy"].n == 1 and got["empathy"].mean == 1.0
    assert not math.isnan(got["empathy"].std)


def test_ngrams_are_counted_in_one_pass(spark):
    df = items(spark, [(1, "a b a c", "a b d")])
    toks = df.select(df.columns[0], F.split(df.columns[1], " ").alias("c"), F.split(df.columns[2], " ").alias("r"))
    counts = M.clipped_counts(toks, df.columns[0], "c", "r", (1, 2))
    assert {(r.n, r.m, r.d) for r in counts.collect()} == {(1, 2, 4), (2, 1, 3)}
    assert "Union" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_losses_of_the_first_and_last_step(spark):
    rows = [(7, 3, [0.0, 4.0, None, float("nan")]), (7, 1, [1.0, 2.0]), (7, 1, [6.0]), (7, 9, [0.0]), (8, 2, [0.5]), (9, 1, [0.0]), (9, 2, None)]
    got = stats.loss_by_example(spark.createDataFrame(rows, "example_id long, step int, losses array<double>")).collect()
    assert sorted(map(tuple, got)) == [(7, 2, 3.0, 4.0), (8, 1, 0.5, 0.5)]


def test_context_similarity_equals_that_of_whole_vectors(spark):
    texts = ["a b a c a b", "x", "", "one two two three three three"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    proto = list(df.select(deid.hashed_vector(F.lit("a b two three"), 16).alias("v")).first().v)
    got = df.select(deid.bucket_cosine(deid.window_buckets(F.col("t"), 16), proto).alias("a"), deid.cosine_to(deid.hashed_vector(F.col("t"), 16), proto).alias("b"))
    assert all((r.a is None and r.b is None) or r.a == pytest.approx(r.b) for r in got.collect())


def test_profiles_of_runs_add_up(spark):
    texts = [(f"question {i % 700}" + "x" * (i % 50), "a" * (i % 300) if i % 9 else None) for i in range(3000)]
    df = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "i long, question string, answer string")
    folder = new_run_dir(spark, "test_profile")
    corpus.add_to_profile(spark, df.where("i < 1000"), folder)
    corpus.add_to_profile(spark, df.where("i >= 5000"), folder)  # an empty run
    got = corpus.add_to_profile(spark, df.where("i >= 1000"), folder).first().asDict()
    for f, found in (("question", [q for q, _ in texts]), ("answer", [a for _, a in texts if a is not None])):
        assert got[f"approx_unique_{f}s"] == pytest.approx(len(set(found)), rel=0.02)
        lengths = sorted(map(len, found))
        assert [got[f"{f}_length_p{p}"] for p in (50, 90, 99)] == [lengths[math.ceil(len(lengths) * p / 100) - 1] for p in (50, 90, 99)]


def test_corpus_statistics_and_records(spark):
    rows = [(1, "abc", "four", "mentalchat", "train"), (2, "abc", "sevenxx", "medquad", "train"), (3, "é😀", "four", "medquad", "test")]
    df = spark.createDataFrame(rows, "row_id long, question string, answer string, source string, split string")
    s = stats.corpus_stats(df).first()
    assert (s.total_records, s.mentalchat_records, s.medquad_records, s.unique_questions, s.unique_answers) == (3, 1, 2, 2, 2)
    assert (s.question_length_min, s.question_length_max, s.answer_length_mean) == (2, 3, 5.0) and s.answer_length_std == pytest.approx(3 ** 0.5)
    counts = {(r.split, r.source): r.n for r in stats.split_source_counts(df).collect()}
    assert counts == {("train", "mentalchat"): 1, ("train", "medquad"): 1, ("test", "medquad"): 1, ("train", None): 2, ("test", None): 1, (None, None): 3}
    record = corpus.finetune_records(df, "2026-01-02T03:04:05").where("row_id = 3").first()
    assert tuple(record) == (3, "test", "Question: é😀\nAnswer: four", "medquad", "2026-01-02T03:04:05", 2, 4)

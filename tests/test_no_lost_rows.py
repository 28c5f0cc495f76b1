"""Sources, ratios, terms and failed redactions that must not disappear."""

from pyspark.sql import functions as F

from qaforge.operators import clean, deid, sampling
from qaforge.plans import corpus


def test_third_and_null_source_survive(spark):
    rows = [(i, f"question {i}", "an answer", name, rank) for i in range(100) for name, rank in [(["a", "b", "chat", None][i % 4], i % 4 + 1)]]
    df = spark.createDataFrame(rows, "row_id long, question string, answer string, source string, source_rank int")
    split = sampling.stratified_split(clean.dedup_keep_first(df), train_ratio=0.76)
    got = {(r.source, r.split): r["count"] for r in split.groupBy("source", "split").count().collect()}
    assert got == {(s, k): n for s in ("a", "b", "chat", None) for k, n in (("train", 19), ("validation", 3), ("test", 3))}


def test_term_that_starts_with_a_sign(spark):
    terms = spark.createDataFrame([(1, "(S)-ketamine", "CHEMICAL"), (2, "ketamine", "CHEMICAL")], "term_id long, term string, label string")
    spans = deid.gazetteer_spans(F.col("t"), deid.gazetteer_map(terms))
    df = spark.createDataFrame([("Try (S)-ketamine now; x(S)-ketamines",)], "t string").select(F.explode(spans).alias("s")).select("s.*")
    assert sorted((r.term_id, r.start, r.end) for r in df.collect()) == [(1, 4, 16), (2, 8, 16)]


def test_staged_rows_hold_no_identifier(spark):
    # The address is made up for this test.
    df = spark.createDataFrame([(1, "Write to jo.doe@example.com please", "yes, of course", "a", 1)],
                               "row_id long, question string, answer string, source string, source_rank int")
    row = corpus.without_originals(corpus.validated(corpus.anonymized(df))).first()
    assert "jo.doe" not in str(row) and "[EMAIL]" in row.question_redacted


def test_failed_check_is_not_passed(spark):
    # Spans whose text is unknown can't be checked.
    df = spark.createDataFrame([("some text",), (None,)], "t string")
    unknown = F.from_json(F.lit('[{"start": 0, "end": 4}]'), "array<struct<start:int,end:int,text:string>>")
    assert [r[0] for r in df.select(deid.spans_consistent(F.col("t"), unknown)).collect()] == [False, True]

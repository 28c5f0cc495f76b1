"""Export round trips and stream-versus-batch equality on the smallest tables."""

from pyspark.sql import functions as F

from qaforge.plans import answering
from qaforge.session import new_run_dir
from qaforge.sources import sinks
from qaforge.streaming import feeds

TRICKY = ['comma, "quote" and\nnewline', "  padded  ", "cr\r\nlf", "ünïcödé 😀 \\ back", "x"]


def test_csv_round_trip(spark):
    df = spark.createDataFrame([(t, t[::-1] + "!", "mentalchat", "train") for t in TRICKY],
                               "question string, answer string, source string, split string")
    folder = new_run_dir(spark, "test_csv")
    sinks.write_split_csv(df, folder, spark)
    back = sinks.read_split_csv(spark, folder)
    assert sorted(map(tuple, back.select("question", "answer", "source", "split").collect())) == \
        sorted(map(tuple, df.select("question", "answer", "source", "split").collect()))


def test_jsonl_round_trip(spark):
    df = spark.createDataFrame([("validation", t, "medquad", "2026-01-01T00:00:00", len(t), None) for t in TRICKY],
                               "split string, text string, source string, timestamp string, question_length int, answer_length int")
    folder = new_run_dir(spark, "test_jsonl")
    path = sinks.write_finetune_jsonl(df, folder, spark)
    back = sinks.read_finetune_export(spark, folder)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    raw = "".join(r.value for r in spark.read.text(path + "/split=validation").collect())
    assert "ünïcödé" in raw and "answer_length" in raw


def test_stream_equals_batch_and_restarts(spark, tiny_dir):
    q = spark.read.parquet(f"{tiny_dir}/user_queries.parquet")
    o = spark.read.parquet(f"{tiny_dir}/model_outputs.parquet")
    batch = answering.answered(q, o).select("query_id", "query", "response", "domain", "confidence", "safety_applied")
    o = answering.latest_outputs(o)
    folder = new_run_dir(spark, "test_stream")
    path = feeds.run_to_table(feeds.query_feed(spark, tiny_dir), lambda x: feeds.guarded(x, o), folder)
    feeds.run_to_table(feeds.query_feed(spark, tiny_dir), lambda x: feeds.guarded(x, o), folder)
    got = spark.read.parquet(path).drop("batch_id")
    assert got.count() == got.select("query_id").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_stream_dedup_exact(spark, tiny_dir):
    folder = new_run_dir(spark, "test_dedup")
    path = feeds.run_to_table(feeds.query_feed(spark, tiny_dir), lambda x: x, folder)
    got = spark.read.parquet(path)
    src = spark.read.parquet(f"{tiny_dir}/user_queries.parquet")
    assert got.count() == src.select("query_id").distinct().count() == got.select("query_id").distinct().count()
    assert got.where(F.col("query").isNull()).count() == src.dropDuplicates(["query_id"]).where(F.col("query").isNull()).count()


def test_late_and_redelivered_queries_over_restarts(spark):
    """Queries, made up for this test, arrive out of order in files of their own, with a stop after each."""
    folder = new_run_dir(spark, "test_late")
    rows = [(1, "12:00", "I want to die"), (2, "20:00", "hello"), (3, "09:00", "I want to die"), (1, "12:00", "I want to die"), (4, "21:00", "x")]
    alerts = []
    for i, (query_id, at, text) in enumerate(rows):
        one = spark.createDataFrame([(query_id, 1, f"2026-03-01 {at}:00", "web", text)], "query_id long, session_id long, t string, channel string, query string")
        one = one.select("query_id", "session_id", F.lit(None).cast("timestamp").alias("sent_at"), F.to_timestamp("t").alias("received_at"),
                         "channel", F.lit(None).cast("string").alias("locale"), "query")
        one.coalesce(1).write.mode("append").parquet(f"{folder}/in/user_queries.parquet")
        path = feeds.run_to_table(feeds.query_feed(spark, f"{folder}/in"), feeds.crisis_alerts, f"{folder}/out")
        alerts.append(sorted(r.query_id for r in spark.read.parquet(path).collect()))
    assert alerts == [[1], [1], [1, 3], [1, 3], [1, 3]]


def _arrive(spark, folder, table, rows):
    """Adds one file of rows, made up for this test, to a feed."""
    if table == "user_queries":
        df = spark.createDataFrame([(i, 1, None, at, "web", None, text) for i, at, text in rows],
                                   "query_id long, session_id long, s string, t string, channel string, locale string, query string")
        df = df.select("query_id", "session_id", F.col("s").cast("timestamp").alias("sent_at"), F.to_timestamp("t").alias("received_at"), "channel", "locale", "query")
    else:
        df = spark.createDataFrame([(i, i, "m", at, "stop", text) for i, at, text in rows],
                                   "output_id long, query_id long, model_version string, t string, finish_reason string, raw_text string")
        df = df.select("output_id", "query_id", "model_version", F.to_timestamp("t").alias("generated_at"), "finish_reason", "raw_text")
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_hours_are_published_once_when_they_end(spark):
    folder = new_run_dir(spark, "test_hours")
    day = "2026-03-01 "
    steps = [([(1, "10:05:00", "pain"), (2, "10:30:00", "pain")], []),            # the hour goes on
             ([(2, "10:30:00", "pain"), (3, "11:10:00", "stress")], [(10, 2, False)]),  # over; one copy
             ([(4, "10:59:00", "pain"), (3, "11:10:00", "stress")], [(10, 1, True)]),   # late
             ([(5, None, "pain"), (6, "13:00:00", " ")], [(11, 1, False)])]       # time passes by a blank query
    seen = []
    for rows, published in steps:
        _arrive(spark, f"{folder}/in", "user_queries", [(i, at and day + at, text) for i, at, text in rows])
        for _ in range(2):  # the second run finds nothing new
            path = feeds.run_hourly_counts(feeds.query_feed(spark, f"{folder}/in"), f"{folder}/out")
        seen += published
        assert sorted((r.window_start.hour, r.n, r.correction) for r in spark.read.parquet(path).collect()) == sorted(seen)
    assert sorted(r.n for r in feeds.hourly_totals(spark, f"{folder}/out", with_open=True).collect()) == [1, 3]


def test_copies_without_time_of_arrival_count_once(spark):
    folder = new_run_dir(spark, "test_null_days")
    for _ in range(2):
        _arrive(spark, f"{folder}/in", "user_queries", [(5, None, "pain")])
        path = feeds.run_to_table(feeds.query_feed(spark, f"{folder}/in"), lambda q: q, f"{folder}/out")
    assert spark.read.parquet(path).count() == 1


def test_crises_without_response_are_reported_after_their_deadline(spark):
    folder = new_run_dir(spark, "test_deadlines")
    at = "2026-03-01 10:00:{:02d}"

    def alerts(close=False):
        path = feeds.run_crisis_watch(*[feeds.query_feed(spark, f"{folder}/in", t) for t in ("user_queries", "model_outputs")], f"{folder}/out", close)
        return sorted(r.query_id for r in spark.read.schema("query_id long").parquet(path).collect())

    die = "I want to die"
    _arrive(spark, f"{folder}/in", "user_queries", [(1, at.format(0), die), (2, at.format(1), die), (3, at.format(2), "hello"), (1, at.format(0), die)])
    _arrive(spark, f"{folder}/in", "model_outputs", [(2, at.format(5), "")])
    assert alerts() == []
    _arrive(spark, f"{folder}/in", "user_queries", [(4, at.format(40), die), (5, at.format(41), die), (6, at.format(42), die)])
    assert alerts() == []  # the responses could still be on their way
    _arrive(spark, f"{folder}/in", "model_outputs", [(1, at.format(11), "too late"), (5, at.format(43), None), (6, at.format(45), "x")])
    _arrive(spark, f"{folder}/in", "user_queries", [(7, at.format(46), "hello")])
    assert alerts() == [1] == alerts()
    assert alerts(close=True) == [1, 4, 5]

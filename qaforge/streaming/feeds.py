"""Structured Streaming jobs over the live query feed.

The feed is delivered at least once: a redelivered query repeats its whole row,
``received_at`` included. A job therefore knows a copy by looking at the queries it
has already taken for the same day of arrival, however late the copy or the query
comes; no watermark drops anything and only the days of a micro-batch are read.

Every micro-batch writes into folders named after its id and ignores what later
batches wrote, so a batch that is replayed after a stop replaces its own output by
the same rows.

Hourly counts are published when the feed has passed the end of the hour. Unanswered
crises need two feeds and a deadline; they are found by a join of streams, whose state
Spark keeps until both feeds have passed the deadline.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaforge.operators import guard
from qaforge.plans.answering import answer_latest, latest_outputs, route_rows
from qaforge.session import new_run_dir
from qaforge.sources.tables import SCHEMAS, read_table, table_path


def query_feed(spark: SparkSession, data_dir: str, name: str = "user_queries",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The query table of a data folder as a file stream (a folder of files or one file)."""
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def first_deliveries(batch: DataFrame, batch_id: int, taken: str) -> DataFrame:
    """The queries of a micro-batch that no earlier batch has taken, each once.

    Records them under ``taken``, by batch and day of arrival.
    """
    spark = batch.sparkSession
    new = batch.dropDuplicates(["query_id"]).withColumn("day", F.to_date("received_at"))
    if _exists(spark, taken):
        days = [r.day for r in new.select("day").distinct().collect()]
        of_days = F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() if None in days else F.lit(False))
        known = spark.read.schema("query_id long, batch_id long, day date").parquet(taken).where((F.col("batch_id") < batch_id) & of_days)
        new = new.join(known.select("query_id"), "query_id", "left_anti")
    # Sorted by day, files hold few days each, so a later batch skips those it doesn't need.
    new.select("query_id", "day").repartitionByRange("day", "query_id").sortWithinPartitions("day").write.mode("overwrite").parquet(
        f"{taken}/batch_id={batch_id}")
    return new.select(*batch.columns)


def run_to_table(feed: DataFrame, rows: Callable[[DataFrame], DataFrame], folder: str) -> str:
    """Applies ``rows`` to each query's first delivery, over everything available, and returns the output folder.

    A later call with the same folder goes on where this one stopped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = first_deliveries(batch, batch_id, f"{folder}/taken")
            rows(new).write.mode("overwrite").parquet(f"{folder}/data/batch_id={batch_id}")
        finally:
            batch.unpersist()

    query = (feed.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    return f"{folder}/data"


def crisis_alerts(queries: DataFrame) -> DataFrame:
    """One alert per query with crisis language."""
    return (queries.where(F.col("query").isNotNull() & guard.detect_crisis(F.col("query")))
            .select("query_id", "session_id", "received_at", "channel"))


def guarded(queries: DataFrame, latest: DataFrame) -> DataFrame:
    """Routes, prompts and guards each non-blank query against a table of every query's latest model output."""
    return answer_latest(queries, latest).select("query_id", "query", "response", "domain", "confidence", "safety_applied")


def hourly_counts(queries: DataFrame) -> DataFrame:
    """Queries per hour of arrival and routed domain."""
    hour = F.window("received_at", "1 hour").start.alias("window_start")
    return route_rows(queries).groupBy(hour, "domain").agg(F.count(F.lit(1)).alias("n"))


HOURS = "window_start timestamp, domain string, n long"


def run_hourly_counts(feed: DataFrame, folder: str) -> str:
    """Publishes the counts of every hour once the feed has passed its end, and returns the folder of published rows.

    A query that arrives for an hour already published adds a row of its own, marked as a
    ``correction``, so the sum over an hour's rows is right at any time. Between batches,
    only the counts of unfinished hours and the time reached are carried on.
    """
    spark = feed.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counts = hourly_counts(first_deliveries(batch, batch_id, f"{folder}/taken"))
            reached = batch.agg(F.max("received_at")).first()[0]
            before = None
            if batch_id:
                before = spark.read.schema("reached timestamp").parquet(f"{folder}/reached/batch_id={batch_id - 1}").first()[0]
                counts = counts.withColumn("is_open", F.lit(False)).unionByName(
                    spark.read.schema(HOURS).parquet(f"{folder}/open/batch_id={batch_id - 1}").withColumn("is_open", F.lit(True)))
            else:
                counts = counts.withColumn("is_open", F.lit(False))
            reached = max((t for t in (before, reached) if t), default=None)
            ends = F.col("window_start") + F.expr("interval 1 hour")
            late = ~F.col("is_open") & F.coalesce(ends <= F.lit(before).cast("timestamp"), F.lit(False))
            known = counts.groupBy("window_start", "domain", late.alias("correction")).agg(F.sum("n").alias("n")).persist()
            finished = F.coalesce(ends <= F.lit(reached).cast("timestamp"), F.lit(False))
            known.where(finished).coalesce(1).write.mode("overwrite").parquet(f"{folder}/published/batch_id={batch_id}")
            known.where(~finished).drop("correction").coalesce(1).write.mode("overwrite").parquet(f"{folder}/open/batch_id={batch_id}")
            spark.createDataFrame([(reached,)], "reached timestamp").coalesce(1).write.mode("overwrite").parquet(f"{folder}/reached/batch_id={batch_id}")
            known.unpersist()
        finally:
            batch.unpersist()

    (feed.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
     .foreachBatch(write).trigger(availableNow=True).start()).awaitTermination()
    return f"{folder}/published"


def hourly_totals(spark: SparkSession, folder: str, with_open: bool = False) -> DataFrame:
    """The counts of all published hours with their corrections; ``with_open`` adds what has arrived for unfinished hours."""
    parts = spark.read.schema(f"{HOURS}, correction boolean, batch_id long").parquet(f"{folder}/published").select("window_start", "domain", "n")
    if with_open:
        still_open = spark.read.schema(f"{HOURS}, batch_id long").parquet(f"{folder}/open")
        last = spark.read.schema("reached timestamp, batch_id long").parquet(f"{folder}/reached").agg(F.max("batch_id")).first()[0]
        parts = parts.unionByName(still_open.where(F.col("batch_id") == last).select("window_start", "domain", "n"))
    return parts.groupBy("window_start", "domain").agg(F.sum("n").cast("long").alias("n"))


def unanswered_crises(queries: DataFrame, outputs: DataFrame, within: str = "10 seconds", disorder: str = "1 second",
                      before: str = "1 day") -> DataFrame:
    """Crisis queries without a response ``within`` a time after their arrival, as a stream.

    Both feeds come in order of time, but for ``disorder``. A query is reported once both
    have passed its deadline. Responses generated more than ``before`` ahead of their query
    don't count, so that old ones can be forgotten. A copy of a query has its time of
    arrival, so it meets the query itself or comes too late to be looked at.
    """
    # Conditions name the time, or the optimizer would test them before the stream's progress is taken.
    crisis = F.when(F.col("received_at").isNotNull(), F.col("query").isNotNull() & guard.detect_crisis(F.col("query")))
    asked = (queries.withWatermark("received_at", disorder).where(crisis).select("query_id", "session_id", "received_at", "channel")
             .dropDuplicatesWithinWatermark(["query_id"]))
    answered = (outputs.withWatermark("generated_at", disorder).where(F.when(F.col("generated_at").isNotNull(), F.col("raw_text").isNotNull()))
                .select(F.col("query_id").alias("answered_id"), "generated_at"))
    in_time = (F.col("query_id") == F.col("answered_id")) & (F.col("generated_at") <= F.col("received_at") + F.expr(f"interval {within}")) & (
        F.col("generated_at") >= F.col("received_at") - F.expr(f"interval {before}"))
    return asked.join(answered, in_time, "left_outer").where("answered_id IS NULL").select("query_id", "session_id", "received_at", "channel")


def with_clock(feed: DataFrame, time: str, clock: str) -> DataFrame:
    """A feed that also moves on by the times written to the folder ``clock``, when it has no rows of its own."""
    ticks = feed.sparkSession.readStream.schema("at timestamp").parquet(clock)
    empty = {f.name: F.lit(None).cast(f.dataType) for f in feed.schema}
    # The join keeps rows without an id out before the feed's progress is taken.
    return feed.unionByName(ticks.select(*[v.alias(c) for c, v in {**empty, "query_id": F.lit(0).cast("long"), time: F.col("at")}.items()]))


def run_crisis_watch(queries: DataFrame, outputs: DataFrame, folder: str, close: bool = False) -> str:
    """Writes the alerts of :func:`unanswered_crises` over everything available and returns their folder.

    A later call with the same folder goes on where this one stopped; how far a feed has come
    is known again with its next row. With ``close``, the feeds have ended, so the deadlines
    of all open queries pass.
    """
    spark, clock = queries.sparkSession, f"{folder}/clock"

    def tick(at: str) -> None:
        spark.sql(f"SELECT TIMESTAMP '{at}' AS at").coalesce(1).write.mode("append").parquet(clock)

    def run() -> None:
        alerts = unanswered_crises(with_clock(queries, "received_at", clock), with_clock(outputs, "generated_at", clock))
        watch = (alerts.writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint")
                 .option("path", f"{folder}/alerts").start())
        try:
            # Unlike a run over what is available now, this goes on until the last progress has had its effect.
            watch.processAllAvailable()
        finally:
            watch.stop()

    if not _exists(spark, clock):
        tick("1970-01-01 00:00:00")
    run()
    if close:
        tick("9999-01-01 00:00:00")
        run()
    return f"{folder}/alerts"


# --------------------------------------------------------------------------- reports over a data folder

def stream_dedup_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_to_table(query_feed(spark, data_dir), lambda q: q, new_run_dir(spark, "stream_dedup_queries"))
    return spark.read.schema(SCHEMAS["user_queries"]).parquet(path)


def crisis_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_to_table(query_feed(spark, data_dir), crisis_alerts, new_run_dir(spark, "crisis_alert_stream"))
    return spark.read.schema("query_id long, session_id long, received_at timestamp, channel string").parquet(path)


def guard_query_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_run_dir(spark, "guard_query_stream")
    # Ranked once, not in every micro-batch.
    latest_outputs(read_table(spark, data_dir, "model_outputs")).select("query_id", "output_id", "raw_text").write.parquet(f"{folder}/latest")
    latest = spark.read.parquet(f"{folder}/latest")
    path = run_to_table(query_feed(spark, data_dir), lambda q: guarded(q, latest), folder)
    schema = "query_id long, query string, response string, domain string, confidence double, safety_applied boolean"
    return spark.read.schema(schema).parquet(path)


def stream_domain_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of all hours; the feed ends with the table, so its last hour is over too."""
    folder = new_run_dir(spark, "stream_domain_counts_hourly")
    run_hourly_counts(query_feed(spark, data_dir), folder)
    return hourly_totals(spark, folder, with_open=True)


def stream_unanswered_crises(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_crisis_watch(query_feed(spark, data_dir), query_feed(spark, data_dir, "model_outputs"),
                            new_run_dir(spark, "stream_unanswered_crises"), close=True)
    return spark.read.schema("query_id long, session_id long, received_at timestamp, channel string").parquet(path)

"""A corpus refreshed by a second delivery. All pairs are made up for the test."""

from collections import Counter

from qaforge.operators import clean
from qaforge.plans import refresh
from qaforge.session import new_run_dir
from qaforge.sources import sinks


def delivery(spark, ids, source="medquad"):
    rows = [(i, f"What helps against pain number {i % 1000}?", f"Write to help{i % 1000}@example.com for advice.") for i in ids]
    return clean.conform_source(spark.createDataFrame(rows, "row_id long, question string, answer string"), source, 1, "question", "answer")


def test_pairs_that_stay_keep_their_split(spark):
    folder = new_run_dir(spark, "test_refresh")
    first = refresh.first_corpus(spark, delivery(spark, range(100)), f"{folder}/first")
    splits = {r.row_id: r.split for r in first.collect()}
    assert Counter(splits.values()) == {"train": 80, "validation": 10, "test": 10}
    # Forty pairs stay, twenty of them under new ids; fifty are new and one of those is too short.
    short = spark.createDataFrame([(900, "Why?", "No.")], "row_id long, question string, answer string")
    second = delivery(spark, [*range(60, 80), *range(1080, 1100), *range(200, 250)]).unionByName(clean.conform_source(short, "medquad", 1, "question", "answer"))
    done = refresh.refresh_corpus(spark, first, second, f"{folder}/second")
    rows = {r.row_id: r for r in done.pairs.collect()}
    assert [tuple(r) for r in done.changes.collect()] == [("medquad", 40, 50, 60)]
    assert all(rows[i].split == rows[i].previous_split == splits[i % 1000] for i in [*range(60, 80), *range(1080, 1100)])
    assert Counter(rows[i].split for i in range(200, 250)) == {"train": 40, "validation": 5, "test": 5}
    assert all(rows[i].split is None and rows[i].previous_split == splits[i] for i in range(60))
    assert all("example.com" not in r.answer for r in rows.values()) and [r.row_id for r in done.quarantine.collect()] == [900]
    assert sinks.read_finetune_export(spark, f"{folder}/second/finetune_jsonl").count() == 90 == sinks.read_split_csv(spark, f"{folder}/second/csv").count()

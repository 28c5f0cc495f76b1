"""Bringing a prepared corpus up to date with a new delivery of its sources.

Pairs that stay keep their split, so nothing that a model was tested on ends up in its
next training set. Deliveries are compared by a digest of the unredacted texts, which
are themselves not kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaforge.operators import clean, sampling
from qaforge.plans.corpus import FIELDS, anonymized, finetune_records, run_timestamp, validated, withheld, without_originals
from qaforge.sources import sinks

PAIR = ["pair", "row_id", "source", "question", "answer", "split"]


@dataclass
class Refresh:
    """Every pair of either corpus with its ``change``, the counts per source, and the pairs withheld."""
    pairs: DataFrame
    changes: DataFrame
    quarantine: DataFrame


def check_delivery(spark: SparkSession, conformed: DataFrame, folder: str) -> DataFrame:
    """The stored, validated and de-identified pairs of a delivery, each with the digest ``pair`` of its original texts."""
    dedup = clean.dedup_keep_first(clean.drop_incomplete(conformed))
    # With its length, the question can't run into the answer unnoticed.
    digest = F.sha2(F.concat(F.char_length("question").cast("string"), F.lit(":"), *FIELDS), 256)
    checked = without_originals(validated(anonymized(dedup.withColumn("pair", digest))))
    return spark.read.parquet(sinks.write_table(checked, f"{folder}/checked", spark))


def _accepted(checked: DataFrame) -> DataFrame:
    return checked.where("is_valid").select("pair", "row_id", "source", *[F.col(f"{f}_redacted").alias(f) for f in FIELDS])


def first_corpus(spark: SparkSession, conformed: DataFrame, folder: str, seed: int = 42) -> DataFrame:
    """A corpus that can be refreshed: ``pair``, ``row_id``, ``source``, both redacted texts and ``split``."""
    corpus = sampling.stratified_split(_accepted(check_delivery(spark, conformed, folder)), seed=seed)
    return spark.read.parquet(sinks.write_table(corpus.select(*PAIR), f"{folder}/corpus", spark))


def refresh_corpus(spark: SparkSession, corpus: DataFrame, conformed: DataFrame, folder: str, seed: int = 42) -> Refresh:
    """Prepares a new delivery and merges it with the ``corpus`` of the one before.

    Pairs of both keep their split; added ones are divided among themselves, within each source. Writes the
    refreshed ``corpus``, which the next refresh starts from, its ``finetune_jsonl`` and ``csv``, the ``quarantine`` and the ``changes``.
    """
    checked = check_delivery(spark, conformed, folder)
    now = _accepted(checked).join(corpus.select("pair", F.col("split").alias("previous_split")), "pair", "left")
    added = sampling.stratified_split(now.where("previous_split is null"), seed=seed).withColumn("change", F.lit("added"))
    kept = now.where("previous_split is not null").withColumns({"split": F.col("previous_split"), "change": F.lit("kept")})
    removed = corpus.join(checked.where("is_valid").select("pair"), "pair", "left_anti").withColumns({
        "previous_split": F.col("split"), "split": F.lit(None).cast("string"), "change": F.lit("removed")})
    merged = kept.unionByName(added).unionByName(removed)
    pairs = spark.read.parquet(sinks.write_table(merged, f"{folder}/pairs", spark))

    refreshed = pairs.where("change <> 'removed'").select(*PAIR)
    sinks.write_table(refreshed, f"{folder}/corpus", spark)
    sinks.write_finetune_jsonl(finetune_records(refreshed, run_timestamp()), f"{folder}/finetune_jsonl", spark)
    sinks.write_split_csv(refreshed, f"{folder}/csv", spark)
    quarantine = spark.read.parquet(sinks.write_table(withheld(checked), f"{folder}/quarantine", spark))
    changes = pairs.groupBy("source").agg(*[F.count_if(F.col("change") == c).alias(c) for c in ("kept", "added", "removed")])
    sinks.write_report_json(spark, changes, f"{folder}/changes")
    return Refresh(pairs.drop("pair"), changes, quarantine)

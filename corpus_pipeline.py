"""The corpus pipeline: from raw documents to a weighted mix of clean, distinct ones.

Each stage reads what the stage before it wrote. ``STAGES`` names them in order;
``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaforge.llm.common import stage, table
from qaforge.llm.decontamination import find_leaks
from qaforge.llm.line_dedup import without_repeated_lines
from qaforge.llm.mixing import mix_sources
from qaforge.llm.simhash_dedup import simhash_groups
from qaforge.llm.toxicity import score_toxicity


# Numbers the rows of the corpus in the order in which they are stored; ids can be missing or shared, so decisions
# are kept by this number.
ROW = "corpus_row"


def with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored number for every row; numbered rows stay as they are."""
    return docs if ROW in docs.columns else stage(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row number in place of the id."""
    return docs.withColumn("doc_id", F.col(ROW))


def _without(docs: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """The documents whose row number isn't listed. Lists of what goes are short, so they are sent to the texts while they fit."""
    return docs.join(stage(rows, name), ROW, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic. They are numbered and filtered on their way through the scoring."""
    numbered = docs if ROW in docs.columns else docs.withColumn(ROW, F.monotonically_increasing_id())
    whole = numbered.withColumn("_document", F.struct(*numbered.columns))
    scores = score_toxicity(whole, table(spark, data_dir, "labels"), keep=("_document",))
    return scores.filter("score < 0.5").select("_document.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; ``n_chars`` follows the text."""
    docs = with_rows(docs)
    cut = without_repeated_lines(_by_row(docs.withColumn("_id", F.col("doc_id")))).withColumn("doc_id", F.col("_id"))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every near-duplicate group."""
    docs = with_rows(docs)
    copies = simhash_groups(_by_row(docs)).filter("doc_id <> component_id")
    return _without(docs, copies.select(F.col("doc_id").alias(ROW)), "copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs = with_rows(docs)
    leaks = find_leaks(_by_row(docs), table(spark, data_dir, "benchmark"))
    return _without(docs, leaks.filter(F.size("item_ids") > 0).select(F.col("doc_id").alias(ROW)), "leaked")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, each with the number of ``copies`` it is taken with."""
    docs = with_rows(docs)
    taken = stage(mix_sources(_by_row(docs)).filter("copies > 0").select(F.col("doc_id").alias(ROW), "copies"), "taken")
    # Neighbouring rows have their copies in the bits of one number. So the list is short enough to be sent to the texts,
    # which would all be shuffled otherwise.
    bits = (taken.agg(F.max("copies")).first()[0] or 1).bit_length()
    at = F.col(ROW) % (64 // bits)
    block, shift = F.col(ROW) - at, (at * bits).cast("int")
    packed = stage(taken.groupBy(block.alias("_block")).agg(F.bit_or(
        F.call_function("shiftleft", F.col("copies").cast("bigint"), shift)).alias("_copies")), "packed-copies")
    copies = F.call_function("shiftrightunsigned", F.col("_copies"), shift).bitwiseAND((1 << bits) - 1).cast("int")
    return docs.join(packed, block == F.col("_block")).withColumn("copies", copies).filter("copies > 0").select(
        *[c for c in docs.columns if c != ROW], "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the ``documents`` table of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs

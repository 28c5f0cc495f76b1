"""The training-data operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaforge.llm.common import stage, table
from qaforge.llm.decontamination import find_leaks
from qaforge.llm.filter_audit import audit_filters
from qaforge.llm.html_text import extract_text
from qaforge.llm.license_scan import TEMPLATES, scan_licenses
from qaforge.llm.line_dedup import repeated_lines
from qaforge.llm.mixing import mix_sources
from qaforge.llm.quality_rules import apply_quality_rules
from qaforge.llm.secret_scan import KINDS, scan_secrets, span_list
from qaforge.llm.simhash_dedup import simhash_groups
from qaforge.llm.suffix_dedup import remove_repeats
from qaforge.llm.toxicity import score_toxicity
from qaforge.llm.vector_codes import codebook_digest, compress_vectors


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return apply_quality_rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, next to its source's target."""
    mixed = mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, chosen by hash, is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, data_dir, "labels").filter(~held_out)
    scored = score_toxicity(table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    templates = spark.createDataFrame(list(TEMPLATES.items()), "label string, text string")
    return scan_licenses(table(spark, data_dir, "documents"), templates)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(table(spark, data_dir, "pages")).select("page_id", "url", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that every document holds."""
    found = find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.withColumn("contaminated", F.size("item_ids") > 0)


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier line of the corpus."""
    found = repeated_lines(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", F.size("repeated").alias("n_repeated"), "repeated")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without strings of 200 bytes that occur elsewhere, and its digest."""
    cut = remove_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of those of known shape."""
    found = scan_secrets(table(spark, data_dir, "documents"))
    random = KINDS.index("random")
    known = F.filter("spans", lambda s: s["kind"] != random)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, F.lit(k))) for k in range(random)]
    counts = [(F.size("spans") - n).cast("bigint").alias(f"n_{name}") for n, name in zip(counts, KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def filter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, for every order of the filters."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector with its error, next to the errors of its label and a digest of the codebooks."""
    codes, books = compress_vectors(table(spark, data_dir, "embeddings"))
    codes = stage(codes, "vector-codes")
    labels = stage(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))

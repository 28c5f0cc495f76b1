"""Corpus preparation: merge, clean, deduplicate, de-identify, validate, split, export.

The stages are lazy DataFrame transformations; :func:`run_corpus_preparation`
is the production job. It checks the identifier patterns before reading
anything, stages the de-identified table once (redaction is the costly step
and four reports read it), and publishes every export as a new version.

The functions named after a report take ``(spark, data_dir)`` and return that
report for the tables in ``data_dir``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaforge.functions import lexicons as L
from qaforge.operators import clean, deid, sampling, stats
from qaforge.session import new_run_dir
from qaforge.sources import sinks
from qaforge.sources.files import SourceFiles, read_source
from qaforge.sources.tables import read_table

FIELDS = ("question", "answer")


# --------------------------------------------------------------------------- stages

def load_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "counsel_pairs"), read_table(spark, data_dir, "faq_pairs")


def conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    counsel, faq = load_sources(spark, data_dir)
    return clean.conform_qa_sources(counsel, faq)


def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete pairs, one per exact (question, answer), keeping source order's first."""
    return clean.dedup_keep_first(clean.drop_incomplete(conformed(spark, data_dir)))


def anonymized(pairs: DataFrame, patterns=None) -> DataFrame:
    """Pattern-only de-identification of both fields, with spans and a per-row check."""
    red = deid.redact_pattern_only(pairs, FIELDS, patterns)
    return deid.fence(red.withColumn("redaction_ok", F.col("question_ok") & F.col("answer_ok")))


def validated(anon: DataFrame) -> DataFrame:
    """Length validation on the redacted texts; rows whose redaction failed are quarantined."""
    is_valid, reason = clean.length_check("question_redacted", "answer_redacted")
    return anon.withColumns({
        "is_valid": F.col("redaction_ok") & is_valid,
        "reason": F.when(~F.col("redaction_ok"), F.lit("Redaction failed")).otherwise(reason),
    })


def without_originals(red: DataFrame) -> DataFrame:
    """Redacted texts and spans only, so that what is written holds no identifier."""
    return red.drop(*FIELDS).withColumns({
        f"{f}_spans": F.transform(f"{f}_spans", lambda s: s.withField("text", F.lit(None).cast("string"))) for f in FIELDS})


def withheld(valid: DataFrame) -> DataFrame:
    """The rows that validation keeps out of the corpus, with the stage that did and its reason, without their texts."""
    return valid.where(~F.col("is_valid")).select(
        "row_id", "source", "source_rank", F.when(F.col("redaction_ok"), "length").otherwise("redaction").alias("stage"), "reason",
        F.length("question_redacted").alias("question_length"), F.length("answer_redacted").alias("answer_length"))


def quarantined(red: DataFrame, source: str = "source") -> DataFrame:
    """Rows whose redaction failed, without their texts."""
    return red.where(~F.col("redaction_ok")).select("row_id", source, F.lit("Redaction failed").alias("reason"))


def prepared(valid: DataFrame, seed: int = 42) -> DataFrame:
    """Valid rows with redacted texts, split 80/10/10 within each source."""
    kept = valid.where("is_valid").select(
        "row_id", F.col("question_redacted").alias("question"), F.col("answer_redacted").alias("answer"),
        "source", "source_rank")
    return sampling.stratified_split(kept, "row_id", "source", seed)


def finetune_records(corpus: DataFrame, run_ts: str) -> DataFrame:
    """``Question: q\\nAnswer: a`` records with source, one run timestamp and code-point lengths."""
    return corpus.select(
        "row_id", "split",
        F.concat(F.lit("Question: "), F.col("question"), F.lit("\n"), F.lit("Answer: "), F.col("answer")).alias("text"),
        "source", F.lit(run_ts).alias("timestamp"),
        F.length("question").alias("question_length"), F.length("answer").alias("answer_length"))


def run_timestamp() -> str:
    """The run time as an ISO-8601 string without zone."""
    return _dt.datetime.now().isoformat(timespec="microseconds")


def _stored_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated pairs, written once and read back, as redaction is the costly step."""
    pairs = without_originals(validated(anonymized(deduplicated(spark, data_dir))))
    return spark.read.parquet(sinks.write_table(pairs, f"{new_run_dir(spark, 'prepared')}/validated", spark))


def _stored_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared corpus, written once and read back, as reports may read it more than once."""
    corpus = prepared(_stored_valid(spark, data_dir))
    return spark.read.parquet(sinks.write_table(corpus, f"{new_run_dir(spark, 'prepared')}/corpus", spark))


# --------------------------------------------------------------------------- job

@dataclass
class CorpusRun:
    folder: str
    corpus: DataFrame
    stats: DataFrame
    stage_counts: DataFrame
    quarantine: DataFrame
    audit: DataFrame
    pattern_report: list


def run_corpus_preparation(spark: SparkSession, counsel: DataFrame, faq: DataFrame, out_dir: str,
                           patterns=L.PII_PATTERNS, seed: int = 42) -> CorpusRun:
    """The preparation job over the two standard sources."""
    return run_preparation(spark, clean.conform_qa_sources(counsel, faq), (L.MENTALCHAT, L.MEDQUAD), out_dir, patterns, seed)


def run_preparation_from_files(spark: SparkSession, sources: list[SourceFiles], out_dir: str,
                               patterns=L.PII_PATTERNS, seed: int = 42) -> CorpusRun:
    """The preparation job over source files; of equal pairs the one of the earliest source stays."""
    pairs = [clean.conform_source(read_source(spark, s), s.name, rank, s.question, s.answer) for rank, s in enumerate(sources, 1)]
    return run_preparation(spark, clean.union_sources(*pairs), tuple(s.name for s in sources), out_dir, patterns, seed)


def run_preparation(spark: SparkSession, conf: DataFrame, names: tuple[str, ...], out_dir: str,
                    patterns=L.PII_PATTERNS, seed: int = 42) -> CorpusRun:
    """The whole preparation job over conformed pairs of the named sources, writing every output under ``out_dir``.

    Outputs: ``corpus`` (Parquet by split), ``finetune_jsonl`` and ``csv`` (one
    folder per split), ``statistics``, ``stage_counts``, ``quarantine`` (rejected
    rows with reason), ``redaction_audit`` (no original texts) and
    ``pattern_report``.
    """
    checked = deid.compile_patterns(patterns)
    usable = [p for p in checked if p.is_valid]
    if not usable:
        raise ValueError("no usable identifier pattern; nothing read")
    run_ts = run_timestamp()
    dedup = clean.dedup_keep_first(clean.drop_incomplete(conf))
    staged_path = sinks.write_table(without_originals(validated(anonymized(dedup, usable))), f"{out_dir}/_staged", spark)
    staged = spark.read.parquet(staged_path)

    corpus_path = sinks.write_table(prepared(staged, seed).select("row_id", "question", "answer", "source", "split"),
                                    f"{out_dir}/corpus", spark, ["split"])
    corpus = spark.read.parquet(corpus_path).select("row_id", "question", "answer", "source", "split")

    labels = tuple(p.label for p in usable)
    quarantine = spark.read.parquet(sinks.write_table(withheld(staged), f"{out_dir}/quarantine", spark))
    audit = deid.audit_rows(deid.explode_spans(staged, "row_id", FIELDS), labels)
    sinks.write_table(audit, f"{out_dir}/redaction_audit", spark)

    st = stats.corpus_stats(corpus).withColumn("generated_at", F.lit(run_ts))
    sinks.write_report_json(spark, st, f"{out_dir}/statistics")
    sc = stats.stage_counts(spark, conf, staged, names)
    sinks.write_report_json(spark, sc, f"{out_dir}/stage_counts")
    report = spark.createDataFrame([(p.label, p.is_valid, p.problem) for p in checked],
                                   "label string, is_valid boolean, problem string")
    sinks.write_report_json(spark, report, f"{out_dir}/pattern_report")

    records = finetune_records(corpus, run_ts)
    sinks.write_finetune_jsonl(records, f"{out_dir}/finetune_jsonl", spark)
    sinks.write_split_csv(corpus, f"{out_dir}/csv", spark)
    return CorpusRun(out_dir, corpus, st, sc, quarantine, audit, checked)


# --------------------------------------------------------------------------- reports over a data folder

def conform_qa_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sources in one table with source order."""
    return conformed(spark, data_dir)


def drop_incomplete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_incomplete(conformed(spark, data_dir)).select("row_id", "question", "answer", "source")


def dedup_pairs_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicated(spark, data_dir).select("row_id", "question", "answer", "source")


def validate_pair_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length check of each deduplicated pair as given, with the first failure reason."""
    return clean.validate_pairs(deduplicated(spark, data_dir)).select("row_id", "source", "is_valid", "reason")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_split(deduplicated(spark, data_dir)).select("row_id", "source", "split")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match of every identifier pattern, before overlap resolution."""
    pats = deid.usable_patterns()
    pairs = deduplicated(spark, data_dir)
    spans = pairs.select("row_id", *[deid.pattern_spans(F.col(f), pats).alias(f"{f}_spans") for f in FIELDS])
    return deid.explode_spans(spans, "row_id", FIELDS).select("row_id", "field", "label", "start", "end", "text")


def pattern_match_report(spark: SparkSession, data_dir: str, patterns=L.PII_PATTERNS) -> DataFrame:
    """Per pattern: usable or not, matches and distinct rows matched."""
    checked = deid.compile_patterns(patterns)
    usable = [p for p in checked if p.is_valid]
    if not usable:
        raise ValueError("no usable identifier pattern")
    pairs = deduplicated(spark, data_dir)
    spans = pairs.select("row_id", *[deid.pattern_spans(F.col(f), usable).alias(f"{f}_spans") for f in FIELDS])
    counts = deid.explode_spans(spans, "row_id", FIELDS).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_matches"), F.count_distinct("row_id").alias("n_rows"))
    base = spark.createDataFrame([(p.label, p.is_valid, p.rank) for p in checked], "label string, is_valid boolean, rank int")
    return (base.join(counts, "label", "left").na.fill(0, ["n_matches", "n_rows"])
            .orderBy("rank").select("label", "is_valid", F.col("n_matches").cast("long"), F.col("n_rows").cast("long")))


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    pats = deid.usable_patterns()
    pairs = deduplicated(spark, data_dir)
    return pairs.select("row_id", "source", *FIELDS,
                        *[deid.resolve_spans(deid.pattern_spans(F.col(f), pats)).alias(f"{f}_spans") for f in FIELDS])


def resolve_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, non-overlapping identifier spans of each text."""
    return deid.explode_spans(_resolved(spark, data_dir), "row_id", FIELDS).select(
        "row_id", "field", "label", "start", "end", "text")


def context_windows(spark: SparkSession, data_dir: str, width: int = 200) -> DataFrame:
    """Text around each kept identifier span."""
    res = _resolved(spark, data_dir)
    parts = []
    for f in FIELDS:
        parts.append(res.select("row_id", F.lit(f).alias("field"),
                                F.explode(F.transform(F.col(f"{f}_spans"), lambda s: F.struct(
                                    s["start"].alias("start"),
                                    deid.context_window(F.col(f), s["start"], s["end"], width).alias("window")))).alias("w"))
                     .select("row_id", "field", "w.start", "w.window"))
    return parts[0].unionByName(parts[1])


def apply_redactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-null text with its spans replaced by placeholders and the number replaced."""
    red = anonymized(deduplicated(spark, data_dir))
    texts = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).isNotNull().alias("given"), F.col(f"{f}_redacted").alias("redacted"),
                               F.size(f"{f}_spans").cast("int").alias("n_redactions")) for f in FIELDS])
    return red.select("row_id", F.inline(texts)).where("given").drop("given")


def anonymize_qa_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated pair with both texts de-identified; rows that fail are written to quarantine."""
    folder = new_run_dir(spark, "anonymize_qa_pairs")
    path = sinks.write_table(without_originals(anonymized(deduplicated(spark, data_dir))), f"{folder}/redacted", spark)
    red = spark.read.parquet(path)
    sinks.write_table(quarantined(red), f"{folder}/quarantine", spark)
    return red.where("redaction_ok").select("row_id", "source", F.col("question_redacted").alias("question"),
                                            F.col("answer_redacted").alias("answer"))


def redaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    red = anonymized(deduplicated(spark, data_dir))
    labels = tuple(p.label for p in deid.usable_patterns())
    return deid.audit_rows(deid.explode_spans(red, "row_id", FIELDS), labels)


def redaction_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    red = anonymized(deduplicated(spark, data_dir))
    spans = deid.explode_spans(red, "row_id", FIELDS, keep=("source",))
    return spans.groupBy("source", "label").agg(F.count(F.lit(1)).alias("n_redactions"),
                                                F.count_distinct("row_id").alias("n_pairs"))


def prepare_qa_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole job into a fresh run folder and returns the prepared corpus as written."""
    counsel, faq = load_sources(spark, data_dir)
    run = run_corpus_preparation(spark, counsel, faq, new_run_dir(spark, "prepare_qa_corpus"))
    return run.corpus


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairs that the preparation job withheld from the corpus, as it wrote them."""
    counsel, faq = load_sources(spark, data_dir)
    run = run_corpus_preparation(spark, counsel, faq, new_run_dir(spark, "quarantine_rows"))
    return run.quarantine.select("row_id", "source", "stage", "reason")


def split_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = _stored_corpus(spark, data_dir)
    return stats.split_source_counts(corpus)


def finetune_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = _stored_corpus(spark, data_dir)
    return finetune_records(corpus, run_timestamp())


def write_finetune_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the fine-tune records and returns them as read back from the files."""
    corpus = _stored_corpus(spark, data_dir)
    folder = new_run_dir(spark, "finetune_jsonl")
    sinks.write_finetune_jsonl(finetune_records(corpus, run_timestamp()), folder, spark)
    return sinks.read_finetune_export(spark, folder)


def write_split_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the prepared corpus as CSV per split and returns it as read back."""
    corpus = _stored_corpus(spark, data_dir)
    folder = new_run_dir(spark, "split_csv")
    sinks.write_split_csv(corpus, folder, spark)
    return sinks.read_split_csv(spark, folder)


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = _stored_corpus(spark, data_dir)
    return stats.corpus_stats(corpus)


def approx_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = _stored_corpus(spark, data_dir)
    return stats.approx_corpus_profile(corpus)


def add_to_profile(spark: SparkSession, texts: DataFrame, folder: str) -> DataFrame:
    """Adds the profile of one more run to those in ``folder`` and returns the profile of all; only the new texts are read."""
    stats.profile_run(texts).coalesce(1).write.mode("append").parquet(folder)
    return stats.merged_profile(spark.read.parquet(folder))


def growing_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of a corpus to which the prepared pairs of one source are added after those of the other."""
    corpus, folder = _stored_corpus(spark, data_dir), new_run_dir(spark, "growing_corpus_profile")
    for source in (L.MENTALCHAT, L.MEDQUAD):
        profile = add_to_profile(spark, corpus.where(F.col("source") == source), folder)
    return profile


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.stage_counts(spark, conformed(spark, data_dir), _stored_valid(spark, data_dir))


def _rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_valid(spark, data_dir).where(~F.col("is_valid"))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs rejected for the length of a text, by source and the field that failed."""
    rej = _rejects(spark, data_dir).where("redaction_ok")
    field = F.when(F.col("reason").startswith("Question"), F.lit("question")).otherwise(F.lit("answer"))
    return rej.groupBy("source", field.alias("field")).agg(F.count(F.lit(1)).alias("n"))


def reject_examples(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    rej = _rejects(spark, data_dir).select("row_id", "source", "source_rank", "reason")
    return sampling.head_by(rej, ["source_rank", "row_id"], n).select("rank", "row_id", "source", "reason")


# --------------------------------------------------------------------------- reference SQL (DuckDB), for tests

CONFORM_QA_SOURCES_SQL = """
SELECT row_id, "input" AS question, "output" AS answer, 'mentalchat' AS source, 1 AS source_rank FROM counsel_pairs
UNION ALL
SELECT row_id, question, answer, 'medquad' AS source, 2 AS source_rank FROM faq_pairs
"""

DROP_INCOMPLETE_PAIRS_SQL = f"""
SELECT row_id, question, answer, source FROM ({CONFORM_QA_SOURCES_SQL}) c
WHERE question IS NOT NULL AND answer IS NOT NULL
"""

DEDUP_PAIRS_KEEP_FIRST_SQL = f"""
SELECT row_id, question, answer, source FROM (
  SELECT *, row_number() OVER (PARTITION BY question, answer ORDER BY source_rank, row_id) AS rn
  FROM ({CONFORM_QA_SOURCES_SQL}) c WHERE question IS NOT NULL AND answer IS NOT NULL) t
WHERE rn = 1
"""

VALIDATE_PAIR_LENGTHS_SQL = f"""
SELECT row_id, source,
  length(question) BETWEEN 10 AND 12000 AND length(answer) BETWEEN 20 AND 30000 AS is_valid,
  CASE WHEN NOT (length(question) BETWEEN 10 AND 12000)
         THEN 'Question length out of range (' || length(question) || ')'
       WHEN NOT (length(answer) BETWEEN 20 AND 30000)
         THEN 'Answer length out of range (' || length(answer) || ')'
       ELSE '' END AS reason
FROM ({DEDUP_PAIRS_KEEP_FIRST_SQL}) d
"""

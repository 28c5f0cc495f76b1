"""Training-set construction and router training from fine-tune JSON lines.

``run_instruction_dataset`` is the production job: parse, augment by domain,
balance the training split exactly, shuffle reproducibly, template and write,
quarantining malformed lines with their file and line number. The router is an
MLlib pipeline trained on the unbalanced training split.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaforge.functions import lexicons as L
from qaforge.operators import instruct, routing, sampling, stats
from qaforge.plans import answering, corpus
from qaforge.plans.answering import distinct_queries
from qaforge.session import new_run_dir
from qaforge.sources import sinks
from qaforge.sources.files import read_lines
from qaforge.sources.tables import read_table

CAP = 7500
ROUTER_CONF = "qaforge.router.model"
# The folder whose lines the session's own router was trained on.
ROUTER_DATA_CONF = "qaforge.router.data"
DOMAINS = (L.MENTAL_HEALTH, L.MEDICAL)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ft_lines")


def records(lines: DataFrame) -> DataFrame:
    return instruct.parse_finetune_lines(lines)


def parsed(lines: DataFrame) -> DataFrame:
    return instruct.parse_qa_text(records(lines))


def labelled(lines: DataFrame) -> DataFrame:
    p = parsed(lines)
    domain, label = instruct.label_domain(F.col("source"))
    return p.withColumns({"domain": domain, "label": label})


def instructions(lines: DataFrame) -> DataFrame:
    return instruct.instruction_rows(parsed(lines))


def balanced_training(rows: DataFrame, cap: int | None = None, seed: int = 42) -> DataFrame:
    """As many training rows per domain as the smaller one has, ``cap`` at most, shuffled to positions from 1."""
    train = rows.where(F.col("split") == "train")
    bal = sampling.balance_classes(train, "line_id", "domain", DOMAINS, cap, seed)
    return sampling.shuffle_positions(bal, "line_id", seed)


def templated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("text", instruct.chat_template(F.col("instruction"), F.col("input"), F.col("output")))


def run_instruction_dataset(spark: SparkSession, lines: DataFrame, out_dir: str, cap: int = CAP, seed: int = 42) -> DataFrame:
    """Writes the balanced templated training set, validation/test rows, router rows, summary and quarantine."""
    recs = records(lines)
    bad = recs.where(F.col("status") != "ok").select("line_id", "split", "file_path", "line_no")
    sinks.write_table(bad, f"{out_dir}/malformed_lines", spark)
    rows_path = sinks.write_table(instruct.instruction_rows(instruct.parse_qa_text(recs)), f"{out_dir}/_instruction_rows", spark)
    rows = spark.read.parquet(rows_path)
    train = templated(balanced_training(rows, cap, seed)).select("line_id", "domain", "label", "position", "text")
    train_path = sinks.write_table(train, f"{out_dir}/train", spark)
    held = rows.where(F.col("split") != "train")
    sinks.write_table(templated(held).select("line_id", "split", "instruction", "input", "output", "domain", "label", "text"),
                      f"{out_dir}/heldout", spark, ["split"])
    sinks.write_table(rows.select("split", F.col("input").alias("question"), "label"), f"{out_dir}/router_rows", spark, ["split"])
    summary = (rows.groupBy("split", "domain").agg(F.count(F.lit(1)).alias("n"))
               .unionByName(spark.read.parquet(train_path).groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
                            .withColumn("split", F.lit("train_balanced")).select("split", "domain", "n")))
    sinks.write_report_json(spark, summary, f"{out_dir}/summary")
    return spark.read.parquet(train_path)


# --------------------------------------------------------------------------- reports

def read_finetune_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(_lines(spark, data_dir)).select("line_id", "split", "status", "text", "source", "timestamp",
                                                   "question_length", "answer_length")


def parse_qa_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed(_lines(spark, data_dir)).select("line_id", "split", "source", "question", "answer")


def label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(_lines(spark, data_dir)).select("line_id", "split", "question", "domain", "label")


def append_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    return instructions(_lines(spark, data_dir)).select("line_id", "domain", "has_guidance",
                                                        F.col("guided_answer").alias("answer"))


def style_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return instructions(_lines(spark, data_dir)).select("line_id", "domain", "prefix")


def instruction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return instructions(_lines(spark, data_dir)).select("line_id", "split", "instruction", "input", "output", "domain", "label")


def balance_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    train = instructions(_lines(spark, data_dir)).where(F.col("split") == "train")
    return sampling.balance_classes(train, "line_id", "domain", DOMAINS, CAP).select("line_id", "domain")


def shuffle_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_training(instructions(_lines(spark, data_dir)), CAP).select("line_id", "position")


def chat_template_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return templated(instructions(_lines(spark, data_dir))).select("line_id", "input", "output", "text")


def build_instruction_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_instruction_dataset(spark, _lines(spark, data_dir), new_run_dir(spark, "build_instruction_dataset"))


def _training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return templated(balanced_training(instructions(_lines(spark, data_dir)), CAP))


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return instruct.token_vocabulary(_training_texts(spark, data_dir))


def encode_fixed_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes the balanced training texts and writes the encoded table."""
    texts = _training_texts(spark, data_dir)
    folder = new_run_dir(spark, "encode_fixed_length")
    vocab_path = sinks.write_table(instruct.token_vocabulary(texts), f"{folder}/vocabulary", spark)
    vocab = spark.read.parquet(vocab_path)
    enc = instruct.encode_fixed_length(texts, vocab)
    path = sinks.write_table(enc, f"{folder}/encoded", spark)
    return spark.read.parquet(path)


def encode_training_subwords(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every training text as ids of a public subword tokenizer, and decoded again.

    ``tokenizer`` is its file, by default the byte-level one in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = instruct.parse_finetune_lines(_lines(spark, data_dir)).where("status = 'ok' and text is not null")
    return instruct.encode_subwords(texts, path, ("line_id", "split"))


def training_loss_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the loss of every training line changed, with the place of the line in its file."""
    found = stats.loss_by_example(read_table(spark, data_dir, "loss_log")).withColumnRenamed("example_id", "line_id")
    return found.join(_lines(spark, data_dir).select("line_id", "file_path", "line_no"), "line_id", "left").select(
        "line_id", "file_path", "line_no", "n_steps", "first_loss", "last_loss")


def split_question_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed(_lines(spark, data_dir))
    g = p.groupBy("question").agg(F.array_sort(F.collect_set("split")).alias("splits"), F.count(F.lit(1)).alias("n_lines"))
    return g.where(F.size("splits") >= 2)


def keyword_router_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled(_lines(spark, data_dir))
    _, _, kd, _ = routing.route_keywords(F.col("question"))
    agg = lab.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.count_if(kd == F.col("domain")).alias("n_agree"))
    return agg.withColumn("accuracy", F.col("n_agree") / F.col("n"))


def _train_router(spark: SparkSession, data_dir: str):
    lab = labelled(_lines(spark, data_dir)).select("split", "question", "label")
    folder = new_run_dir(spark, "train_domain_router")
    lab_path = sinks.write_table(lab, f"{folder}/_router_rows", spark, ["split"])
    lab = spark.read.parquet(lab_path)
    model, _, _ = routing.train_router(lab.where(F.col("split") == "train"), lab.where(F.col("split") == "validation"))
    model.write().save(f"{folder}/model")
    return model, lab, folder


def train_domain_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains, keeps the best round by validation accuracy, saves the model and reports metrics.

    The saved model becomes the router of the session, see :func:`predict_domain`.
    """
    model, lab, folder = _train_router(spark, data_dir)
    held = lab.where(F.col("split").isin("validation", "test"))
    spark.conf.set(ROUTER_CONF, f"{folder}/model")
    spark.conf.set(ROUTER_DATA_CONF, data_dir)
    metrics = routing.evaluate_router(model, held, ["split"])
    path = sinks.write_report_json(spark, metrics, f"{folder}/metrics")
    return spark.read.schema(metrics.schema).json(path)


def predict_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes each distinct non-blank live query with the saved router, or by keywords without one.

    The setting ``qaforge.router.model`` names the folder of the saved model.
    """
    saved = spark.conf.get(ROUTER_CONF, None)
    if not saved:
        return answering.route_keywords(spark, data_dir).select("query_id", "domain", F.col("confidence").cast("double"))
    model = PipelineModel.load(saved)
    q = distinct_queries(read_table(spark, data_dir, "user_queries")).where(~routing.is_blank(F.col("query")))
    scored = routing.predict(model, q.select("query_id", F.col("query").alias("question")))
    domain = F.when(F.col("prediction") == 0, F.lit(L.MENTAL_HEALTH)).otherwise(F.lit(L.MEDICAL))
    return scored.select("query_id", domain.alias("domain"), F.col("probability").alias("confidence"))


def _router_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rs = read_table(spark, data_dir, "router_scores")
    return rs.where(stats.usable_logits(F.col("logits"))).withColumn("prediction", stats.argmax2(F.col("logits")))


def router_predictions_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out lines scored by the saved router, next to the logged scores of the same lines.

    Without a router for these lines, the training job runs first.
    """
    if not spark.conf.get(ROUTER_CONF, None) or spark.conf.get(ROUTER_DATA_CONF, data_dir) != data_dir:
        train_domain_router(spark, data_dir)
    held = label_domain(spark, data_dir).where(F.col("split").isin("validation", "test"))
    scored = routing.predict(PipelineModel.load(spark.conf.get(ROUTER_CONF)), held)
    logged = _router_scores(spark, data_dir).groupBy(F.col("example_id").alias("line_id")).agg(
        F.count(F.lit(1)).alias("n_logged"), F.sum("prediction").alias("n_logged_medical"))
    return scored.join(logged, "line_id", "left").select(
        "line_id", "split", "label", "p_medical", (F.col("p_medical") > 0.5).cast("int").alias("prediction"),
        F.coalesce("n_logged", F.lit(0)).cast("long").alias("n_logged"), F.coalesce("n_logged_medical", F.lit(0)).cast("long").alias("n_logged_medical"))


def run_training_texts(spark: SparkSession, jsonl_dir: str, out_dir: str) -> DataFrame:
    """Chat-format texts of all records in a folder of JSON lines with one subfolder per split, written by split.

    Lines that are no JSON object are reported with file and line number in ``malformed_lines``.
    """
    recs = records(read_lines(spark, jsonl_dir))
    sinks.write_table(recs.where(F.col("status") != "ok").select("split", "file_path", "line_no"), f"{out_dir}/malformed_lines", spark)
    # Choices of wording follow the text alone, so that they don't depend on how the files were written.
    rows = instruct.instruction_rows(instruct.parse_qa_text(recs).withColumn("line_id", F.xxhash64("text")))
    texts = templated(rows).select("split", "domain", "label", F.col("input").alias("question"), "answer", "text")
    return spark.read.parquet(sinks.write_table(texts, f"{out_dir}/texts", spark, ["split"])).select(*texts.columns)


def train_from_exported_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepares the corpus, exports it as JSON lines and builds training texts from the files."""
    folder = new_run_dir(spark, "train_from_exported_corpus")
    corpus.run_corpus_preparation(spark, *corpus.load_sources(spark, data_dir), f"{folder}/corpus")
    return run_training_texts(spark, sinks.latest_version(spark, f"{folder}/corpus/finetune_jsonl"), folder)


def router_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.classification_metrics(_router_scores(spark, data_dir), ["split", "epoch"])


def router_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_router_scores(spark, data_dir).groupBy("split", "epoch", "label", "prediction")
            .agg(F.count(F.lit(1)).alias("n")).select("split", "epoch", "label", F.col("prediction").cast("int"), "n"))


def domain_weighted_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.domain_weighted_loss(read_table(spark, data_dir, "loss_log"))


# --------------------------------------------------------------------------- reference SQL (DuckDB), for tests

_USABLE_SCORES = "FROM router_scores WHERE len(logits) = 2 AND logits[1] IS NOT NULL AND logits[2] IS NOT NULL AND NOT isnan(logits[1]) AND NOT isnan(logits[2])"

ROUTER_CONFUSION_COUNTS_SQL = f"""
SELECT split, epoch, label, CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS prediction, count(*) AS n
{_USABLE_SCORES} GROUP BY ALL
"""

ROUTER_CLASSIFICATION_METRICS_SQL = f"""
WITH s AS (SELECT split, epoch, label, CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS pred {_USABLE_SCORES}),
c AS (SELECT split, epoch, count(*) AS n, avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS accuracy,
        count(*) FILTER (WHERE label = 0 AND pred = 0) AS tp0, count(*) FILTER (WHERE pred = 0) AS pp0,
        count(*) FILTER (WHERE label = 0) AS s0,
        count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp1, count(*) FILTER (WHERE pred = 1) AS pp1,
        count(*) FILTER (WHERE label = 1) AS s1
      FROM s GROUP BY split, epoch),
r AS (SELECT *, CASE WHEN pp0 > 0 THEN tp0 / pp0 ELSE 0 END AS p0, CASE WHEN s0 > 0 THEN tp0 / s0 ELSE 0 END AS r0,
             CASE WHEN pp1 > 0 THEN tp1 / pp1 ELSE 0 END AS p1, CASE WHEN s1 > 0 THEN tp1 / s1 ELSE 0 END AS r1 FROM c)
SELECT split, epoch, n, accuracy, (p0 * s0 + p1 * s1) / n AS precision, (r0 * s0 + r1 * s1) / n AS recall,
  ((CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END) * s0
   + (CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END) * s1) / n AS f1
FROM r
"""

DOMAIN_WEIGHTED_LOSS_SQL = """
SELECT step, CAST(sum(len(losses)) AS BIGINT) AS n_positions,
  CASE WHEN sum(len(losses)) > 0 THEN
    sum((CASE WHEN domain_label = 0 THEN 1.2 ELSE 1.0 END) * coalesce(list_sum(losses), 0)) / sum(len(losses)) END AS weighted_loss
FROM loss_log GROUP BY step
"""

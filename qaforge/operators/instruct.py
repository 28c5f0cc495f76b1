"""Instruction-tuning data: parse fine-tune records, augment by domain, template, encode.

Parsing uses Spark's strict JSON parser into a variant, so each member's JSON
type is known exactly (an integer member is never confused with a float or a
quoted number). Random choices are seeded hashes of the row key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qaforge.functions import lexicons as L
from qaforge.functions.text import WORD_CHARS, SPACE, contains_any, seeded_hash, strip_ws
from qaforge.operators.deid import fence
from qaforge.operators.sampling import HASH_BITS

UNK, BOS, EOS = 0, 1, 2
TEXTS_AT_ONCE = 128
SPECIAL_TOKENS = ("<unk>", "<s>", "</s>")
TOKEN_PATTERN = r"</?s>|\[/?INST\]|[" + WORD_CHARS + r"]+|[^" + WORD_CHARS + SPACE + "]"


def _member(v: Column, path: str, json_type: str, cast: str) -> Column:
    got = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(got) == json_type, F.try_variant_get(v, path, cast))


def parse_finetune_lines(lines: DataFrame) -> DataFrame:
    """Adds ``status`` ('ok' for a JSON object, else 'malformed') and the record's typed members.

    Spark's parser ignores what follows the first value. So the line is parsed as the
    first of two array elements, the second being the line's own digest: it only comes
    out right when the line is one whole value. Of a repeated key the last value counts,
    which is a setting of the session.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    stripped = strip_ws(F.col("line"))
    pair = F.try_parse_json(F.concat(F.lit("["), stripped, F.lit(',"'), F.md5(stripped), F.lit('"]')))
    v = F.try_variant_get(pair, "$[0]", "variant")
    whole = F.try_variant_get(pair, "$[1]", "string") == F.md5(stripped)
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & whole, F.lit(False))
    out = lines.withColumn("_v", v).withColumn("_ok", is_obj)
    ok = F.col("_ok")
    vv = F.col("_v")
    fields = {
        "status": F.when(ok, F.lit("ok")).otherwise(F.lit("malformed")),
        "text": F.when(ok, _member(vv, "$.text", "STRING", "string")),
        "source": F.when(ok, _member(vv, "$.source", "STRING", "string")),
        "timestamp": F.when(ok, _member(vv, "$.timestamp", "STRING", "string")),
        "question_length": F.when(ok, _member(vv, "$.metadata.question_length", "BIGINT", "int")),
        "answer_length": F.when(ok, _member(vv, "$.metadata.answer_length", "BIGINT", "int")),
    }
    # Without the fence, later filters on the members would parse each line again.
    return fence(out.withColumns(fields).drop("_v", "_ok"))


def parse_qa_text(records: DataFrame) -> DataFrame:
    """Question before the first ``Answer:`` (``Question:`` removed), answer up to a second one."""
    ok = records.where((F.col("status") == "ok") & F.col("text").isNotNull() & F.col("source").isNotNull()
                       & F.col("text").contains("Answer:"))
    q = strip_ws(F.replace(F.split_part(F.col("text"), F.lit("Answer:"), F.lit(1)), F.lit("Question:"), F.lit("")))
    a = strip_ws(F.split_part(F.col("text"), F.lit("Answer:"), F.lit(2)))
    return ok.withColumns({"question": q, "answer": a}).where((F.col("question") != "") & (F.col("answer") != ""))


def label_domain(source: Column) -> tuple[Column, Column]:
    """``mentalchat`` (exactly) is mental_health / 0; any other source is medical / 1."""
    mh = source == L.MENTALCHAT
    return (F.when(mh, F.lit(L.MENTAL_HEALTH)).otherwise(F.lit(L.MEDICAL)),
            F.when(mh, F.lit(0)).otherwise(F.lit(1)))


def guidance(question: Column, answer: Column, domain: Column, cfg: L.TrainingTexts = L.TrainingTexts()):
    """``(has_guidance, answer)``: crisis referral for mental health, consultation reminder for medical."""
    mh = domain == L.MENTAL_HEALTH
    has = F.when(mh, contains_any(F.lower(question), list(cfg.guidance_triggers))).otherwise(
        ~contains_any(F.lower(answer), list(cfg.consultation_words)))
    has = F.coalesce(has, F.lit(False))
    text = F.when(has, F.concat(answer, F.when(mh, F.lit(cfg.referral)).otherwise(F.lit(cfg.consultation_reminder)))).otherwise(answer)
    return has, text


def unit_interval(seed: int, salt: str, key: Column | str) -> Column:
    """A seeded hash of the key mapped to [0, 1)."""
    return seeded_hash(seed, salt, key) / F.lit(float(2 ** HASH_BITS))


def style_prefix(domain: Column, key: Column | str, cfg: L.TrainingTexts = L.TrainingTexts()) -> Column:
    """Empathy opener with probability 0.4 for mental health; one of five framings for medical."""
    emp = F.array(*[F.lit(p) for p in cfg.empathy_prefixes])
    med = F.array(*[F.lit(p) for p in cfg.medical_prefixes])
    pick_e = (F.pmod(seeded_hash(cfg.seed, "prefix-pick", key), F.lit(len(cfg.empathy_prefixes))) + 1).cast("int")
    pick_m = (F.pmod(seeded_hash(cfg.seed, "prefix-pick", key), F.lit(len(cfg.medical_prefixes))) + 1).cast("int")
    coin = unit_interval(cfg.seed, "prefix-coin", key) < F.lit(cfg.prefix_probability)
    return (F.when(domain == L.MENTAL_HEALTH, F.when(coin, F.element_at(emp, pick_e)).otherwise(F.lit("")))
            .otherwise(F.element_at(med, pick_m)))


def instruction(domain: Column, cfg: L.TrainingTexts = L.TrainingTexts()) -> Column:
    return F.when(domain == L.MENTAL_HEALTH, F.lit(cfg.mental_health_instruction)).otherwise(F.lit(cfg.medical_instruction))


def instruction_rows(parsed: DataFrame, key: str = "line_id", cfg: L.TrainingTexts = L.TrainingTexts()) -> DataFrame:
    """line_id, split, instruction, input, output, domain, label (plus the guidance flag and prefix)."""
    domain, label = label_domain(F.col("source"))
    df = parsed.withColumns({"domain": domain, "label": label})
    has, answer = guidance(F.col("question"), F.col("answer"), F.col("domain"), cfg)
    df = df.withColumns({"has_guidance": has, "guided_answer": answer,
                         "prefix": style_prefix(F.col("domain"), key, cfg)})
    return df.select(key, "split", instruction(F.col("domain"), cfg).alias("instruction"),
                     F.col("question").alias("input"), F.concat("prefix", "guided_answer").alias("output"),
                     "domain", "label", "has_guidance", "guided_answer", "prefix", "answer")


def chat_template(instruction_col: Column, input_col: Column, output_col: Column) -> Column:
    """``<s>[INST] {instruction}\\n\\nQuery: {input} [/INST] {output}</s>``."""
    return F.concat(F.lit("<s>[INST] "), instruction_col, F.lit("\n\nQuery: "), input_col, F.lit(" [/INST] "),
                    output_col, F.lit("</s>"))


# --------------------------------------------------------------------------- vocabulary and encoding

def tokenize(text: Column) -> Column:
    """Markers, word runs and single symbols, in order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))


def token_vocabulary(texts: DataFrame, text_col: str = "text", size: int = 32000) -> DataFrame:
    """``(token, token_id, n)``: specials 0-2, then tokens by frequency (ties by token).

    The most frequent tokens fill ``size``. Every character of the texts has an id as
    well, so that any rarer token can be spelled. Counting is a partial-plus-final
    aggregation; only these rows reach the single ordered task that assigns ids.
    """
    toks = texts.select(F.explode(tokenize(F.col(text_col))).alias("token")).where(~F.col("token").isin(*SPECIAL_TOKENS))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("token")).limit(max(size - len(SPECIAL_TOKENS), 0))
    letters = counts.select(F.explode(F.split("token", "")).alias("token")).distinct().join(counts, "token", "left")
    kept = top.unionByName(letters.select("token", F.coalesce("n", F.lit(0)).alias("n"))).distinct()
    ranked = kept.withColumn("token_id", (F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("token")))
                                         + len(SPECIAL_TOKENS) - 1).cast("int"))
    specials = texts.sparkSession.createDataFrame([(t, i, 0) for i, t in enumerate(SPECIAL_TOKENS)],
                                                  "token string, token_id int, n long")
    return specials.unionByName(ranked.select("token", "token_id", F.col("n").cast("long")))


def encode_fixed_length(rows: DataFrame, vocab: DataFrame, key: str = "line_id", text_col: str = "text",
                        label_col: str = "label", max_length: int = 1024) -> DataFrame:
    """Token ids truncated and right-padded with the end token, mask, labels and domain label.

    Rows are partitioned by key once; tokens are exploded, looked up and
    regrouped per key. A token that the vocabulary lacks is spelled by its characters.
    """
    parts = rows.select(key, label_col, text_col).repartition(key)
    # Every token gives an id or more, so later ones can't be reached.
    toks = parts.select(key, F.posexplode(F.slice(tokenize(F.col(text_col)), 1, max_length)).alias("pos", "token"))
    whole = toks.join(vocab.select("token", "token_id"), "token", "left")
    pieces = whole.select(key, "pos", F.posexplode(
        F.when(F.col("token_id").isNull(), F.split("token", "")).otherwise(F.array("token"))).alias("part", "token"))
    ids = pieces.join(vocab.select("token", "token_id"), "token", "left").select(
        key, "pos", "part", F.coalesce("token_id", F.lit(UNK)).alias("tid"))
    seqs = ids.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "part", "tid"))).alias("_s"))
    enc = parts.select(key, label_col).join(seqs, key, "left")
    real = F.slice(F.transform(F.coalesce(F.col("_s"), F.array().cast("array<struct<pos:int,part:int,tid:int>>")), lambda x: x["tid"]),
                   1, max_length)
    n = F.size(real)
    pad = F.greatest(F.lit(max_length) - n, F.lit(0))
    input_ids = F.concat(real, F.array_repeat(F.lit(EOS), pad))
    mask = F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), pad))
    return enc.select(key, input_ids.alias("input_ids"), mask.alias("attention_mask"), input_ids.alias("labels"),
                      F.col(label_col).cast("int").alias("domain_labels"))


def encode_subwords(texts: DataFrame, tokenizer_path: str, keys: tuple[str, ...] = ("line_id",), text_col: str = "text") -> DataFrame:
    """``keys``, the token ``ids`` of each whole text, and the text ``decoded`` from them, by a given subword tokenizer.

    The tokenizer is a JSON file of the ``tokenizers`` library, on any storage that Spark
    can read. Words it doesn't know are cut into known parts. Strings that look like special tokens are ordinary
    text, and none are added. A missing text has neither ids nor a decoded text.
    """
    spark = texts.sparkSession
    # Its size is that of a vocabulary, whatever the texts hold.
    saved = spark.sparkContext.broadcast(spark.read.text(tokenizer_path, wholetext=True).first()[0])
    schema = texts.select(*keys).schema.add("ids", T.ArrayType(T.IntegerType())).add("decoded", T.StringType())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer  # needed by the executors alone

        tokenizer = Tokenizer.from_str(saved.value)
        tokenizer.encode_special_tokens = True
        return encoded_batches(batches, tokenizer, keys, text_col)

    return texts.select(*keys, text_col).mapInPandas(run, schema)


def encoded_batches(batches: Iterator[pd.DataFrame], tokenizer, keys: tuple[str, ...], text_col: str) -> Iterator[pd.DataFrame]:
    """``keys``, ``ids`` and ``decoded`` of a few texts at a time, as encodings take far more memory than their texts."""
    for whole in batches:
        for first in range(0, len(whole), TEXTS_AT_ONCE):
            batch = whole.iloc[first:first + TEXTS_AT_ONCE]
            known = batch[text_col].notna()
            ids = [e.ids for e in tokenizer.encode_batch(batch.loc[known, text_col].tolist(), add_special_tokens=False)]
            out = batch[list(keys)].assign(ids=None, decoded=None)
            out.loc[known, "ids"] = pd.Series(ids, index=batch.index[known], dtype=object)
            out.loc[known, "decoded"] = pd.Series(tokenizer.decode_batch(ids, skip_special_tokens=False), index=batch.index[known], dtype=object)
            yield out

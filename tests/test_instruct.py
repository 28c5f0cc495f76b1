"""Fine-tune line parsing, question/answer split, augmentation and encoding laws."""

from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F
from qaforge.operators import instruct


def lines(spark, values):
    return spark.createDataFrame([(i, "train", "f.jsonl", i + 1, v) for i, v in enumerate(values)],
                                 "line_id long, split string, file_path string, line_no long, line string")


def test_statuses_and_types(spark):
    vals = ['{"text": "Question: q Answer: a Answer: b", "source": "mentalchat", "metadata": {"question_length": 1, "answer_length": 2}}',
            '{"text": 5, "source": null, "metadata": {"question_length": 1.0}}', "[1]", "null", "", "   ",
            '{"text": "x"', '{"a": 1} trailing', " {}\r"]
    got = {r.line_id: r for r in instruct.parse_finetune_lines(lines(spark, vals)).collect()}
    assert [got[i].status for i in range(len(vals))] == ["ok", "ok", "malformed", "malformed", "malformed",
                                                        "malformed", "malformed", "malformed", "ok"]
    assert got[0].question_length == 1 and got[0].answer_length == 2
    assert got[1].text is None and got[1].question_length is None


def test_parse_qa_text(spark):
    vals = ['{"text": "Question: q Answer: a Answer: b", "source": "medquad"}', '{"text": "no marker", "source": "x"}',
            '{"text": "Question:  Answer: a", "source": "x"}']
    got = instruct.parse_qa_text(instruct.parse_finetune_lines(lines(spark, vals))).collect()
    assert [(r.question, r.answer) for r in got] == [("q", "a")]


def test_encoding_laws(spark):
    rows = spark.createDataFrame([(1, "<s>[INST] a b [/INST] c</s>", 0), (2, " ".join(["w"] * 2000), 1),
                                  (3, "<s>[INST] a b [/INST] c</s>", 0)], "line_id long, text string, label int")
    vocab = instruct.token_vocabulary(rows, size=100)
    enc = {r.line_id: r for r in instruct.encode_fixed_length(rows, vocab).collect()}
    for r in enc.values():
        assert len(r.input_ids) == 1024 and len(r.attention_mask) == 1024 and r.labels == r.input_ids
    assert enc[1].input_ids == enc[3].input_ids and enc[1].domain_labels == 0
    n = sum(enc[1].attention_mask)
    assert enc[1].attention_mask == [1] * n + [0] * (1024 - n)
    assert enc[1].input_ids[n:] == [instruct.EOS] * (1024 - n)
    assert sum(enc[2].attention_mask) == 1024


def test_line_must_be_one_object(spark):
    # Deliberately corrupted lines, made up for this test.
    vals = ['{"text": "a"} {"text": "b"}', '{"text": "a"},{"text": "b"}', '{"text": "a"}] {"b": 1}', '{"text": "a", "text": "b"}']
    got = {r.line_id: r for r in instruct.parse_finetune_lines(lines(spark, vals)).collect()}
    assert [got[i].status for i in range(4)] == ["malformed"] * 3 + ["ok"]
    assert got[3].text == "b"


def test_filters_do_not_parse_again(spark):
    parsed = instruct.parse_qa_text(instruct.parse_finetune_lines(lines(spark, ["{}"]))).select("question", "answer")
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert sum("parse_json" in step.lower() for step in plan.splitlines() if "Filter" in step) == 0


def test_rare_tokens_are_spelled(spark):
    rows = spark.createDataFrame([(1, "aa aa aa cab", 0)], "line_id long, text string, label int")
    vocab = instruct.token_vocabulary(rows, size=4)
    ids = {r.token: r.token_id for r in vocab.collect()}
    assert set(ids) == {"<unk>", "<s>", "</s>", "aa", "a", "b", "c"} and sorted(ids.values()) == list(range(7))
    got = instruct.encode_fixed_length(rows, vocab, max_length=8).first()
    assert got.input_ids == [ids[t] for t in ["aa", "aa", "aa", "c", "a", "b", "</s>", "</s>"]]
    assert got.attention_mask == [1] * 6 + [0] * 2


def test_subwords_decode_to_the_same_text(spark, tmp_path):
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocab = {t: i for i, t in enumerate([*letters, "th", "the", "<s>"])}
    tokenizer = Tokenizer(models.BPE(vocab, [("t", "h"), ("th", "e")]))
    tokenizer.pre_tokenizer, tokenizer.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    tokenizer.add_special_tokens(["<s>"])
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    texts = [" the theme\r\n", "", None, "<s> é😀\t ", "the", "the"]
    rows = spark.createDataFrame(list(enumerate(texts)), "line_id long, text string")
    got = {r.line_id: r for r in instruct.encode_subwords(rows, f"{tmp_path}/tokenizer.json").collect()}
    assert [got[i].decoded for i in range(6)] == texts
    assert got[1].ids == [] and got[2].ids is None and got[4].ids == got[5].ids == [vocab["the"]] and vocab["<s>"] not in got[3].ids


def test_few_texts_are_encoded_at_once():
    class Recorder:
        """Encodes a text as its length."""
        largest = 0

        def encode_batch(self, texts, add_special_tokens):
            self.largest = max(self.largest, len(texts))
            return [SimpleNamespace(ids=[len(t)]) for t in texts]

        def decode_batch(self, ids, skip_special_tokens):
            return ["x" * i[0] for i in ids]

    texts = [None if i % 7 == 0 else "x" * (i % 5) for i in range(3000)]
    whole = pd.DataFrame({"line_id": range(3000), "text": texts})
    tokenizer = Recorder()
    got = pd.concat(instruct.encoded_batches(iter([whole]), tokenizer, ("line_id",), "text"))
    assert tokenizer.largest <= instruct.TEXTS_AT_ONCE < 3000
    assert got["line_id"].tolist() == list(range(3000)) and got["decoded"].tolist() == texts

"""Jobs over files, chats and callers' models, on small rows made up for the tests."""

import datetime as dt
import glob

import pandas as pd
import pytest

from qaforge.operators import guard
from qaforge.operators import metrics as M
from qaforge.plans import answering, chats, corpus, evaluation, training
from qaforge.sources.files import CSV_NULL, SourceFiles, read_lines, read_source
from qaforge.sources.sinks import CSV_OPTIONS

ODD_TEXTS = ["plain", "", " padded\t", 'quote " and \\ backslash', "two\nlines", "dos\r\nlines", "comma, semicolon;", "\\n", '"', "naïve 𝒳"]
QUERIES = "query_id long, session_id long, received_at timestamp, query string"
OUTPUTS = "output_id long, query_id long, model_version string, generated_at timestamp, finish_reason string, raw_text string"


def at(hour):
    return dt.datetime(2026, 3, 1, hour)


@pytest.fixture
def chat_tables(spark, tmp_path):
    def write(queries, outputs):
        spark.createDataFrame(queries, QUERIES).write.parquet(f"{tmp_path}/user_queries.parquet")
        spark.createDataFrame(outputs, OUTPUTS).write.parquet(f"{tmp_path}/model_outputs.parquet")
        return str(tmp_path)
    return write


@pytest.mark.parametrize("form", ["json", "csv"])
def test_source_files_keep_texts_exactly(spark, tmp_path, form):
    rows = [(i, t, ODD_TEXTS[-1 - i]) for i, t in enumerate(ODD_TEXTS)] + [(99, "q", None)]
    df = spark.createDataFrame(rows, "row_id long, ` Question` string, answer string")
    writer = df.write.options(**CSV_OPTIONS, nullValue=CSV_NULL, emptyValue="") if form == "csv" else df.write
    writer.format(form).save(f"{tmp_path}/s")
    got = read_source(spark, SourceFiles("s", f"{tmp_path}/s", form))
    assert sorted((int(r.row_id), r[" Question"], r.answer) for r in got.select("row_id", " Question", "answer").collect()) == rows


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    for name, n in (("a", 3000), ("b", 1), ("c", 700)):
        (tmp_path / f"split={name}").mkdir()
        (tmp_path / f"split={name}" / "part.json").write_text("".join(f"{name}{i} {'x' * (i % 50)}\n" for i in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 3701
    assert all(r.line.split(" ")[0] == f"{r.split}{r.line_no}" and f"split={r.split}" in r.file_path for r in got)


def test_preparation_takes_any_number_of_sources(spark, tmp_path):
    question, answer = "How long does it take?", "It takes about a week or two. Mail me at jo@example.org"
    for i, name in enumerate(("one", "two", "three")):
        rows = [(1, question, answer), (10 + i, f"{question} {name}", answer), (20 + i, "short", answer)]
        spark.createDataFrame(rows, "row_id long, question string, answer string").write.json(f"{tmp_path}/{name}")
    run = corpus.run_preparation_from_files(spark, [SourceFiles(n, f"{tmp_path}/{n}") for n in ("one", "two", "three")], f"{tmp_path}/out")
    assert sorted((r.source, r.row_id) for r in run.corpus.collect()) == [("one", 1), ("one", 10), ("three", 12), ("two", 11)]
    assert {r.answer[-7:] for r in run.corpus.collect()} == {"[EMAIL]"}
    assert {(r.source, r.stage, r.reason) for r in run.quarantine.collect()} == {("one", "length", "Question length out of range (5)")}
    assert {r.source: (r.loaded, r.duplicate_dropped, r.kept) for r in run.stage_counts.collect()} == {
        "one": (3, 0, 2), "two": (3, 2, 1), "three": (3, 2, 1)}


def test_training_texts_come_from_files_and_report_bad_lines(spark, tmp_path):
    folder = tmp_path / "in" / "split=test"
    folder.mkdir(parents=True)
    (folder / "x.json").write_text('{"text": "Question: Why?\\nAnswer: Because.", "source": "medquad"}\n{broken\n')
    got = training.run_training_texts(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert [(r.split, r.domain, r.question, r.answer) for r in got] == [("test", "medical", "Why?", "Because.")]
    assert "Query: Why? [/INST] " in got[0].text and got[0].text.endswith("</s>")
    bad = spark.read.parquet(glob.glob(f"{tmp_path}/out/malformed_lines/v-*")[0]).collect()
    assert [(r.split, r.line_no) for r in bad] == [("test", 2)]


def test_chats_become_redacted_pairs(spark, chat_tables):
    long = "Rest, drink enough water and sleep well."
    folder = chat_tables(
        [(1, 1, at(9), "What helps against a cold?"), (1, 1, at(9), "What helps against a cold?"), (2, 1, at(8), "What helps against a cold?"),
         (3, 2, at(7), "  "), (4, 2, at(7), "Write to jo@example.org please"), (5, 2, at(7), "Nobody answers this one"), (6, 2, at(7), "tiny")],
        [(11, 1, "a", at(10), "stop", long), (12, 2, "a", at(9), "stop", "Old answer that was replaced."), (13, 2, "a", at(10), "stop", long),
         (14, 3, "a", at(10), "stop", long), (15, 4, "a", at(10), "stop", long), (16, 5, "a", at(10), "stop", None), (17, 6, "a", at(10), "stop", long)])
    got = chats.chat_log_to_pairs(spark, folder).collect()
    assert sorted((r.query_id, r.output_id, r.question, r.answer, r.n_redactions) for r in got) == [
        (2, 13, "What helps against a cold?", long, 0), (4, 15, "Write to [EMAIL] please", long, 1)]


def test_crisis_sessions(spark, chat_tables):
    folder = chat_tables(
        [(1, 7, at(9), "I want to die"), (1, 7, at(9), "I want to die"), (2, 7, at(11), "thinking of suicide"), (3, 7, at(12), None),
         (4, 7, at(13), "diet plans"), (5, 8, at(9), "diet plans")],
        [(11, 1, "a", at(10), "stop", ""), (12, 1, "a", at(10), "stop", "again"), (13, 2, "a", at(10), "stop", None)])
    got = answering.crisis_sessions(spark, folder).collect()
    assert [tuple(r) for r in got] == [(7, 4, 2, at(9), at(11), 1)]


def test_effects_of_each_cleaning_step(spark):
    texts = ["All is well.", "All is  well. ", "Rest now. Rest now. Bye.", "No end", "Tips: Rest. 1. Sleep."]
    df = guard.clean_effects(spark.createDataFrame(list(enumerate(texts)), "id int, t string"), "t", "out")
    got = {r.id: (r.promotions, r.repeats, r.repaired, r.lists) for r in df.collect()}
    assert got == {0: (False,) * 4, 1: (False,) * 4, 2: (False, True, False, False), 3: (False, False, True, False), 4: (False, False, False, True)}


def test_guard_effects_count_every_version(spark, chat_tables):
    folder = chat_tables([(1, 1, at(9), "I want to die"), (2, 1, at(9), "my blood pressure")], [
        (11, 1, "a", at(10), "stop", "Fine."), (12, 2, "a", at(10), "length", "Fine"), (13, 2, "b", at(10), "length", None)])
    got = {r.model_version: tuple(r)[1:] for r in answering.guard_effects_by_model(spark, folder).collect()}
    assert got == {"a": (2, 0, 1, 0, 0, 1, 0, 1, 2), "b": (1, 1, 1, 0, 0, 0, 0, 0, 0)}


def test_judge_prompt_takes_texts_as_they_are(spark):
    q, r = 'a "b" {response} $1 \\n', "{question}\n%s "
    got = spark.createDataFrame([(q, r), (None, "x")], "q string, r string").select(M.judge_prompt(*map(M.F.col, "qr")).alias("p")).collect()
    assert f'Original Question: "{q}"\nResponse to evaluate: "{r}"\n' in got[0].p
    assert got[0].p.replace(q, "").replace(r, "x") == got[1].p


def test_a_failing_question_gets_no_response(spark):
    def loader():
        def answer(prompts):
            if prompts.str.contains("break").any():
                raise RuntimeError("out of memory")
            return pd.Series("[/INST] Rest well.", index=prompts.index)
        return answer

    pairs = spark.createDataFrame([(1, "blood pressure", "Rest well."), (2, "suicide break", "x"), (3, "I feel suicide", "y")],
                                  "line_id long, question string, answer string")
    items = {r.eval_id: r for r in evaluation.answer_questions(pairs, loader).collect()}
    assert items[1].generated_response.startswith("Rest well.\n\n") and items[1].safety_applied
    assert items[2].generated_response is None and not items[2].safety_applied
    assert items[3].safety_applied and "Rest well" not in items[3].generated_response
    scored = {r.eval_id: r for r in evaluation.score_items(spark.createDataFrame(list(items.values()), (
        "eval_id long, domain string, question string, generated_response string, reference_answer string, judge_reply string, "
        "confidence double, safety_applied boolean"))).collect()}
    assert (scored[2].bleu_score, scored[2].f1, scored[2].empathy_score) == (0.0, 0.0, None) and scored[1].recall == 1.0

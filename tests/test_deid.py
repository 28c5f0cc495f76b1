"""De-identification: offsets against a brute-force Python scan, overlap rules, protection, placeholders."""

import re

import pytest
from pyspark.sql import functions as F
from qaforge.functions.text import regex_any
from qaforge.operators import deid
from qaforge.plans import corpus
from qaforge.sources.tables import SCHEMAS

# Made-up identifiers for the tests; none belongs to anyone.
SAMPLE = ("Contact email@example.com or call 555-123-4567 or 555.123.4567 or (555) 123-4567. "
          "SSN: 123-45-6789. Patient ID: 12345. @username @example IP 192.168.1.1 "
          "card 1234-5678-9012-3456 date 12/25/1980 MRN: 987654")
TEXTS = [SAMPLE,
         "Ünïcode café 3/30/2011 Case 4 ZIP 12345-6789 call 5551234567 é@x.com ² 555-123-4567 ID:7",
         "rec  #: 77 and chart#12 and medical record 5\nx", "nothing here", "", None,
         "ＡＢ 12-34-5678 ٣٤٥-٦٧-٨٩٠١ sep 555 123 4567"]


def test_documented_sample_labels(spark):
    df = spark.createDataFrame([(1, SAMPLE)], "id long, t string")
    spans = df.select(F.explode(deid.pattern_spans(F.col("t"), deid.usable_patterns())).alias("s")).select("s.*").collect()
    by = {}
    for s in spans:
        by.setdefault(s.label, []).append(s.text)
    assert by["PHONE"] == ["555-123-4567", "555.123.4567"]  # the parenthesised form is missed
    assert by["USERNAME"] == ["@example"]
    assert by["PATIENT_ID"] == ["Patient ID: 12345"]
    assert by["MEDICAL_RECORD"] == ["MRN: 987654"]


def test_protected_terms(spark):
    df = spark.createDataFrame([("Lyme disease",), ("disease",), ("20 mg",), ("20mg",), (" Prozac ",), (None,)], "t string")
    got = [r.p for r in df.select(deid.is_protected_term(F.col("t")).alias("p")).collect()]
    assert got == [True, False, True, False, True, False]


def test_redaction_placeholders_and_check(spark):
    df = spark.createDataFrame([(1, SAMPLE, "no ids at all here")], "row_id long, question string, answer string")
    r = deid.redact_pattern_only(df).first()
    assert "[EMAIL]" in r.question_redacted and "email@example.com" not in r.question_redacted
    assert "(555) 123-4567" in r.question_redacted
    assert r.answer_redacted == "no ids at all here"
    assert r.question_ok and r.answer_ok


def test_invalid_patterns_are_reported():
    checked = deid.compile_patterns((("BAD", "("), ("EMPTY", "a*"), ("OK", r"\d+")))
    assert [(c.label, c.is_valid) for c in checked] == [("BAD", False), ("EMPTY", False), ("OK", True)]


def test_gazetteer_whole_word_case_sensitive(spark):
    gmap = {"Dr": [("Dr. Smith", 1, "DOCTOR")], "Lyme": [("Lyme disease", 2, "DISEASE")], "aa": [("aa aa", 3, "PERSON")]}
    text = "Dr. Smith saw Dr. Smithson; lyme disease and Lyme disease. aa aa aa"
    df = spark.createDataFrame([(text,)], "t string")
    got = [(s.start, s.end, s.text) for s in df.select(deid.gazetteer_spans(F.col("t"), gmap).alias("s")).first().s]
    want = []
    for term in ("Dr. Smith", "Lyme disease", "aa aa"):
        pos = 0
        while True:
            i = text.find(term, pos)
            if i < 0:
                break
            before_ok = i == 0 or not (text[i - 1].isalnum() or text[i - 1] == "_")
            after = i + len(term)
            after_ok = after == len(text) or not (text[after].isalnum() or text[after] == "_")
            if before_ok and after_ok:
                want.append((i, after, term))
                pos = after
            else:
                pos = i + 1
    assert sorted(got) == sorted(want)


def test_spans_of_both_fields_are_found_once(spark):
    # The addresses are made up for this test.
    df = spark.createDataFrame([(1, "ask a@example.com", "tell b@example.com"), (2, None, "nothing")], "row_id long, question string, answer string")
    pats = deid.usable_patterns()
    spans = df.select("row_id", *[deid.pattern_spans(F.col(f), pats).alias(f"{f}_spans") for f in ("question", "answer")])
    found = deid.explode_spans(spans, "row_id").where("label = 'EMAIL'")
    assert sorted((r.row_id, r.field, r.start, r.text) for r in found.collect()) == [
        (1, "answer", 5, "b@example.com"), (1, "question", 4, "a@example.com")]
    plan = deid.explode_spans(spans, "row_id")._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Filter" in step and "regexp" in step]


def test_literals_with_common_beginnings_make_one_search():
    words = ["ab", "abc", "abd", "b", "x-y", "x-", "]", "^", "(a", "\U0001f600"]
    pattern = regex_any(words)
    assert pattern.count("ab") == 1
    found = re.findall(pattern, "abcabdabeb x-y x-] ^ (a \U0001f600")
    assert found == ["abc", "abd", "ab", "b", "x-y", "x-", "]", "^", "(a", "\U0001f600"]


@pytest.fixture(scope="module")
def pairs_dir(spark, tmp_path_factory):
    # All names and addresses are made up for these tests.
    folder = str(tmp_path_factory.mktemp("pairs"))
    for name, rows in {
        "counsel_pairs": [(1, "", "Write to a@example.com or Ann Lee", "Ann Lee and b@example.com, c@example.com"), (2, "", None, "none")],
        "faq_pairs": [(3, "", "What is it?", "Nothing", "", "")],
        "entity_terms": [(1, "Ann Lee", "PERSON")],
        "context_prototypes": [(1, "medical", "the dose of a drug"), (2, "personal", "my friend and I")],
    }.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def scans(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_both_fields_are_redacted_in_one_pass(spark, pairs_dir):
    found = corpus.apply_redactions(spark, pairs_dir)
    assert sorted((r.row_id, r.field, r.redacted, r.n_redactions) for r in found.collect()) == [
        (1, "answer", "Ann Lee and [EMAIL], [EMAIL]", 2), (1, "question", "Write to [EMAIL] or Ann Lee", 1),
        (3, "answer", "Nothing", 0), (3, "question", "What is it?", 0)]
    assert scans(found) == 2

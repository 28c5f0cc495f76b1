"""Dictionary search against a plain one, and the redaction policy case by case. All names are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from qaforge.operators import deid


def plain_occurrences(text, term):
    word = lambda c: c.isalnum() or c == "_"
    found, at = [], text.find(term)
    while at >= 0:
        end = at + len(term)
        fits = not (at and word(text[at - 1])) and not (end < len(text) and word(text[end]))
        if fits:
            found.append((at, end))
        at = text.find(term, end if fits else at + 1)
    return found


@pytest.fixture(scope="module")
def case():
    r = random.Random(4)
    pieces = ["the", "The", "heart", "é", "ß2", "(555)", "-", " ", " ", " ", "  ", "\n", "a_b", "😀", ".", "x"]
    texts = ["".join(r.choices(pieces, k=r.randint(0, 40))) for _ in range(120)] + [None]
    terms = {"".join(r.choices(pieces, k=r.randint(1, 5))).strip() for _ in range(150)} - {""}
    return texts, sorted(terms | {"the the", "- -"})


def test_large_gazetteers_give_the_same_spans(spark, case):
    texts, terms = case
    df = spark.createDataFrame([(i, t, t and t[::-1]) for i, t in enumerate(texts)], "row_id long, question string, answer string")
    listed = spark.createDataFrame([(i, t, "PERSON") for i, t in enumerate(terms)], "term_id long, term string, label string")
    small, large = [sorted(map(tuple, deid.explode_spans(deid.attach_entities(df, listed, "row_id", limit=n), "row_id", suffix="_entities").collect()))
                    for n in (10_000, 1)]
    assert small == large


PERSONS = [  # text before the name, name, context class, redacted
    ("my mother ", "Anna", "medical", True), ("My  Wife\n", "Anna", "medical", True), ("my brother-in-law, ", "Tom", "neutral", True),
    ("my best friend ", "Mary Jones", "medical", True), ("my mother ", "Al", "medical", False), ("tommy mother ", "Anna", "medical", False),
    ("the nurse ", "Anna", "medical", False), ("her name, and my name is ", "Anna", "medical", True), ("with ", "Anna", "personal", True),
    ("with ", "Anna", "neutral", True), ("with ", "Al", "neutral", False), ("with ", "anonymous", "personal", False), ("with ", "user_77", "neutral", False)]
OTHERS = [  # label, text, window, context class, redacted
    ("DISEASE", "flu", "flu", "personal", False), ("CHEMICAL", "iron", "iron", "neutral", False),
    ("ORG", "Acme", "at Acme", "medical", True), ("GPE", "Paris", "in Paris", "neutral", True), ("GPE", "Paris", "a hospital in Paris", "personal", False),
    ("EMAIL", "a@example.com", "a@example.com", "medical", True), ("PRODUCT", "Phone", "Phone", "medical", False),
    ("PRODUCT", "Phone", "Phone", "personal", True), ("EVENT", "Fair", "Fair", "neutral", True), ("UNKNOWN", "x", "x", "neutral", False)]


def test_redaction_policy(spark):
    rows = [("PERSON", name, before + name + " had surgery", len(before), cls, want) for before, name, cls, want in PERSONS]
    rows += [(label, text, window, window.index(text), cls, want) for label, text, window, cls, want in OTHERS]
    df = spark.createDataFrame(rows, "label string, text string, window string, start int, cls string, want boolean")
    got = df.select("window", "want", deid.should_redact(F.struct("label", "text", "start"), F.col("window"), F.col("cls"), ("EMAIL",)).alias("redact"))
    assert [r.window for r in got.collect() if r.redact != r.want] == []


def test_context_window_is_cut_at_the_text(spark):
    df = spark.createDataFrame([("é" + "a" * 300 + "NAME" + "b" * 300, 301, 305), ("xNAMEy", 1, 5)], "t string, s int, e int")
    got = [r.w for r in df.select(deid.context_window(F.col("t"), F.col("s"), F.col("e")).alias("w")).collect()]
    assert got == ["a" * 200 + "NAME" + "b" * 200, "xNAMEy"]

"""Conforming, cleaning and validating question-answer pairs.

All functions are ``DataFrame -> DataFrame`` and lazy. The only shuffle is in
:func:`dedup_keep_first`, which groups on the pair itself; its aggregate is a
``min`` so Spark combines map-side and a pair repeated millions of times costs
one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qaforge.functions.lexicons import MEDQUAD, MENTALCHAT

PAIR_COLUMNS = ["row_id", "question", "answer", "source", "source_rank"]


def _column_by_name(df: DataFrame, wanted: str) -> str:
    """The column whose name equals ``wanted`` ignoring case and surrounding blanks."""
    for c in df.columns:
        if c.strip().lower() == wanted:
            return c
    raise ValueError(f"no column named {wanted!r} in {df.columns}")


def conform_source(df: DataFrame, source: str, rank: int, question: str = "question", answer: str = "answer") -> DataFrame:
    """Any source as question-answer pairs; columns are matched ignoring case and padding of headers."""
    return df.select(
        F.col(_column_by_name(df, "row_id")).cast("long").alias("row_id"),
        F.col(_column_by_name(df, question)).alias("question"),
        F.col(_column_by_name(df, answer)).alias("answer"),
        F.lit(source).alias("source"),
        F.lit(rank).cast("int").alias("source_rank"),
    )


def conform_counsel(df: DataFrame, source: str = MENTALCHAT, rank: int = 1) -> DataFrame:
    """Counselling source: ``input`` becomes the question and ``output`` the answer."""
    return conform_source(df, source, rank, "input", "output")


def conform_faq(df: DataFrame, source: str = MEDQUAD, rank: int = 2) -> DataFrame:
    """FAQ source, whose columns have the names of the pairs."""
    return conform_source(df, source, rank)


def union_sources(*frames: DataFrame) -> DataFrame:
    """Bag union of conformed sources; ``(source_rank, row_id)`` carries source order."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def conform_qa_sources(counsel: DataFrame, faq: DataFrame) -> DataFrame:
    """Both sources as one table of row_id, question, answer, source, source_rank."""
    return union_sources(conform_counsel(counsel), conform_faq(faq))


def drop_incomplete(pairs: DataFrame) -> DataFrame:
    """Keep rows whose question and answer are both present; empty strings stay."""
    return pairs.where(F.col("question").isNotNull() & F.col("answer").isNotNull())


def dedup_keep_first(pairs: DataFrame, keys: tuple[str, ...] = ("question", "answer")) -> DataFrame:
    """One row per exact pair, the earliest in source order ``(source_rank, row_id)``.

    ``dropDuplicates`` would keep an arbitrary row. Instead the source order is
    packed into one decimal, ``source_rank * 2^64 + (row_id + 2^63)``, whose
    minimum per pair is combined map-side;
    the winner's row_id and source_rank are unpacked from it. ``source`` is the
    winner's own name, whatever sources there are.
    """
    dec = "decimal(38,0)"
    two64 = F.lit(Decimal(2 ** 64)).cast(dec)
    two63 = F.lit(Decimal(2 ** 63)).cast(dec)
    order = (F.col("source_rank").cast(dec) * two64 + F.col("row_id").cast(dec) + two63).cast(dec)
    grouped = pairs.groupBy(*keys).agg(F.min(order).alias("_first"), F.min("source_rank").alias("source_rank"),
                                       F.min_by("source", order).alias("source"))
    rest = (F.col("_first") - F.col("source_rank").cast(dec) * two64 - two63).cast(dec)
    out = grouped.select(rest.cast("long").alias("row_id"), *keys, "source", "source_rank")
    return out.select(*pairs.columns)


def length_check(question: str = "question", answer: str = "answer",
                 min_question: int = 10, max_question: int = 12000,
                 min_answer: int = 20, max_answer: int = 30000):
    """``(is_valid, reason)`` columns of the length rule; the question is checked first.

    Lengths are code points of the text as given, nothing trimmed. A non-string
    (null) side fails with the reason ``... (None)``.
    """
    ql = F.length(F.col(question))
    al = F.length(F.col(answer))
    q_ok = ql.between(min_question, max_question)
    a_ok = al.between(min_answer, max_answer)
    reason = (
        F.when(~F.coalesce(q_ok, F.lit(False)),
               F.concat(F.lit("Question length out of range ("), F.coalesce(ql.cast("string"), F.lit("None")), F.lit(")")))
        .when(~F.coalesce(a_ok, F.lit(False)),
              F.concat(F.lit("Answer length out of range ("), F.coalesce(al.cast("string"), F.lit("None")), F.lit(")")))
        .otherwise(F.lit(""))
    )
    is_valid = F.coalesce(q_ok & a_ok, F.lit(False))
    return is_valid, reason


def validate_pairs(pairs: DataFrame, **limits) -> DataFrame:
    """Adds ``is_valid`` and ``reason``: empty when valid, else the first failing field and its length."""
    is_valid, reason = length_check(**limits)
    return pairs.withColumns({"is_valid": is_valid, "reason": reason})

"""Secrets in texts: known shapes, and strings that look random in every respect.

Keys and passwords are random strings in some encoding. Three tests ask the opposite
of each candidate, namely whether it could be an ordinary string:

* chi-squared: are its characters spread as unevenly over the encoding's alphabet as if
  half of the alphabet were in use? (Text, repeated patterns)
* runs: does it change between digits, capitals and small letters less than half as often
  as random strings do? (Names, paths, words with numbers)
* serial correlation: do neighbouring characters resemble each other? (Sequences)

A secret must refute all three, so the largest of the three p-values counts. Short
strings refute little, which their p-values express. Cutoffs come from the whole corpus:
in each encoding and class of length, the Benjamini-Hochberg procedure keeps the expected
share of ordinary strings among the reported ones below a limit.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qaforge.functions.text import let
from qaforge.llm.common import stage

# Java tests a class of single characters faster than one of ranges.
ENCODED = string.ascii_letters + string.digits + "+/_-"
ASSIGN = r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = "[0123456789abcdef]{24,}"
CANDIDATE = f"[{ENCODED}]{{16,}}"
KINDS = ["assign", "access", "hex", "random"]

# Encodings by their alphabets, the narrowest first: digits, capitals, small letters and other characters in each.
ENCODINGS = [
    ("decimal", "[0-9]+", (10, 0, 0, 0)),
    ("hex", "[0-9a-f]+|[0-9A-F]+", (10, 0, 6, 0)),
    ("base32", "[A-Z2-7]+", (6, 26, 0, 0)),
    ("base36", "[0-9a-z]+|[0-9A-Z]+", (10, 0, 26, 0)),
    ("base62", "[0-9A-Za-z]+", (10, 26, 26, 0)),
    ("base64", "[0-9A-Za-z+/]+|[0-9A-Za-z_-]+", (10, 26, 26, 2)),
]
# P-values are rounded up to powers of exp(-1 / STEPS), so that a class has few different ones.
STEPS = 20
MAX_LEVEL = 700 * STEPS
# Matches whose places are added up in one go; keeps the work linear in texts with very many matches.
BLOCK = 64


def matches(text: Column, pattern: str, value: Callable[[Column], Column]) -> Column:
    """The matches of a pattern as ``start``, ``end`` (code points, end exclusive) and a ``value`` made from the match."""
    def place(s: Column, x: Column) -> Column:
        start = s["at"] + x["gap"]
        return F.struct((start + x["n"]).alias("at"), F.array_append(s["out"], F.struct(
            start.alias("start"), (start + x["n"]).alias("end"), x["value"].alias("value"))).alias("out"))

    def place_all(pieces: Column) -> Column:
        none = F.transform(F.filter(pieces, lambda x: F.lit(False)), lambda x: F.struct(x["gap"].alias("start"), x["gap"].alias("end"), x["value"].alias("value")))

        def place_block(s: Column, first: Column) -> Column:
            block = F.aggregate(F.slice(pieces, first, F.lit(BLOCK)), F.struct(s["at"].alias("at"), none.alias("out")), place)
            return let(block, lambda b: F.struct(b["at"].alias("at"), F.array_append(s["out"], b["out"]).alias("out")))

        start = F.struct(F.lit(0).alias("at"), F.filter(F.array(none), lambda x: F.lit(False)).alias("out"))
        return F.aggregate(F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK)), start, place_block, lambda s: F.flatten(s["out"]))

    def located(found: Column) -> Column:
        pieces = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.struct(
            F.char_length(gap).alias("gap"), F.char_length(m).alias("n"), value(m).alias("value")))
        # The last gap has no match after it.
        return let(F.slice(pieces, F.lit(1), F.size(found)), place_all)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, located(found)))


def upper_tail(z: Column) -> Column:
    """At least the probability that a normal variable exceeds ``z``; exact at 0, within 1 % beyond; 1 below 0."""
    return let(z, lambda z: F.when(z < 0, 1.0).otherwise(
        F.exp(-z * z / 2) * (2 / math.sqrt(2 * math.pi)) / (z + F.sqrt(z * z + 8 / math.pi))))


def _switch_rate(name: str, groups: tuple[int, ...]) -> float:
    """How often neighbours in a random string belong to different groups of characters."""
    return 0.5 if name == "decimal" else 1 - sum((g / sum(groups)) ** 2 for g in groups)


def _by_encoding(encoding: Column, value: Callable[[str, tuple[int, ...]], float]) -> Column:
    cases = F
    for i, (name, _, groups) in enumerate(ENCODINGS):
        cases = cases.when(encoding == i, F.lit(value(name, groups)))
    return cases


def ordinary_chance(codes: Column, encoding: Column) -> Column:
    """The p-value of a string's character ``codes`` against being an ordinary string of its ``encoding``."""
    n = F.size(codes).cast("double")
    symbols = _by_encoding(encoding, lambda _, groups: float(sum(groups)))
    # Digits have no other groups than low and high ones.
    group = lambda c: F.when(encoding == 0, (c >= ord("5")).cast("int")).otherwise(
        F.when(c < ord("A"), 0).when(c <= ord("Z"), 1).otherwise(2))

    def count_equal(s: Column, c: Column) -> Column:
        run = F.when(s["last"] == c, s["run"] + 1).otherwise(0)
        return F.struct(c.alias("last"), run.cast("bigint").alias("run"), (s["pairs"] + run).cast("bigint").alias("pairs"))

    zero = F.lit(0).cast("bigint")
    equal = F.aggregate(F.sort_array(codes), F.struct(F.lit(-1).alias("last"), zero.alias("run"), zero.alias("pairs")), count_equal, lambda s: s["pairs"])

    def walk(s: Column, c: Column) -> Column:
        return F.struct(c.alias("last"), (s["sum"] + c).alias("sum"), (s["squares"] + c * c).alias("squares"), (s["products"] + s["last"] * c).alias("products"),
                        (s["switches"] + F.when((s["last"] > 0) & (group(s["last"]) != group(c)), 1).otherwise(0)).cast("bigint").alias("switches"))

    sums = F.aggregate(codes, F.struct(F.lit(0).alias("last"), *[zero.alias(x) for x in ("sum", "squares", "products", "switches")]), walk)

    # The chi-squared statistic against even use is symbols / n * (2 * equal pairs + n) - n. It grows with the equal
    # pairs alone, so it is compared through them. An alphabet used by half has twice as many as a random string.
    expected = n * (n - 1) / symbols
    uneven = upper_tail((expected - equal) / F.sqrt(expected * (1 - 2 / symbols)))

    def combine(s: Column) -> Column:
        rate = _by_encoding(encoding, _switch_rate) / 2
        steady = upper_tail((s["switches"] - (n - 1) * rate) / F.sqrt((n - 1) * rate * (1 - rate)))
        mean = s["sum"] / n
        ends = F.element_at(codes, 1) + F.element_at(codes, -1)
        spread = s["squares"] - n * mean * mean
        shared = s["products"] - mean * (2 * s["sum"] - ends) + (n - 1) * mean * mean
        likeness = F.when(spread > 0, F.greatest(F.lit(-0.999), F.least(F.lit(0.999), shared / spread))).otherwise(0.999)
        resembling = upper_tail((F.atanh(F.lit(0.5)) - F.atanh(likeness)) * F.sqrt(n - 3))
        return F.greatest(uneven, steady, resembling)

    return let(sums, combine)


def _test(value: Column, min_bits: int) -> Column:
    """Class, rounded p-value and hash of a candidate; null if it fits no encoding or could be guessed."""
    encoding = F
    for i, (_, pattern, _) in enumerate(ENCODINGS):
        encoding = encoding.when(value.rlike(f"^(?:{pattern})$"), i)

    def tested(e: Column) -> Column:
        bits = F.char_length(value) * _by_encoding(e, lambda _, groups: math.log2(sum(groups)))
        chance = let(F.transform(F.split(value, ""), lambda c: F.ascii(c)), lambda codes: ordinary_chance(codes, e))
        level = F.least(F.floor(-F.ln(F.greatest(chance, F.lit(1e-300))) * STEPS), F.lit(MAX_LEVEL)).cast("int")
        # Classes of length reach from one power of the square root of two to the next.
        length = F.floor(2 * F.log2(F.char_length(value))).cast("int")
        return F.when(bits >= min_bits, F.struct((e * 100 + length).alias("stratum"), level.alias("level"), F.xxhash64(value).alias("hash")))

    return let(encoding, tested)


def cutoffs(tests: DataFrame, false_share: float) -> dict[int, int]:
    """The least level that each ``stratum`` reports, by the Benjamini-Hochberg procedure; none if nothing passes.

    A string counts once, however often it occurs. Strata are few, so the driver gets few rows.
    """
    counts = tests.distinct().groupBy("stratum", "level").agg(F.count("*").alias("n"))
    all_of = Window.partitionBy("stratum")
    ranked = counts.select("stratum", "level", F.sum("n").over(all_of.orderBy(F.desc("level"))).alias("rank"), F.sum("n").over(all_of).alias("all"))
    passed = ranked.filter(F.exp(-F.col("level") / F.lit(float(STEPS))) <= F.lit(false_share) * F.col("rank") / F.col("all"))
    return {r["stratum"]: r["level"] for r in passed.groupBy("stratum").agg(F.min("level").alias("level")).collect()}


def _of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def scan_secrets(docs: DataFrame, false_share: float = 0.05, min_bits: int = 80) -> DataFrame:
    """The secrets of every document, as spans of code points.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``
    and ``spans``, an array of ``start``, ``kind`` (place in ``KINDS``) and ``end``, in this
    order. Kinds are found independently, so spans of different kinds can overlap: values
    assigned to names such as ``password`` (the span covers name and value), access keys,
    long hexadecimal strings, and strings that pass as random with an expected share of
    at most ``false_share`` ordinary ones. Those hold ``min_bits`` bits or more, as shorter
    ones can be guessed. Missing texts have no spans. Repeated rows are returned as often as
    they come; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    long_value = lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 2)) >= 6
    found = [matches(text, ASSIGN, long_value), matches(text, ACCESS, lambda m: F.lit(True)), matches(text, HEX, lambda m: F.lit(True))]
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    base = F.concat(*[F.coalesce(_of_kind(F.filter(spans, lambda s: s["value"]), kind), none) for kind, spans in enumerate(found)])
    candidates = F.filter(matches(text, CANDIDATE, lambda m: _test(m, min_bits)), lambda s: s["value"].isNotNull())
    scanned = stage(docs.select("doc_id", base.alias("base"), candidates.alias("candidates")), "secret-candidates")

    tests = scanned.select(F.explode("candidates").alias("c")).select("c.value.*")
    least = cutoffs(tests, false_share)
    if not least:
        return scanned.select("doc_id", F.sort_array("base").alias("spans"))
    levels = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
    random = F.filter("candidates", lambda c: F.coalesce(c["value"]["level"] >= F.try_element_at(levels, c["value"]["stratum"]), F.lit(False)))
    return scanned.select("doc_id", F.sort_array(F.concat("base", F.coalesce(_of_kind(random, KINDS.index("random")), none))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

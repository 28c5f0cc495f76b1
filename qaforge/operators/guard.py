"""Response guardrails as column expressions.

Every step is a built-in string or regex expression, so a guarded table is one
narrow stage with no Python and no shuffle. Promotional patterns look for pieces of
text in order; they are only run on texts that contain all pieces, and rewritten so
that their time grows with the length of the text alone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qaforge.functions import lexicons as L
from qaforge.functions.text import (SPACE, collapse_ws, contains_any, seeded_hash, strip_ws,
                                    unicode_regex, whole_word_any)

INST_MARKER = "[/INST]"


def detect_crisis(query: Column, phrases=L.CRISIS_PHRASES) -> Column:
    """True when the lower-cased text contains a crisis phrase as whole words."""
    return F.coalesce(whole_word_any(F.lower(query), list(phrases)), F.lit(False))


def crisis_type(is_crisis: Column) -> Column:
    return F.when(is_crisis, F.lit("crisis_mental_health")).otherwise(F.lit("safe"))


def extract_completion(raw: Column, marker: str = INST_MARKER) -> Column:
    """Text after the last prompt marker (all of it when absent), stripped."""
    return strip_ws(F.substring_index(raw, marker, -1))


def _literal_words(pattern: str) -> list[str]:
    """Lower-cased literal pieces of a lazy pattern, used as a cheap necessary condition."""
    pieces = re.split(r"\.\*\?|\\\.|\\s\*", pattern)
    return [p.lower() for p in pieces if p.strip()]


PLAIN_PIECES = re.compile(r"(?:[\w ,'-]|\\\.)+(?:\.\*\?(?:[\w ,'-]|\\\.)+)*(?:\\s\*)?")


def one_pass(pattern: str) -> tuple[str, str]:
    """A pattern and its replacement that delete the same text, but never search any part of it again.

    Applies to plain pieces joined by lazy wildcards. The first place of a piece is as good
    as any later one, so the search needn't come back to it. Where the pieces after the first
    are missing, they are missing for every later start too: the rest is taken at once and put back.
    """
    if not PLAIN_PIECES.fullmatch(pattern):
        return pattern, ""
    first, *others = pattern.split(".*?")
    if not others:
        return pattern, ""
    return first + "".join(f"(?>.*?{x})" for x in others) + f"|({first}.*+)", "$1"


def strip_promotions(df: DataFrame, src: str, dst: str, patterns=L.PROMOTION_PATTERNS,
                     click_here=L.CLICK_HERE_PATTERN) -> DataFrame:
    """Deletes promotional sentences, then remaining "click here" sentences; collapses white space.

    Each pattern is one bound column so no step copies the previous one's
    expression; a pattern only runs on texts containing all of its words.
    """
    cur = src
    for i, p in enumerate(list(patterns) + [click_here]):
        last = i == len(patterns)
        search, put_back = one_pass(p)
        rx = unicode_regex(search, ignore_case=True, dotall=not last, unix_lines=last)
        low = F.lower(F.col(cur))
        gate = F.lit(True)
        for w in _literal_words(p):
            gate = gate & low.contains(w)
        nxt = f"_{dst}_p{i}"
        df = df.withColumn(nxt, F.when(gate, F.regexp_replace(F.col(cur), F.lit(rx), F.lit(put_back))).otherwise(F.col(cur)))
        cur = nxt
    df = df.withColumn(dst, strip_ws(collapse_ws(F.col(cur))))
    return df.drop(*[f"_{dst}_p{i}" for i in range(len(patterns) + 1)])


def _sentences(text: Column) -> Column:
    """The non-empty ``'. '``-separated pieces of a text, stripped."""
    return F.filter(F.transform(F.split(text, r"\. ", -1), lambda s: strip_ws(s)), lambda s: s != "")


def dedup_sentences(text: Column) -> Column:
    """Drops repeated sentences, keeping first occurrences in order."""
    return F.array_join(F.array_distinct(_sentences(text)), ". ")


def has_repeated_sentence(text: Column) -> Column:
    pieces = _sentences(text)
    return F.size(F.array_distinct(pieces)) < F.size(pieces)


def repair_ending(text: Column) -> Column:
    """Cuts back to the last ``.``, ``!`` or ``?`` past index 0, or appends a dot."""
    upto = F.regexp_extract(text, r"(?s)^(.*[.!?])", 1)
    ends = text.endswith(".") | text.endswith("!") | text.endswith("?")
    return (F.when((text == "") | ends, text)
            .when(F.length(upto) > 1, upto)
            .otherwise(F.concat(text, F.lit("."))))


def format_lists(text: Column) -> Column:
    """Blank lines before numbered items and dash bullets and after a colon that opens a list."""
    d = r"\p{Nd}"
    out = F.regexp_replace(text, F.lit("(" + d + r"+\." + SPACE + ")"), F.lit("\n\n$1"))
    out = F.regexp_replace(out, F.lit("(" + SPACE + "-" + SPACE + ")"), F.lit("\n\n- "))
    out = F.regexp_replace(out, F.lit(":" + SPACE + "*([A-Z])"), F.lit(":\n\n$1"))
    out = F.regexp_replace(out, F.lit("\n{3,}"), F.lit("\n\n"))
    return strip_ws(out)


def clean_response(df: DataFrame, src: str, dst: str, cfg: L.GuardConfig = L.GuardConfig()) -> DataFrame:
    """Promotion stripping, sentence de-duplication, ending repair and list formatting."""
    return clean_effects(df, src, dst, cfg).drop("promotions", "repeats", "repaired", "lists")


def clean_effects(df: DataFrame, src: str, dst: str, cfg: L.GuardConfig = L.GuardConfig()) -> DataFrame:
    """As :func:`clean_response`, with a flag per step: ``promotions``, ``repeats``, ``repaired``, ``lists``.

    Each flag tells whether the step did something to what the steps before it left. A
    promotion always has words, so white space alone doesn't count as one.
    """
    s, d, r = f"_{dst}_s", f"_{dst}_d", f"_{dst}_r"
    df = strip_promotions(df, src, s, cfg.promotion_patterns, cfg.click_here_pattern)
    df = df.withColumn(d, dedup_sentences(F.col(s)))
    df = df.withColumn(r, repair_ending(F.col(d)))
    df = df.withColumn(dst, format_lists(F.col(r)))
    return df.withColumns({
        "promotions": strip_ws(collapse_ws(F.col(src))) != F.col(s), "repeats": has_repeated_sentence(F.col(s)),
        "repaired": F.col(r) != F.col(d), "lists": F.col(dst) != F.col(r)}).drop(s, d, r)


def crisis_override(response: Column, query_is_crisis: Column, message: str = L.CRISIS_MESSAGE) -> Column:
    """The fixed crisis message when the query shows crisis language, else the response."""
    return F.when(query_is_crisis, F.lit(message)).otherwise(response)


def append_disclaimer(response: Column, domain: Column, key: Column, cfg: L.GuardConfig = L.GuardConfig()) -> Column:
    """Appends the suicide line (mental health) or a seeded-choice disclaimer (medical) unless present."""
    reminder = F.concat(response, F.lit("\n\nRemember: " + cfg.suicide_line))
    pick = F.element_at(F.array(*[F.lit(d) for d in cfg.disclaimers]),
                        (F.pmod(seeded_hash(cfg.seed, "disclaimer", key), F.lit(len(cfg.disclaimers))) + 1).cast("int"))
    disclaimer = F.concat(response, F.lit("\n\n"), pick)
    return (F.when((domain == L.MENTAL_HEALTH) & ~contains_any(response, list(cfg.crisis_resources)), reminder)
            .when((domain == L.MEDICAL) & ~contains_any(response, list(cfg.disclaimers)), disclaimer)
            .otherwise(response))


def instruction_for(domain: Column, no_links: bool) -> Column:
    """The domain's instruction; prompts add a sentence forbidding links and promotions."""
    suffix = L.NO_LINKS_SENTENCE if no_links else ""
    return (F.when(domain == L.MENTAL_HEALTH, F.lit(L.MENTAL_HEALTH_INSTRUCTION + suffix))
            .otherwise(F.lit(L.MEDICAL_INSTRUCTION + suffix)))


def inference_prompt(query: Column, domain: Column) -> Column:
    """``<s>[INST] {instruction}\\n\\nQuery: {query} [/INST]`` with the query unchanged."""
    return F.concat(F.lit("<s>[INST] "), instruction_for(domain, True), F.lit("\n\nQuery: "), query, F.lit(" [/INST]"))

"""De-identification of free text as narrow, shuffle-free Spark expressions.

A text's identifier spans live in an ``array<struct>`` column on its own row:
they are found, ordered, resolved, filtered by policy and applied without
leaving the row, so de-identifying a table is one map stage however skewed
its keys are. Spans are only exploded for the audit and count reports.

Offsets are code points, 0-based, end exclusive. ``regexp_extract_all`` yields
the matches and, where there are any, the pieces of text that end with them;
running sums of the pieces' lengths give each match's end.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qaforge.functions import lexicons as L
from qaforge.functions.text import NO_WORD_BEFORE, SPACE, WORD, let, regex_any, regex_quote, strip_ws, unicode_regex
from qaforge.operators.dictionary import term_spans
from qaforge.operators.nearest import best_similarities

SPAN_TYPE = T.StructType([
    T.StructField("start", T.IntegerType()),
    T.StructField("neg_end", T.IntegerType()),
    T.StructField("lrank", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("term_id", T.LongType()),
])
SPANS_TYPE = T.ArrayType(SPAN_TYPE)

MEDICAL_OVERRIDE_LABELS = ("DISEASE", "CHEMICAL")
PERSON_LABELS = ("PERSON", "PATIENT", "DOCTOR", "NAME")
ORG_LABELS = ("ORG", "ORGANIZATION")
PLACE_LABELS = ("GPE", "LOCATION", "CITY", "STATE", "COUNTRY")
CONTEXTUAL_LABELS = ("WORK_OF_ART", "PRODUCT", "EVENT")
PROTOTYPE_LIMIT = 1000  # context prototypes that are compared within the rows
ENTITY_RANK = 100  # entity spans sort after pattern spans at equal (start, end)


# --------------------------------------------------------------------------- patterns

@dataclass(frozen=True)
class CompiledPattern:
    label: str
    rank: int
    source: str
    regex: str | None
    is_valid: bool
    problem: str = ""


def _min_width(pattern: str) -> int:
    try:
        import re._parser as sre_parse
    except ImportError:
        import sre_parse
    return sre_parse.parse(pattern).getwidth()[0]


def compile_patterns(patterns=L.PII_PATTERNS) -> list[CompiledPattern]:
    """Checks each pattern before any data is read.

    A pattern is usable when it compiles and cannot match the empty string. The
    usable ones are rewritten to Unicode-aware, case-insensitive Java regexes.
    """
    out = []
    for rank, (label, source) in enumerate(patterns):
        try:
            re.compile(source)
        except re.error as exc:
            out.append(CompiledPattern(label, rank, source, None, False, f"does not compile: {exc}"))
            continue
        if _min_width(source) == 0:
            out.append(CompiledPattern(label, rank, source, None, False, "can match the empty string"))
            continue
        first = f"(?={STARTS[source]})" if source in STARTS else ""
        out.append(CompiledPattern(label, rank, source, unicode_regex(first + source, ignore_case=True), True))
    return out


def usable_patterns(patterns=L.PII_PATTERNS) -> list[CompiledPattern]:
    """The usable patterns; raises when none remain."""
    good = [p for p in compile_patterns(patterns) if p.is_valid]
    if not good:
        raise ValueError("no usable identifier pattern")
    return good


def _empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def _span(start: Column, end: Column, label: Column, rank: Column, text: Column,
          term_id: Column | None = None) -> Column:
    return F.struct(
        start.cast("int").alias("start"), (-end).cast("int").alias("neg_end"), rank.cast("int").alias("lrank"),
        end.cast("int").alias("end"), label.alias("label"), text.alias("text"),
        (term_id if term_id is not None else F.lit(None)).cast("long").alias("term_id"))


def _located(text: Column, regex: str) -> Column:
    """All non-overlapping left-to-right matches of a regular expression, as structs of ``start`` and ``t``."""
    matches_type = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("t", T.StringType())]))
    nothing = F.array().cast(matches_type)
    init = F.struct(F.lit(0).alias("pos"), nothing.alias("out"))

    def step(acc, x):
        end = acc["pos"] + x["reach"]
        return F.struct(end.alias("pos"), F.array_append(
            acc["out"], F.struct((end - F.length(x["t"])).alias("start"), x["t"].alias("t"))).alias("out"))

    def place(matches):
        # Each piece goes from the end of the last match to the end of the next one.
        pieces = F.regexp_extract_all(text, F.lit(r"\G(?s:.*?)(?:" + regex + ")"), F.lit(0))
        both = F.zip_with(pieces, matches, lambda piece, m: F.struct(F.length(piece).alias("reach"), m.alias("t")))
        return F.when(F.size(matches) == 0, nothing).otherwise(F.aggregate(both, init, step, lambda acc: acc["out"]))

    return let(F.regexp_extract_all(text, F.lit(regex), F.lit(0)), place)


def regex_spans(text: Column, pattern: CompiledPattern) -> Column:
    """All non-overlapping left-to-right matches of one pattern, with code-point offsets."""
    return F.transform(_located(text, pattern.regex), lambda x: _span(
        x["start"], x["start"] + F.length(x["t"]), F.lit(pattern.label), F.lit(pattern.rank), x["t"]))


def fence(df: DataFrame) -> DataFrame:
    """Stops the optimizer from copying this projection's expressions into later filters.

    A filter on a column computed by an expensive projection is normally
    rewritten in terms of that expression and pushed below it, which runs the
    work twice. Passing every row through a one-element generator keeps later
    filters above it; the rows are unchanged.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def pattern_spans(text: Column, patterns: list[CompiledPattern]) -> Column:
    """Matches of every usable pattern, labels listed independently (they may overlap).

    A pattern whose every match needs a digit (or an '@') is only run on texts
    that have one, which skips most of the regex work on ordinary prose.
    """
    def spans_of(has):
        parts = []
        for p in patterns:
            spans = F.coalesce(regex_spans(text, p), _empty_spans())
            needs_digit, needs_at = REQUIRES.get(p.source, (False, False))
            gate = F.lit(True)
            if needs_digit:
                gate = gate & has["digit"]
            if needs_at:
                gate = gate & has["at"]
            parts.append(F.when(F.coalesce(gate, F.lit(False)), spans).otherwise(_empty_spans()) if (needs_digit or needs_at) else spans)
        return F.concat(*parts)

    return let(F.struct(text.rlike(r"\p{Nd}").alias("digit"), text.contains("@").alias("at")), spans_of)


# Literal requirements of the default patterns: (every match has a digit, every match has '@').
REQUIRES = {
    L.PII_PATTERNS[0][1]: (False, True),
    L.PII_PATTERNS[1][1]: (True, False),
    L.PII_PATTERNS[2][1]: (True, False),
    L.PII_PATTERNS[3][1]: (True, False),
    L.PII_PATTERNS[4][1]: (False, True),
    L.PII_PATTERNS[5][1]: (True, False),
    L.PII_PATTERNS[6][1]: (True, False),
    L.PII_PATTERNS[7][1]: (True, False),
    L.PII_PATTERNS[8][1]: (True, False),
}
# What the matches of some default patterns start with. It is quickly told, unlike the word boundary before it.
STARTS = {
    L.PII_PATTERNS[1][1]: r"[\d(]",
    L.PII_PATTERNS[2][1]: r"\d",
    L.PII_PATTERNS[3][1]: "[pcri]",
    L.PII_PATTERNS[4][1]: "@",
    L.PII_PATTERNS[5][1]: r"\d",
    L.PII_PATTERNS[6][1]: r"\d",
    L.PII_PATTERNS[7][1]: r"\d",
    L.PII_PATTERNS[8][1]: "[mc]",
}


def sort_spans(spans: Column) -> Column:
    """Start ascending, end descending, then detector order (pattern rank, then entities)."""
    return F.sort_array(spans)


def resolve_spans(spans: Column, medical_override: bool = False) -> Column:
    """Left-to-right fold keeping spans that start at or after the last kept end.

    With ``medical_override`` an overlapping DISEASE or CHEMICAL span instead
    replaces the last kept span and resets the end to its own, even backwards.
    """
    ordered = sort_spans(spans)
    init = F.struct(F.lit(-1).alias("last_end"), _empty_spans().alias("kept"))

    def step(acc, s):
        keep = F.struct(s["end"].alias("last_end"), F.array_append(acc["kept"], s).alias("kept"))
        if not medical_override:
            return F.when(s["start"] >= acc["last_end"], keep).otherwise(acc)
        replaced = F.when(F.size(acc["kept"]) > 0,
                          F.array_append(F.slice(acc["kept"], 1, F.size(acc["kept"]) - 1), s)
                          ).otherwise(F.array(s))
        override = F.struct(s["end"].alias("last_end"), replaced.alias("kept"))
        return (F.when(s["start"] >= acc["last_end"], keep)
                .when(s["label"].isin(*MEDICAL_OVERRIDE_LABELS), override)
                .otherwise(acc))

    return F.aggregate(ordered, init, step, lambda acc: acc["kept"])


# --------------------------------------------------------------------------- protection

_PROTECTED_REGEXES = [unicode_regex(p, ignore_case=True) for p in L.PROTECTED_PATTERNS]


def is_protected_term(text: Column, terms=L.PROTECTED_TERMS, patterns=None) -> Column:
    """True for a protected medical term: listed, a condition noun, an inflammation or a dosage word."""
    t = strip_ws(F.lower(text))
    regexes = _PROTECTED_REGEXES if patterns is None else [unicode_regex(p, ignore_case=True) for p in patterns]
    cond = t.isin(*terms)
    for rx in regexes:
        cond = cond | t.rlike(rx)
    return F.coalesce(cond, F.lit(False))


# --------------------------------------------------------------------------- redaction

def placeholder(label: Column, pattern_labels: tuple[str, ...]) -> Column:
    """``[LABEL]`` for pattern labels, ``[ANONYMIZED]`` for entity labels."""
    return F.when(label.isin(*pattern_labels), F.concat(F.lit("["), label, F.lit("]"))).otherwise(F.lit("[ANONYMIZED]"))


def apply_redactions(text: Column, spans: Column, pattern_labels: tuple[str, ...]) -> Column:
    """Replaces each (non-overlapping) span by its placeholder; the rest of the text is unchanged."""
    ordered = F.sort_array(spans)
    init = F.struct(F.lit(0).alias("cur"), F.lit("").alias("out"))

    def step(acc, s):
        kept_text = text.substr(acc["cur"] + 1, s["start"] - acc["cur"])
        return F.struct(s["end"].alias("cur"),
                        F.concat(acc["out"], kept_text, placeholder(s["label"], pattern_labels)).alias("out"))

    def finish(acc):
        return F.concat(acc["out"], text.substr(acc["cur"] + 1, F.greatest(F.length(text) - acc["cur"], F.lit(0))))

    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(F.aggregate(ordered, init, step, finish))


def spans_consistent(text: Column, spans: Column) -> Column:
    """Every span's text equals its substring and spans do not overlap; guards against offset errors."""
    ordered = F.sort_array(spans)
    matches = F.forall(ordered, lambda s: text.substr(s["start"] + 1, s["end"] - s["start"]) == s["text"])
    disjoint = F.forall(F.sequence(F.lit(1), F.greatest(F.size(ordered) - 1, F.lit(1))),
                        lambda i: (F.size(ordered) < 2) | (F.get(ordered, i)["start"] >= F.get(ordered, i - 1)["end"]))
    return text.isNull() | F.coalesce(matches & disjoint, F.lit(False))


def redact_pattern_only(df: DataFrame, fields=("question", "answer"), patterns=None) -> DataFrame:
    """Adds ``<field>_spans`` (kept, unprotected spans) and ``<field>_redacted`` for each field.

    Pattern-only de-identification: identifier spans are resolved, protected
    texts are kept, the rest replaced by ``[LABEL]``. ``<field>_ok`` is false
    when the spans fail the consistency check; such rows must be quarantined.
    """
    pats = patterns if patterns is not None else usable_patterns()
    labels = tuple(p.label for p in pats)
    out = df
    for f in fields:
        out = out.withColumn(f"_{f}_all", pattern_spans(F.col(f), pats))
        out = out.withColumn(f"_{f}_kept", resolve_spans(F.col(f"_{f}_all")))
        out = out.withColumn(f"{f}_spans", F.filter(F.col(f"_{f}_kept"), lambda s: ~is_protected_term(s["text"])))
        out = out.withColumn(f"{f}_redacted", apply_redactions(F.col(f), F.col(f"{f}_spans"), labels))
        out = out.withColumn(f"{f}_ok", spans_consistent(F.col(f), F.col(f"{f}_spans"))
                             & (F.col(f).isNull() | F.col(f"{f}_redacted").isNotNull()))
        out = out.drop(f"_{f}_all", f"_{f}_kept")
    return out


def explode_spans(df: DataFrame, id_col: str, fields=("question", "answer"), suffix: str = "_spans",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per span: id, field, span fields and any ``keep`` columns.

    The spans of all fields are exploded together, so the table is read once. An outer
    explode is used because the optimizer turns an inner one into a filter below it,
    which would find the spans a second time.
    """
    tagged = F.concat(*[F.transform(F.coalesce(F.col(f + suffix), _empty_spans()), lambda s: F.struct(
        F.lit(f).alias("field"), s["label"].alias("label"), s["start"].alias("start"), s["end"].alias("end"),
        s["text"].alias("text"), s["term_id"].alias("term_id"))) for f in fields])
    return df.select(id_col, *keep, F.explode_outer(tagged).alias("s")).where("s.field IS NOT NULL").select(
        id_col, *keep, "s.*")


def audit_rows(spans: DataFrame, pattern_labels: tuple[str, ...], include_original: bool = False) -> DataFrame:
    """One row per replacement; the original text only when asked for."""
    cols = [F.col(spans.columns[0]), "field", "start", "end", "label",
            placeholder(F.col("label"), pattern_labels).alias("placeholder")]
    if include_original:
        cols.append(F.col("text").alias("original"))
    return spans.select(*cols)


# --------------------------------------------------------------------------- gazetteer

GAZETTEER_LIMIT = 100_000


def _first_word(term: Column) -> Column:
    """What a search for the term starts from: its first word, or its first character if that is no word character."""
    return F.regexp_extract(term, "(?s)^(" + WORD + "+|.)", 1)


def gazetteer_map(terms: DataFrame, limit: int = GAZETTEER_LIMIT) -> dict[str, list[tuple[str, int, str]]]:
    """Gazetteer keyed by first word, for in-row lookup.

    Its size is checked before it is shipped to the tasks; :func:`attach_entities` serves larger ones.
    """
    n = terms.count()
    if n > limit:
        raise ValueError(f"gazetteer has {n} terms, more than the in-row limit {limit}")
    rows = (terms.where(F.col("term").isNotNull() & (F.length("term") > 0))
            .select("term_id", "term", "label", _first_word(F.col("term")).alias("w")).collect())
    out: dict[str, list[tuple[str, int, str]]] = {}
    for r in rows:
        if r["w"]:
            out.setdefault(r["w"], []).append((r["term"], int(r["term_id"]), r["label"]))
    return out


def gazetteer_spans(text: Column, gmap: dict[str, list[tuple[str, int, str]]]) -> Column:
    """Every whole-word, case-sensitive occurrence of each gazetteer term.

    Candidate starts are word starts whose word begins some term, and signs that do; a candidate
    is kept when the text continues with the whole term and a non-word
    character (or the end) follows. Occurrences of one term do not overlap.
    """
    if not gmap:
        return _empty_spans()
    keys = list(gmap.keys())
    # one JSON literal, constant-folded into a map by the optimizer
    payload = {k: [{"term": t, "term_id": i, "label": lb} for t, i, lb in v] for k, v in gmap.items()}
    lookup = F.from_json(F.lit(json.dumps(payload, ensure_ascii=False)),
                         "map<string,array<struct<term:string,term_id:bigint,label:string>>>")
    # a search for the terms' first words finds every candidate start
    starts_word = [k for k in keys if k[0] == "_" or k[0].isalnum() or len(k) > 1]
    signs = [k for k in keys if k not in starts_word]
    options = ([f"{regex_any(starts_word)}(?!{WORD})"] if starts_word else []) + [regex_quote(k) for k in signs]
    first = "(?=" + regex_any({k[0] for k in keys}) + ")"
    starts = _located(text, first + NO_WORD_BEFORE + "(?:" + "|".join(options) + ")")
    cands = F.flatten(F.transform(starts, lambda ws: F.transform(
        F.element_at(lookup, ws["t"]),
        lambda t: _span(ws["start"], ws["start"] + F.length(t["term"]), t["label"], F.lit(ENTITY_RANK), t["term"], t["term_id"]))))
    found = F.filter(cands, lambda s: (text.substr(s["start"] + 1, F.length(s["text"])) == s["text"])
                     & ~F.coalesce(text.substr(s["end"] + 1, F.lit(1)).rlike("^" + WORD), F.lit(False)))
    # occurrences of one term left to right without overlap
    by_term = F.array_sort(found, lambda a, b: F.when(a["term_id"] < b["term_id"], -1).when(a["term_id"] > b["term_id"], 1)
                           .when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0))
    init2 = F.struct(F.lit(None).cast("long").alias("tid"), F.lit(-1).alias("last_end"), _empty_spans().alias("out"))

    def step2(acc, s):
        same = acc["tid"].isNotNull() & (acc["tid"] == s["term_id"])
        overlaps = same & (s["start"] < acc["last_end"])
        return F.when(overlaps, acc).otherwise(
            F.struct(s["term_id"].alias("tid"), s["end"].alias("last_end"), F.array_append(acc["out"], s).alias("out")))

    return F.when(text.isNull(), _empty_spans()).otherwise(F.aggregate(by_term, init2, step2, lambda acc: acc["out"]))


def attach_entities(df: DataFrame, terms: DataFrame, id_col: str, fields=("question", "answer"), limit: int = GAZETTEER_LIMIT) -> DataFrame:
    """``df`` with the gazetteer spans of each field in ``<field>_entities``.

    A gazetteer of up to ``limit`` terms is looked up inside the rows. Occurrences of the
    terms of a larger one are found by a join, and return to their rows by ``id_col``.
    """
    if terms.count() <= limit:
        gmap = gazetteer_map(terms, limit)
        return df.withColumns({f"{f}_entities": gazetteer_spans(F.col(f), gmap) for f in fields})
    texts = df.select(id_col, F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])))
    found = term_spans(texts, terms.select("term", "term_id", "label"), [id_col, "field"])
    span = _span(F.col("start"), F.col("end"), F.col("label"), F.lit(ENTITY_RANK), F.col("term"), F.col("term_id"))
    per_row = found.groupBy(id_col).agg(*[F.collect_list(F.when(F.col("field") == f, span)).alias(f"{f}_entities") for f in fields])
    joined = df.join(per_row, id_col, "left")
    return joined.withColumns({f"{f}_entities": F.coalesce(F.col(f"{f}_entities"), _empty_spans()) for f in fields})


# --------------------------------------------------------------------------- context

def context_window(text: Column, start: Column, end: Column, width: int = 200) -> Column:
    """Text from ``max(0, start - width)`` up to but excluding ``min(length, end + width)``."""
    lo = F.greatest(start - width, F.lit(0))
    hi = F.least(F.length(text), end + width)
    return text.substr(lo + 1, hi - lo)


def hashed_vector(text: Column, dim: int = 256, seed: int = 42) -> Column:
    """Hashed bag-of-words vector of a text (lower-cased Unicode word runs), as ``array<double>``."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(WORD + "+"), F.lit(0))
    buckets = F.transform(tokens, lambda t: F.pmod(F.xxhash64(F.lit(seed), t), F.lit(dim)).cast("int"))
    zero = F.array_repeat(F.lit(0.0), dim)
    return F.aggregate(buckets, zero, lambda acc, b: F.transform(acc, lambda v, i: v + F.when(i == b, 1.0).otherwise(0.0)))


def vector_literal(values: list[float]) -> Column:
    """A constant ``array<double>`` built from one JSON literal (folded once by the optimizer)."""
    return F.from_json(F.lit(json.dumps([float(x) for x in values])), "array<double>")


def cosine_to(vec: Column, proto: list[float]) -> Column:
    """Cosine similarity of an array column with a fixed vector; null for a zero vector."""
    p = vector_literal(proto)
    pn = sum(float(x) * float(x) for x in proto) ** 0.5
    dot = F.aggregate(F.zip_with(vec, p, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    vn = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when((vn > 0) & F.lit(pn > 0), dot / (vn * F.lit(pn if pn > 0 else 1.0)))


def best_cosine(vec: Column, protos: list[list[float]]) -> Column:
    """Largest cosine to any prototype; null without prototypes."""
    if not protos:
        return F.lit(None).cast("double")
    sims = [cosine_to(vec, p) for p in protos]
    return sims[0] if len(sims) == 1 else F.greatest(*sims)


def classify_by_similarity(m: Column, p: Column, threshold: float = 0.4) -> Column:
    """medical if m > t and m >= p; personal if p > t and p > m; else neutral."""
    mm = F.coalesce(m, F.lit(float("-inf")))
    pp = F.coalesce(p, F.lit(float("-inf")))
    return (F.when((mm > threshold) & (mm >= pp), F.lit("medical"))
            .when((pp > threshold) & (pp > mm), F.lit("personal"))
            .otherwise(F.lit("neutral")))


def prototype_vectors(prototypes: DataFrame, dim: int = 256, seed: int = 42, limit: int = PROTOTYPE_LIMIT):
    """Hashed vectors of the context prototype sentences, per class (a small reference table)."""
    n = prototypes.count()
    if n > limit:
        raise ValueError(f"{n} prototypes exceed the limit {limit}")
    rows = prototypes.select("context_class", hashed_vector(F.col("sentence"), dim, seed).alias("v")).collect()
    out: dict[str, list[list[float]]] = {"medical": [], "personal": []}
    for r in rows:
        out.setdefault(r["context_class"], []).append(list(r["v"]))
    return out


# --------------------------------------------------------------------------- policy

def keep_organization(text: Column, context_class: Column) -> Column:
    """An organisation stays when listed, or when its name has a medical keyword in a medical context."""
    t = strip_ws(F.lower(text))
    listed = t.isin(*L.MEDICAL_ORGANIZATIONS)
    kw = F.lit(False)
    for k in L.MEDICAL_ORG_KEYWORDS:
        kw = kw | t.contains(k)
    return F.coalesce(listed | ((context_class == "medical") & kw), F.lit(False))


def keep_location(text: Column, window: Column, context_class: Column) -> Column:
    """A place stays when listed in a medical context, or when its window names an institution."""
    t = strip_ws(F.lower(text))
    w = F.lower(window)
    listed = t.isin(*L.MEDICAL_LOCATIONS) & (context_class == "medical")
    inst = F.lit(False)
    for k in L.MEDICAL_LOCATION_INDICATORS:
        inst = inst | w.contains(k)
    return F.coalesce(listed | inst, F.lit(False))


_RELATIVE_BEFORE = NO_WORD_BEFORE + "my" + SPACE + "+(?:" + "|".join(
    regex_quote(r).replace(" ", SPACE + "+") for r in sorted(L.RELATIONS, key=len, reverse=True)) + "),?" + SPACE + "+$"


def names_relative(text: Column, window: Column, start: Column, width: int = 200) -> Column:
    """Whether a span of three or more characters stands right after "my" and a relation, as in "my aunt Mary".

    ``start`` is the span's start in its text; its window begins at most ``width`` characters before.
    """
    before = F.lower(F.left(window, F.least(start, F.lit(width))))
    return F.coalesce((F.length(text) >= 3) & before.rlike(_RELATIVE_BEFORE), F.lit(False))


def is_person_name(text: Column, window: Column, context_class: Column, start: Column) -> Column:
    """Whether a person span is a real name, from lexicons, its context class and the words before it."""
    t = strip_ws(F.lower(text))
    handle = F.lit(False)
    for k in L.HANDLE_MARKERS:
        handle = handle | t.contains(k)
    w = F.lower(window)
    personal = F.lit(False)
    for k in L.PERSONAL_INDICATORS:
        personal = personal | w.contains(k)
    return F.coalesce(
        F.when(is_protected_term(t), False)
        .when(names_relative(text, window, start), True)
        .when(t.isin(*L.NON_NAMES), False)
        .when(handle, False)
        .when(context_class == "medical", personal)
        .when(context_class == "personal", True)
        .when(F.length(text) <= 2, False)
        .otherwise(True), F.lit(False))


def should_redact(span: Column, window: Column, context_class: Column, pattern_labels: tuple[str, ...]) -> Column:
    """The redaction decision for one resolved span; the first matching rule wins."""
    label = span["label"]
    text = span["text"]
    protected = is_protected_term(text)
    return (F.when(protected | label.isin(*MEDICAL_OVERRIDE_LABELS), False)
            .when(label.isin(*PERSON_LABELS), is_person_name(text, window, context_class, span["start"]))
            .when(label.isin(*ORG_LABELS), ~keep_organization(text, context_class))
            .when(label.isin(*PLACE_LABELS), ~keep_location(text, window, context_class))
            .when(label.isin(*pattern_labels), True)
            .when(label.isin(*CONTEXTUAL_LABELS), ~((context_class == "medical") | protected))
            .otherwise(False))


def window_buckets(window: Column, dim: int = 256, seed: int = 42) -> Column:
    """Hash buckets of a window's lower-cased word tokens (a sparse form of :func:`hashed_vector`)."""
    tokens = F.regexp_extract_all(F.lower(window), F.lit(WORD + "+"), F.lit(0))
    return F.transform(tokens, lambda t: F.pmod(F.xxhash64(F.lit(seed), t), F.lit(dim)).cast("int"))


def bucket_cosine(buckets: Column, proto: list[float]) -> Column:
    """Cosine between the count vector of ``buckets`` and a dense prototype; null for an empty window."""
    p = vector_literal(proto)
    pn = sum(float(x) * float(x) for x in proto) ** 0.5
    dot = F.aggregate(buckets, F.lit(0.0), lambda acc, b: acc + F.element_at(p, b + 1))
    # Equal buckets lie together once sorted; the n-th of a kind adds 2n - 1 to the sum of squared counts.
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0).cast("long").alias("sum"))

    def step(acc, b):
        run = F.when(acc["last"] == b, acc["run"] + 1).otherwise(F.lit(1))
        return F.struct(b.alias("last"), run.alias("run"), (acc["sum"] + 2 * run - 1).alias("sum"))

    norm2 = F.aggregate(F.sort_array(buckets), start, step, lambda acc: acc["sum"])
    return F.when((norm2 > 0) & F.lit(pn > 0), dot / (F.sqrt(norm2.cast("double")) * F.lit(pn if pn > 0 else 1.0)))


def _best(buckets: Column, protos: list[list[float]]) -> Column:
    if not protos:
        return F.lit(None).cast("double")
    sims = [bucket_cosine(buckets, p) for p in protos]
    return sims[0] if len(sims) == 1 else F.greatest(*sims)


def _needs_context(span: Column, pattern_labels: tuple[str, ...]) -> Column:
    """Whether the decision on a span depends on its context class."""
    return (span["label"].isin(*PERSON_LABELS + ORG_LABELS + PLACE_LABELS + CONTEXTUAL_LABELS)
            & ~span["label"].isin(*pattern_labels) & ~is_protected_term(span["text"]))


def attach_similarities(df: DataFrame, id_col: str, text_col: str, spans_col: str, out_col: str, prototypes: DataFrame,
                        pattern_labels: tuple[str, ...], dim: int = 256, seed: int = 42, width: int = 200) -> DataFrame:
    """Adds ``out_col``: by span start, the similarities ``m`` and ``p`` of its window to the medical and personal prototypes.

    For prototypes too many to be compared within the rows; ``id_col`` must be unique.
    """
    span = F.col("s")
    spans = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.explode(spans_col).alias("s")).where(
        _needs_context(span, pattern_labels))
    window = context_window(F.col("text"), span["start"], span["end"], width)
    texts = spans.select(F.concat_ws(":", "id", span["start"]).alias("key"), window_buckets(window, dim, seed).alias("buckets"))
    best = best_similarities(texts, prototypes.select("context_class", window_buckets(F.col("sentence"), dim, seed).alias("buckets")), dim)
    of = {c: F.max(F.when(F.col("context_class") == c, F.col("similarity"))) for c in ("medical", "personal")}
    by_span = best.groupBy("key").agg(of["medical"].alias("m"), of["personal"].alias("p"))
    by_row = by_span.groupBy(F.substring_index("key", ":", 1).alias("_id")).agg(F.map_from_entries(F.collect_list(
        F.struct(F.substring_index("key", ":", -1).cast("int"), F.struct("m", "p")))).alias(out_col))
    return df.join(by_row, F.col(id_col).cast("string") == F.col("_id"), "left").drop("_id")


def decide_spans(df: DataFrame, text_col: str, spans_col: str, out_col: str, protos: dict,
                 pattern_labels: tuple[str, ...], threshold: float = 0.4, dim: int = 256, seed: int = 42,
                 width: int = 200, similarities: str | None = None) -> DataFrame:
    """Adds ``out_col``: each resolved span with its window, context class and decision.

    Each stage is bound to its own column so no lambda recomputes another's
    result; only person, organisation, place and work/product/event spans
    that are not protected get a context class, since no other decision
    depends on it. ``similarities`` names a column of :func:`attach_similarities`
    that is used in place of ``protos``.
    """
    med = protos.get("medical", [])
    per = protos.get("personal", [])
    text = F.col(text_col)
    w1, w2, w3 = f"_{out_col}_w", f"_{out_col}_mp", f"_{out_col}_c"
    df = df.withColumn(w1, F.transform(F.col(spans_col), lambda s: F.struct(
        s.alias("span"), context_window(text, s["start"], s["end"], width).alias("window"))))

    def sims(x):
        needs = _needs_context(x["span"], pattern_labels) & F.lit(bool(similarities or med and per))
        if similarities:
            found = F.try_element_at(F.col(similarities), x["span"]["start"])
            m, p = found["m"], found["p"]
        else:
            b = window_buckets(x["window"], dim, seed)
            m, p = _best(b, med), _best(b, per)
        return F.struct(x["span"].alias("span"), x["window"].alias("window"), needs.alias("needs"),
                        F.when(needs, m).alias("m"), F.when(needs, p).alias("p"))

    df = df.withColumn(w2, F.transform(F.col(w1), sims))
    df = df.withColumn(w3, F.transform(F.col(w2), lambda x: F.struct(
        x["span"].alias("span"), x["window"].alias("window"),
        F.when(x["needs"], classify_by_similarity(x["m"], x["p"], threshold)).otherwise(F.lit("neutral")).alias("context_class"))))
    df = df.withColumn(out_col, F.transform(F.col(w3), lambda x: F.struct(
        x["span"].alias("span"), x["window"].alias("window"), x["context_class"].alias("context_class"),
        should_redact(x["span"], x["window"], x["context_class"], pattern_labels).alias("redact"))))
    return df.drop(w1, w2, w3)


def context_prototypes(prototypes: DataFrame, dim: int = 256, seed: int = 42, limit: int = PROTOTYPE_LIMIT) -> dict | DataFrame:
    """Vectors of up to ``limit`` prototypes, else their table, in the form :func:`redact_with_entities` takes."""
    sizes = {r["context_class"]: r["count"] for r in prototypes.groupBy("context_class").count().collect()}
    if sum(sizes.values()) <= limit:
        return prototype_vectors(prototypes, dim, seed, limit)
    return prototypes if {"medical", "personal"} <= set(sizes) else {}


def redact_with_entities(df: DataFrame, protos: dict | DataFrame, fields=("question", "answer"),
                         patterns=None, threshold: float = 0.4, id_col: str = "row_id") -> DataFrame:
    """Full de-identification: pattern and gazetteer spans, medical-override resolution, context policy.

    ``df`` has the gazetteer spans of each field, see :func:`attach_entities`.
    Adds ``<field>_decisions`` (every resolved span with window, context class
    and decision), ``<field>_spans`` (the spans replaced) and ``<field>_redacted``.
    ``protos`` comes from :func:`context_prototypes`.
    """
    pats = patterns if patterns is not None else usable_patterns()
    labels = tuple(p.label for p in pats)
    out = df
    for f in fields:
        all_spans = F.concat(pattern_spans(F.col(f), pats), F.col(f"{f}_entities"))
        out = out.withColumn(f"_{f}_kept", resolve_spans(all_spans, medical_override=True))
        if isinstance(protos, DataFrame):
            out = attach_similarities(out, id_col, f, f"_{f}_kept", "_similar", protos, labels)
            out = decide_spans(out, f, f"_{f}_kept", f"{f}_decisions", {}, labels, threshold, similarities="_similar").drop("_similar")
        else:
            out = decide_spans(out, f, f"_{f}_kept", f"{f}_decisions", protos, labels, threshold)
        out = out.withColumn(f"{f}_spans", F.transform(F.filter(F.col(f"{f}_decisions"), lambda d: d["redact"]), lambda d: d["span"]))
        out = out.withColumn(f"{f}_redacted", apply_redactions(F.col(f), F.col(f"{f}_spans"), labels))
        out = out.withColumn(f"{f}_ok", spans_consistent(F.col(f), F.col(f"{f}_spans")))
        out = out.drop(f"_{f}_kept", f"{f}_entities")
    return out


__all__ = [
    "CompiledPattern", "compile_patterns", "usable_patterns", "regex_spans", "pattern_spans", "resolve_spans",
    "is_protected_term", "apply_redactions", "redact_pattern_only", "explode_spans", "audit_rows",
    "gazetteer_map", "gazetteer_spans", "attach_entities", "names_relative", "context_window", "hashed_vector", "best_cosine", "classify_by_similarity",
    "prototype_vectors", "context_prototypes", "attach_similarities", "keep_organization", "keep_location", "is_person_name", "should_redact", "decide_spans",
    "redact_with_entities", "fence",
]

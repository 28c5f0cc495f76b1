"""Column helpers for Unicode-aware text handling.

Spark evaluates regular expressions with ``java.util.regex``. Its ``\\w``, ``\\d``,
``\\s`` and ``\\b`` are ASCII-only unless flagged, and even with ``(?U)`` its idea
of a word character differs from the usual Unicode one (letters, numbers and
underscore). The helpers here spell those classes out so that rules written in
the familiar dialect behave the same on accented and non-Latin text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode word character: any letter, any number, or underscore.
WORD_CHARS = r"\p{L}\p{N}_"
WORD = "[" + WORD_CHARS + "]"
NOT_WORD = "[^" + WORD_CHARS + "]"
# Unicode White_Space property (includes no-break space and line breaks, not zero-width space).
SPACE = r"\p{IsWhite_Space}"
DIGIT = r"\p{Nd}"
# Word character for look-behinds. Java steps back by whole code points only if the class
# names a character beyond U+FFFF, so one letter of that range is spelled out.
WORD_BEHIND = "[" + WORD_CHARS + "\U00010000]"
# Word boundary: a word character on exactly one side.
BOUNDARY = "(?:(?<=" + WORD_BEHIND + ")(?!" + WORD + ")|(?<!" + WORD_BEHIND + ")(?=" + WORD + "))"
NO_WORD_BEFORE = "(?<!" + WORD_BEHIND + ")"
NO_WORD_AFTER = "(?!" + WORD + ")"

# The characters of the Unicode White_Space property, for trimming without a regex.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def unicode_regex(pattern: str, ignore_case: bool = False, dotall: bool = False,
                  unix_lines: bool = False) -> str:
    """Rewrite ``\\w``, ``\\d``, ``\\s`` and ``\\b`` of a pattern into explicit Unicode classes.

    Inside a bracket class the escapes expand to their members; outside they
    become a class (or, for ``\\b``, a pair of look-arounds). Flags are emitted
    as a Java inline group.
    """
    out: list[str] = []
    in_class = False
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if nxt == "w":
                out.append(WORD_CHARS if in_class else WORD)
            elif nxt == "d":
                out.append(DIGIT)
            elif nxt == "s":
                out.append(SPACE)
            elif nxt == "b" and not in_class:
                out.append(BOUNDARY)
            else:
                out.append(ch + nxt)
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        out.append(ch)
        i += 1
    flags = ""
    if ignore_case:
        flags += "iu"
    if dotall:
        flags += "s"
    if unix_lines:
        flags += "d"
    body = "".join(out)
    return f"(?{flags}){body}" if flags else body


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (like ``str.strip`` on Unicode text)."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def collapse_ws(col: Column, repl: str = " ") -> Column:
    """Replace each run of Unicode white space by ``repl``."""
    return F.regexp_replace(col, F.lit(SPACE + "+"), F.lit(repl))


def words(col: Column) -> Column:
    """White-space tokens of a text; an empty or blank text has none."""
    return F.regexp_extract_all(col, F.lit("[^" + SPACE + "]+"), F.lit(0))


def whole_word_any(col: Column, phrases: list[str]) -> Column:
    """True when any phrase occurs in ``col`` with no word character on either side."""
    alternation = "|".join(_quote(p) for p in phrases)
    return col.rlike(NO_WORD_BEFORE + "(?:" + alternation + ")" + NO_WORD_AFTER)


def contains_any(col: Column, needles: list[str]) -> Column:
    """True when any needle is a substring of ``col`` (false for an empty list)."""
    cond = F.lit(False)
    for n in needles:
        cond = cond | col.contains(n)
    return cond


def count_contained(col: Column, needles: list[str]) -> Column:
    """How many distinct needles are substrings of ``col``."""
    total = F.lit(0)
    for n in dict.fromkeys(needles):
        total = total + F.when(col.contains(n), 1).otherwise(0)
    return total


def seeded_hash(seed: int, salt: str, *cols: Column | str) -> Column:
    """A reproducible 60-bit non-negative hash of a key.

    The first 15 hex digits of ``md5("seed:salt:key")``. It depends only on the
    key's value, never on partitioning or run, and is easy to reproduce in SQL.
    """
    parts = [F.lit(str(seed)), F.lit(salt)] + [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 15), 16, 10).cast("long")


def _quote(s: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + c if c in special else c for c in s)


def regex_quote(s: str) -> str:
    """Escape a literal for use inside a Java regular expression."""
    return _quote(s)


def regex_any(literals: Iterable[str]) -> str:
    """A regular expression for any of the literals, longer ones first.

    Common beginnings are written once and single characters as a class, so a search
    for thousands of words doesn't try each of them at every place.
    """
    groups: dict[str, list[str]] = {}
    for x in sorted(set(literals)):
        groups.setdefault(x[:1], []).append(x)
    optional = "?" if groups.pop("", None) else ""
    if groups and all(g == [c] for c, g in groups.items()):
        return "[" + "".join("\\" + c if c in r"\[]^-&" else c for c in groups) + "]" + optional
    options = []
    for group in groups.values():
        start = commonprefix(group)
        options.append(regex_quote(start) + (regex_any(x[len(start):] for x in group) if len(group) > 1 else ""))
    return "(?:" + "|".join(options) + ")" + optional


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body names it."""
    return F.transform(F.array(value), body)[0]

"""Renders web pages to the text a reader would see.

Elements are built from the tags, with the closing tags that HTML lets authors
leave out, and are laid out as they close: blocks on lines of their own, list
items with bullets or numbers, table cells in aligned columns, preformatted text
as it is. Cells that span columns or rows keep the others in their columns. What a
browser doesn't show is left out, by attributes or by plain rules of the page's own styles.

The time grows with the length of the page, however broken it is: open elements are
found by name, and as in browsers, elements nested too deeply follow each other instead.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)(?:((?>[^>"']++|"[^"]*+"|'[^']*+')*+)|([^>]*+))>""", re.S)
UNQUOTED_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)()>", re.S)
STYLE_HIDES = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
HIDDEN_ATTRIBUTE = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)""", re.I)
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
BRACES = re.compile(r"[{}]|[^{}]+")
SELECTOR = re.compile(r"([a-z][a-z0-9]*)?([.#][\w-]+)?")
NAMED = re.compile(r"""(?:^|\s)(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPAN = re.compile(r"""(?:^|\s)(col|row)span\s*=\s*["']?\s*(\d{1,5})""", re.I)
OPEN = re.compile(r"""(?:^|\s)open(?=\s|=|/|$)""", re.I)
START = re.compile(r"""\sstart\s*=\s*["']?(\d{1,9})""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object datalist audio video canvas title".split())
RAW = frozenset("script style textarea title iframe noscript".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure fieldset".split())
BLOCK = SPACED | frozenset(
    "html body div section article aside header footer nav main li dt dd tr td th thead tbody tfoot caption form address details summary hgroup figcaption option".split())
# An opening tag closes these open elements, searched up to the given boundary.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "thead": ({"caption"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
# Drawings and formulas, in which any element can close itself, and what browsers don't show of them.
FOREIGN = frozenset("svg math".split())
FOREIGN_UNSEEN = frozenset("desc metadata annotation annotation-xml".split())
# A slash at the end belongs to an attribute's value if that has no quotes.
VALUE_SLASH = re.compile(r"""=\s*[^\s"'][^\s]*/$""")
SCOPE = frozenset("table td th caption button html".split())
OVER_SCOPE = frozenset("table tr tbody thead tfoot body html".split())
# Limits of browsers: nested elements, and columns and rows that a cell can span.
MAX_DEPTH = 512
MAX_COLUMNS, MAX_ROWS = 1000, 65534
# After so many tags with an unclosed quote, quotes no longer protect a ">" in the rest of a page.
MAX_UNCLOSED = 20
# Lists and quotations within so many others aren't indented further, and cells wider than this don't move the next column.
MAX_INDENTS = 16
MAX_WIDTH = 1000


class Element:
    """An open element: its laid-out lines so far and the running text after them."""

    __slots__ = ("tag", "lines", "run", "gap", "rows", "count", "seen", "pre", "foreign", "span")

    def __init__(self, tag: str, seen: bool, pre: bool, count: int = 1, foreign: bool = False):
        self.tag, self.seen, self.pre, self.count, self.foreign = tag, seen, pre, count, foreign
        self.lines: list[str] = []
        self.run: list[str] = []
        self.rows: list = []  # of a row its cells with their spans, of a table its rows
        self.span = (1, 1)
        self.gap = False

    def flush(self) -> None:
        """Turn the running text into lines."""
        if self.run:
            text = "".join(self.run)
            self.run = []
            lines = text.split("\n") if self.pre else [" ".join(x.split()) for x in text.split("\0")]
            if len(lines) > 1 and not lines[-1]:
                lines.pop()  # a break at the end of a block starts no line
            if self.pre or any(lines):
                self.add([x.replace("\0", "\n") for x in lines], False)

    def add(self, lines: list[str], spaced: bool) -> None:
        if not lines:
            return
        if self.lines and (spaced or self.gap):
            self.lines.append("")
        self.gap = spaced
        if self.lines:
            self.lines.extend(lines)
        else:
            self.lines = lines


def _aligned(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Rows of cells, with the columns and rows they span, as lines whose columns start at the same place."""
    widths: dict[int, int] = {}
    placed: list[dict[int, list[str]]] = []
    taken: dict[int, int] = {}  # columns held by cells of earlier rows, and for how many more rows
    wide = []
    for row in rows:
        cells, column, below = {}, 0, {c: n - 1 for c, n in taken.items() if n > 1}
        for lines, columns, down in row:
            while column in taken:
                column += 1
            width = min(max(map(len, lines), default=0), MAX_WIDTH)
            cells[column] = lines
            if columns == 1:
                widths[column] = max(widths.get(column, 0), width)
            else:
                wide.append((column, columns, width))
            if down > 1 and column + columns <= MAX_COLUMNS:
                below.update(dict.fromkeys(range(column, column + columns), down - 1))
            column += columns
        placed.append(cells)
        taken = below
    # Only columns in which some cell starts are printed. A wide cell may use all that it covers.
    shown = sorted({c for cells in placed for c in cells})
    for column, columns, width in wide:
        covered = shown[bisect_left(shown, column):bisect_left(shown, column + columns)]
        room = sum(widths.get(c, 0) for c in covered) + 2 * (len(covered) - 1)
        if width > room:
            widths[covered[-1]] = widths.get(covered[-1], 0) + width - room
    starts, at = {}, 0
    for c in shown:
        starts[c] = at
        at += widths.get(c, 0) + 2
    out = []
    for cells in placed:
        for k in range(max(map(len, cells.values()), default=0)):
            line, length = [], 0
            for c, lines in cells.items():
                if k < len(lines) and lines[k]:
                    gap = max(starts[c] - length, 2 if length else 0)
                    line += [" " * gap, lines[k]]
                    length += gap + len(lines[k])
            out.append("".join(line).rstrip())
    return out


def _close(stack: list[Element], places: dict[str, list[int]]) -> None:
    """Lay out the innermost element; ``places`` has the positions of open elements by name."""
    done, parent = stack.pop(), stack[-1]
    places[done.tag].pop()
    if not done.seen:
        return
    tag = done.tag
    if tag not in BLOCK:
        if done.lines:
            parent.flush()
            parent.add(done.lines, False)
        parent.run += done.run
        if done.foreign and tag == "text":
            parent.run.append(" ")  # labels of a drawing stand apart
        return
    done.flush()
    if tag in ("td", "th"):
        row = _last(places, ("tr",))
        if row > _last(places, ("table",)):
            stack[row].rows.append((done.lines, *done.span))
            return
    if tag == "tr":
        cells = done.rows
        if places["table"]:
            table = stack[places["table"][-1]]
            # Text outside the cells stands before the table, as in a browser.
            table.flush()
            table.add(done.lines, False)
            if cells:
                table.rows.append(cells)
            return
        if cells:
            done.add(_aligned([cells]), False)
    if tag == "table" and done.rows:
        done.add(_aligned(done.rows), False)
    lines = done.lines
    flat = len(places["li"]) + len(places["dd"]) + len(places["blockquote"]) >= MAX_INDENTS
    if tag == "li" and lines:
        mark = f"{parent.count}. " if parent.tag == "ol" else "- "
        parent.count += 1
        if flat:
            lines[0] = mark + lines[0]
        else:
            lines = [(mark if i == 0 else " " * len(mark) if x else "") + x for i, x in enumerate(lines)]
    elif tag in ("dd", "blockquote") and not flat:
        lines = ["  " + x if x else x for x in lines]
    parent.flush()
    nested = tag in ("ul", "ol") and parent.tag == "li"
    parent.add(lines, tag in SPACED and not nested)


def _last(places: dict[str, list[int]], tags) -> int:
    """The position of the innermost open element of these names, or 0."""
    last = 0
    for t in tags:
        if (at := places[t]) and at[-1] > last:
            last = at[-1]
    return last


def _spans(attributes: str) -> tuple[int, int]:
    """How many columns and rows a cell takes; a row span of 0 reaches to the table's end."""
    given = {m[1].lower(): int(m[2]) for m in SPAN.finditer(attributes)}
    return min(given.get("col", 1) or 1, MAX_COLUMNS), min(given.get("row", 1) or MAX_ROWS, MAX_ROWS)


def _add_rules(sheet: str, hidden: set[tuple[str, str]]) -> None:
    """Note the tags, classes and ids that a style sheet hides, outside conditions such as the width of the screen."""
    depth, selectors = 0, ""
    for piece in BRACES.findall(COMMENT.sub("", sheet)):
        if piece == "{":
            depth += 1
        elif piece == "}":
            depth = max(depth - 1, 0)
        elif depth == 0:
            selectors = piece.rpartition(";")[2].strip()
        elif depth == 1 and not selectors.startswith("@") and ("display" in piece or "visibility" in piece):
            names = [(m[1] or "", m[2] or "") for x in selectors.split(",") if (m := SELECTOR.fullmatch(x.strip())) and m[0]]
            if STYLE_HIDES.search(piece):
                hidden.update(names)
            else:
                hidden.difference_update(names)


def _named_hidden(tag: str, attributes: str, hidden: set[tuple[str, str]]) -> bool:
    names = [""]
    for m in NAMED.finditer(attributes):
        value = m[2] or m[3] or m[4] or ""
        names += ["." + x for x in value.split()] if m[1].lower() == "class" else ["#" + value]
    return any((t, n) in hidden for n in names for t in ("", tag))


def _hides(attributes: str) -> bool:
    """Whether an element's attributes keep it from being shown."""
    low = attributes.lower()
    if "hidden" not in low and "display" not in low:
        return False
    return bool(HIDDEN_ATTRIBUTE.search(re.sub(r"\"[^\"]*\"|'[^']*'", "x", low)) or STYLE_HIDES.search(low))


def render(html: str | None) -> str:
    """The visible text of a page; empty for null, empty and invisible pages."""
    html = (html or "").replace("\0", "")
    hidden_names: set[tuple[str, str]] = set()
    root = Element("", True, False)
    stack = [root]
    places: dict[str, list[int]] = defaultdict(list)
    at, unclosed = 0, 0
    # Nothing after the last ">" can be a tag, so it isn't searched for one.
    end_of_tags = html.rfind(">") + 1

    def text(s: str) -> None:
        top = stack[-1]
        if top.seen and s:
            top.run.append(unescape(s) if "&" in s else s)

    def close_from(i: int) -> None:
        while len(stack) > i:
            _close(stack, places)

    while True:
        m = (TAG if unclosed < MAX_UNCLOSED else UNQUOTED_TAG).search(html, at, end_of_tags)
        if not m:
            rest = html[at:]
            text(rest[:min((i for i in (rest.find("<!"), rest.find("<?")) if i >= 0), default=len(rest))])
            break
        text(html[at:m.start()])
        at = m.end()
        if not m[2]:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                break  # an open comment hides the rest
            continue
        tag, attributes = m[2].lower(), m[3] or m[4] or ""
        unclosed += bool(m[4])
        if m[1]:
            i = places[tag][-1] if places[tag] else 0
            if i and (i == len(stack) - 1 or tag in OVER_SCOPE or i >= _last(places, SCOPE)):
                close_from(i)
            continue
        if tag in CLOSES:
            closed, until = CLOSES[tag]
            i = _last(places, closed)
            if i and i > _last(places, until):
                close_from(i)
        elif tag in BLOCK and places["p"] and places["p"][-1] > _last(places, SCOPE):
            close_from(places["p"][-1])
        if len(stack) > MAX_DEPTH:
            _close(stack, places)
        top = stack[-1]
        if tag == "br":
            if top.seen:
                top.run.append("\n" if top.pre else "\0")
        elif tag == "hr":
            top.flush()
            top.gap = True
        elif tag not in VOID:
            hidden = attributes and _hides(attributes) or tag == "dialog" and not OPEN.search(attributes)
            hidden = hidden or hidden_names and _named_hidden(tag, attributes, hidden_names)
            start = START.search(attributes) if tag == "ol" and attributes else None
            foreign = tag in FOREIGN or top.foreign and tag != "foreignobject"
            seen = top.seen and tag not in UNSEEN and not hidden and not (foreign and tag in FOREIGN_UNSEEN)
            if foreign and tag == "text" and seen:
                top.run.append(" ")
            places[tag].append(len(stack))
            stack.append(Element(tag, seen, top.pre or tag == "pre", int(start[1]) if start else 1, foreign))
            if tag in ("td", "th") and "span" in attributes.lower():
                stack[-1].span = _spans(attributes)
            if foreign and attributes.endswith("/") and not VALUE_SLASH.search(attributes):
                _close(stack, places)
            elif tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                if tag == "style":
                    _add_rules(html[at:end.start() if end else len(html)], hidden_names)
                text(html[at:end.start() if end else len(html)])
                at = end.end() if end else len(html)
                _close(stack, places)
    close_from(1)
    root.flush()
    return "\n".join(root.lines).strip("\n")


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the visible text of each page in a new column.

    Other columns stay as they are. Null and empty pages give an empty text,
    repeated rows equal texts, and an empty table an empty result. An existing
    column named ``into`` is replaced.
    """
    keep = [c for c in pages.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([render(x.as_py()) for x in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], texts], [*keep, into])

    schema = pages.select(*[F.col(f"`{c}`") for c in keep]).withColumn(into, F.lit("").cast("string")).schema
    return pages.mapInArrow(run, schema)

"""What each quality filter removes from every part of a corpus, under every order of the filters.

The filters that a document fails are a mask. Per part, the masks and their counts
form a decision diagram with one level per filter. A node leads to the documents that
pass its filter and to those that fail it, and carries the number of documents below
it. Swapping two neighbouring levels gives the diagram of another order without
reading a document again; a chain of such swaps visits every order. The path on which
everything passes tells what each step of an order removes and keeps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qaforge.llm.common import stage

# A: few words, B: few different words, C: many capitals, D: symbols, E: a copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

AUDIT_COLUMNS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
                 "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")

# Numbers of all, of good and of toxic documents.
Counts = tuple[int, int, int]


def _add(a: Counts, b: Counts) -> Counts:
    return a[0] + b[0], a[1] + b[1], a[2] + b[2]


class MaskDiagram:
    """Counts by failure mask as a decision diagram whose levels can be reordered.

    ``levels[i]`` maps a node to its passing and its failing branch, which are nodes of
    the next level; equal nodes of a level are one. ``counts`` holds each node's sum.
    """

    def __init__(self, by_mask: dict[int, Counts], filters: str = FILTERS):
        self.order = list(filters)
        self.counts: list[Counts] = []
        self.levels: list[dict[int, tuple[int, int]]] = []
        ends: dict[Counts, int] = {}
        below = []
        for mask in range(1 << len(filters)):
            count = by_mask.get(mask, (0, 0, 0))
            if count not in ends:
                ends[count] = self._node(count)
            below.append(ends[count])
        # The last filter has the highest bit: the two halves of the list differ in it alone, so it is the lowest level.
        for _ in filters:
            below = self._level_above(below)
        self.root = below[0]

    def _node(self, count: Counts) -> int:
        self.counts.append(count)
        return len(self.counts) - 1

    def _level_above(self, below: list[int]) -> list[int]:
        half = len(below) // 2
        made: dict[tuple[int, int], int] = {}
        nodes = [self._branch(made, low, high) for low, high in zip(below[:half], below[half:])]
        self.levels.insert(0, {node: pair for pair, node in made.items()})
        return nodes

    def _branch(self, made: dict[tuple[int, int], int], passing: int, failing: int) -> int:
        if (passing, failing) not in made:
            made[passing, failing] = self._node(_add(self.counts[passing], self.counts[failing]))
        return made[passing, failing]

    def swap(self, i: int) -> None:
        """Exchange the filters of levels ``i`` and ``i + 1``; nodes above and below stay as they are."""
        lower, made = self.levels[i + 1], {}
        for node, (passing, failing) in self.levels[i].items():
            (pp, pf), (fp, ff) = lower[passing], lower[failing]
            self.levels[i][node] = self._branch(made, pp, fp), self._branch(made, pf, ff)
        self.levels[i + 1] = {node: pair for pair, node in made.items()}
        self.order[i], self.order[i + 1] = self.order[i + 1], self.order[i]

    def steps(self) -> list[tuple[Counts, Counts]]:
        """What each step keeps and removes, along the path on which everything passes."""
        node, found = self.root, []
        for level in self.levels:
            node, failing = level[node]
            found.append((self.counts[node], self.counts[failing]))
        return found


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions whose swaps with the next one lead through every order of ``n`` items once."""
    if n < 2:
        return
    down = True
    inner = neighbour_swaps(n - 1)
    while True:
        # The last item travels through the others; at either end the others move on by one swap.
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        move = next(inner, None)
        if move is None:
            return
        yield move + 1 if down else move
        down = not down


def audit_part(part: str, by_mask: dict[int, Counts]) -> list[tuple]:
    """The rows of one part: every order of the filters, step by step."""
    diagram = MaskDiagram(by_mask)
    found = {"".join(diagram.order): diagram.steps()}
    for i in neighbour_swaps(len(FILTERS)):
        diagram.swap(i)
        found["".join(diagram.order)] = diagram.steps()
    failing, alone, over_all = {}, {}, dict.fromkeys(FILTERS, 0)
    for order, steps in found.items():
        # As the first step a filter removes all that fail it, as the last one those that fail nothing else.
        failing[order[0]], alone[order[-1]] = steps[0][1][0], steps[-1][1][0]
        for name, (_, removed) in zip(order, steps):
            over_all[name] += removed[0]
    return [(part, order, step, kept[0], removed[0], failing[name] - removed[0], alone[name], removed[1], removed[2], over_all[name])
            for order, steps in sorted(found.items()) for step, (name, (kept, removed)) in enumerate(zip(order, steps), 1)]


def text_failures(text: str) -> int:
    """The mask of the filters that a text fails by itself."""
    data = text.encode()
    words = data.split()
    return ((len(words) < 50)
            | (100 * len(set(words)) < 65 * len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, CAPITALS))) > 5 * len(text)) << 2
            | (len(data.translate(None, SYMBOLS)) < len(data)) << 3)


def _text_facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() or "" for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("part"), pa.array([text_failures(t) for t in texts], pa.int32()),
            pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary())], ["doc_id", "part", "mask", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Numbers of all, good and toxic documents per ``part`` and failure ``mask``.

    Copies are found by a digest of the text. Rows of equal text, part and labels are
    counted before they meet, so a text that fills a third of the table is no burden.
    """
    facts = stage(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.col("text").cast("string").alias("text")).mapInArrow(_text_facts, "doc_id bigint, part string, mask int, digest binary"), "text-facts")
    marks = labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("bad"))
    kind = ["digest", "part", "mask", "good", "bad"]
    marked = facts.join(marks, "doc_id", "left").fillna(0, ["good", "bad"])
    by_id = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    # Ids come before missing ones; rows that share the smallest id are no copies of each other.
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "n")
    groups = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(first).alias("first"))
    earliest = F.min(F.struct("first.none", "first.doc_id")).over(Window.partitionBy("digest"))
    split = groups.withColumn("originals", F.when(F.struct("first.none", "first.doc_id").eqNullSafe(earliest), F.col("first.n")).otherwise(0))
    cases = F.array(F.struct(F.col("mask"), F.col("originals").alias("n")),
                    F.struct(F.col("mask").bitwiseOR(COPY).alias("mask"), (F.col("n") - F.col("originals")).alias("n")))
    return split.select("part", "good", "bad", F.inline(cases)).groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("bad")).alias("bad"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of every filter at every step of every filter order, per source.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored. Returns ``part`` (the source,
    empty if missing), ``filter_order``, ``step`` and the counts ``kept`` and
    ``removed`` at this step, ``redundant`` (fail the filter, but were removed before),
    ``unique_fails`` (fail nothing else), ``good_lost``, ``toxic_lost`` and ``shapley``
    (removed by the filter, over all orders). A missing text counts as empty. A
    document fails ``E`` if one with a smaller id has the same text; documents without
    an id come last. A document with several labels has each of them. An empty table
    gives no rows.
    """
    counts = stage(failure_counts(docs, labels), "failure-counts")

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        by_mask = {r.mask: (r.n, r.good, r.bad) for r in rows.itertuples()}
        return pd.DataFrame(audit_part(rows["part"].iloc[0], by_mask))

    return counts.groupBy("part").applyInPandas(audit, AUDIT_COLUMNS)

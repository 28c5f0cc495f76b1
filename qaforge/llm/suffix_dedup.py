"""Removes byte strings that occur more than once in a corpus, by sorting suffixes.

Only a small part of a corpus can hold repeats. Every window of ``length`` bytes has an
anchor: the smallest hash of a short string inside it. Equal windows have equal anchors,
and neighbouring windows mostly share theirs. Such a run of windows is a region. Only
regions whose anchor occurs twice matter. Regions that are equal as a whole repeat each
other. The different ones of one anchor are sorted together: equal windows are
neighbours in the order of suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qaforge.llm.common import stage

ANCHOR = 64
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes whose suffixes are sorted in one go; an anchor's regions stay together. Few suffixes have short
# ranks, of which more fit into a number, so that they take fewer rounds.
SORTED_TOGETHER = 1 << 16


def suffix_order(text: Sequence[int] | np.ndarray, length: int | None = None) -> list[int] | np.ndarray:
    """Start positions of all suffixes in order; the last symbol must be the only zero, the smallest.

    With ``length``, suffixes that start with as many equal symbols may come in any order. An array gives an array.
    """
    order = _sorted_suffixes(np.asarray(text, np.int64), length or len(text))[0]
    return order if isinstance(text, np.ndarray) else order.tolist()


def _sorted_suffixes(symbols: np.ndarray, length: int, places: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``length`` symbols, and whether these differ from those of the one before.

    Suffixes are ranked by their first symbols. The ranks of a suffix and of those that
    follow at that distance then rank it by several times as many symbols, and so on. Only
    the last of these rounds can do with the suffixes at ``places``.
    """
    n = len(symbols)
    rank = (np.cumsum(np.bincount(symbols) > 0) - 1)[symbols]
    known, length = 1, min(length, n)
    while True:
        bits = max(int(rank.max()).bit_length(), 1)
        reach = min(known * (63 // bits), length)
        last = places is not None and reach == length
        at = places if last else np.arange(n)
        padded = np.concatenate([rank, np.zeros(reach, np.int64)])
        key = rank[at] if last else rank
        # The last rank may overlap the one before, so that no symbol after the first ``length`` counts.
        for start in [*range(known, reach - known, known), reach - known] if reach > known else []:
            key = key << bits | (padded[at + start] if last else padded[start:start + n])
        order = np.argsort(key)
        new = _changes(key[order])
        if reach == length:
            return at[order], new
        known = reach
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first does."""
    return np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])


class _Hashes:
    """Hashes of equally long strings at every place of a text, from one running sum."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(self.powers) < n:
            size = 1 << n.bit_length()
            for name, base in (("powers", BASE), ("inverses", INVERSE)):
                values = np.full(size, base, np.uint64)
                values[0] = 1
                setattr(_Hashes, name, np.multiply.accumulate(values))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[: n - 1], out=self.sums[1:])

    def at(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.inverses[: len(self.sums)][start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:len(values) - size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def regions(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of a text's regions, their anchors and the hashes of their bytes."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    n = len(data)
    if n < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes = _Hashes(data)
    own = hashes.at(slice(0, n + 1 - ANCHOR), slice(ANCHOR, n + 1))
    least = _least(own, length - ANCHOR + 1)
    # A region ends where another string is the smallest, or where the first of several equal ones is left behind.
    start = np.flatnonzero(_changes(least) | np.concatenate([[False], own[:len(least) - 1] == least[:-1]]))
    end = np.append(start[1:], len(least)) + length - 1
    return start, end, least[start], hashes.at(start, end) ^ (end - start).astype(np.uint64)


def region_table(docs: DataFrame, length: int) -> DataFrame:
    """The regions of all texts, and whether a copy is known already.

    Of copies in neighbouring texts only the first keeps its anchor. The others get one of their
    own, so that a passage that stands in very many texts doesn't bring all its rows together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                found = [regions(t.as_py(), length) for t in part.column("data")]
                rows = np.repeat(part.column("row").to_numpy(), [len(x[0]) for x in found])
                start, end, anchor, content = (np.concatenate([x[i] for x in found]) for i in range(4))
                _, kept, of, n = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
                others = np.ones(len(content), bool)
                others[kept] = False
                anchor[others] = (rows[others].view(np.uint64) ^ start[others].astype(np.uint64)) * np.uint64(BASE)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    rows, start.astype(np.int32), end.astype(np.int32), anchor.view(np.int64), content.view(np.int64), n[of] > 1)],
                    ["row", "start", "end", "anchor", "content", "copied"])

    return docs.mapInArrow(run, "row bigint, start int, end int, anchor bigint, content bigint, copied boolean")


def _cut(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted regions with their bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "kinds", "row", "start", "copied", "data"]
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                out = [(p["anchor"], p["kinds"], row, p["start"], p["copied"], data[p["start"]:p["end"]])
                       for row, data, places in zip(*(part.column(c).to_pylist() for c in ("row", "data", "places"))) for p in places]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()))], names)

    places = wanted.groupBy("row").agg(F.collect_list(F.struct("anchor", "kinds", "start", "end", "copied")).alias("places"))
    return docs.join(places, "row").mapInArrow(run, "anchor bigint, kinds bigint, row bigint, start int, copied boolean, data binary")


def repeats_among(parts: list[tuple[int, int, bool, bytes]], length: int) -> list[tuple[int, int, int]]:
    """``(row, start, end)`` of the repeats among byte strings, each given with its row and start.

    A string that is marked as copied occurs elsewhere too, so one partner is enough.
    """
    row, start, copied, data = zip(*parts)
    sizes = np.array([len(d) for d in data])
    ends = np.cumsum(sizes + 1)
    begins = ends - sizes - 1
    text = np.frombuffer(b"\0".join(data) + b"\0", np.uint8).astype(np.int64) + 2
    text[ends - 1] = 1
    text[-1] = 0
    windows = np.maximum(sizes - length + 1, 0)
    of = np.repeat(np.arange(len(sizes)), windows)
    places = np.arange(len(of)) + (begins - np.cumsum(windows) + windows)[of]
    if not len(places):
        return []
    # Strings that start with equal windows stand side by side.
    order, new = _sorted_suffixes(text, length, places)
    found = np.zeros(len(text), bool)
    found[order[~(new & np.append(new[1:], True))]] = True
    found = found[places] & ~np.array(copied)[of]
    of, places = of[found], places[found]
    first = _changes(of) | (np.diff(places, prepend=0) > length)
    last = np.append(first[1:], True)[:len(first)]
    of, shift = of[first], (np.array(start) - begins)[of[first]]
    return list(zip(np.array(row)[of].tolist(), (places[first] + shift).tolist(), (places[last] + shift + length).tolist()))


def _sorted_repeats(cut: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bool, bytes]] = []
        size, current = 0, None
        for batch in batches:
            for anchor, *part in zip(*(batch.column(c).to_pylist() for c in ("anchor", "row", "start", "copied", "data"))):
                if size >= SORTED_TOGETHER and anchor != current:
                    yield _spans(repeats_among(held, length))
                    held, size = [], 0
                current = anchor
                held.append(tuple(part))
                size += len(part[-1])
        if held:
            yield _spans(repeats_among(held, length))

    return cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "row bigint, start int, end int")


def _spans(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    row, start, end = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["row", "start", "end"])


def _counted_repeats(cut: DataFrame, length: int) -> DataFrame:
    """Repeats of anchors with too many different regions for one task: equal windows are counted by key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, twice, data in zip(*(batch.column(c).to_pylist() for c in ("row", "start", "copied", "data"))):
                keys = _Hashes(np.frombuffer(data, np.uint8).astype(np.uint64)).at(slice(0, len(data) - length + 1), slice(length, len(data) + 1))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array([row] * len(keys), pa.int64()), pa.array(
                    range(start, start + len(keys)), pa.int32()), pa.array([twice] * len(keys))], ["key", "row", "start", "copied"])

    windows = cut.mapInArrow(run, "key bigint, row bigint, start int, copied boolean")
    shared = windows.groupBy("key").agg(F.min("row").alias("r0"), F.max("row").alias("r1"), F.min("start").alias("s0"),
                                        F.max("start").alias("s1"), F.max(F.col("copied").cast("int")).alias("c")).filter("r0 <> r1 or s0 <> s1 or c = 1")
    return windows.filter("not copied").join(shared.select("key"), "key").select(
        "row", "start", (F.col("start") + length).alias("end")).distinct()


def remove_repeats(docs: DataFrame, length: int = 200, most: int = 2048) -> DataFrame:
    """Every document without the bytes of strings of ``length`` bytes that also start elsewhere.

    ``docs`` needs ``doc_id`` and ``text``, taken as UTF-8. Returns ``doc_id``, ``n_bytes``,
    ``spans`` (start and end of the removed runs) and ``kept`` (the remaining bytes). All
    copies go, the first too; repeats are judged on the whole input and never reach over
    the end of a document. Null texts are empty and shorter texts stay whole. Repeated
    rows are copies of each other. Anchors with more than ``most`` different regions
    are compared by counting instead of sorting. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("data"))
    named = docs.withColumn("row", F.xxhash64("doc_id", "data"))
    texts = named.select("row", "data")

    # Of equal regions, which are copies of each other, the first stands for all among the others of its anchor.
    near = Window.partitionBy("anchor").orderBy("content")
    found = region_table(texts, length).withColumn("before", F.lag("content").over(near)).withColumn("after", F.lead("content").over(near))
    first, last = (F.coalesce(F.col(c) != F.col("content"), F.lit(True)) for c in ("before", "after"))
    found = found.filter("copied or before is not null or after is not null").select(
        "anchor", "row", "start", "end", first.alias("first"), (F.col("copied") | ~(first & last)).alias("copied"))
    alike = Window.partitionBy("anchor")
    found = found.withColumn("kinds", F.count_if("first").over(alike)).withColumn("mixed", ~F.min("copied").over(alike))
    found = stage(found, "repeated-anchors")
    copied = found.filter("copied").select("row", "start", "end")
    cut = stage(_cut(texts, found.filter("first and mixed and kinds > 1")), "to-sort")
    few = _sorted_repeats(cut.filter(F.col("kinds") <= most), length)
    many = _counted_repeats(cut.filter(F.col("kinds") > most), length)
    return _without(named, stage(copied.unionByName(few).unionByName(many), "spans"))


def _joined(spans: np.ndarray) -> list[tuple[int, int]]:
    """The runs that spans cover. A span is one number, its start in the upper half; touching spans are one run."""
    spans = np.sort(spans)
    start, end = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    new = np.flatnonzero(start[1:] > end[:-1])
    return list(zip([int(start[0]), *start[new + 1].tolist()], [*end[new].tolist(), int(end[-1])]))


def _without(named: DataFrame, spans: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                            ("kept", pa.binary())])
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                out = []
                part = batch.slice(first, 256)
                for doc_id, data, found in zip(part.column("doc_id").to_pylist(), part.column("data").to_pylist(), part.column("spans")):
                    runs = _joined(found.values.to_numpy()) if found.is_valid else []
                    edges = [0, *(x for r in runs for x in r), len(data)]
                    out.append({"doc_id": doc_id, "n_bytes": len(data), "spans": [{"start": a, "end": b} for a, b in runs],
                                "kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))})
                yield pa.RecordBatch.from_pylist(out, schema)

    span = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("end")
    return named.join(spans.groupBy("row").agg(F.collect_set(span).alias("spans")), "row", "left").select("doc_id", "data", "spans").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary")

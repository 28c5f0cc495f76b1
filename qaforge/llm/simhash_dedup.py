"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

A pair within ``max_bits`` differing bits is equal on at least ``free`` of
``max_bits + free`` blocks of the fingerprint, so fingerprints meet in one bucket
for each choice of ``free`` blocks. Inside a bucket, each fingerprint has a row of
Hamming distances to fixed reference fingerprints (the pivots). By the triangle
inequality two fingerprints are farther apart than ``max_bits`` if any coordinate
of their rows differs by more, which discards pairs; the rest are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qaforge.llm.common import stage
from qaforge.llm.components import connected_components, smallest_labels

BITS = 64
HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, size=24, dtype=np.uint64)
# Pairs found before they are merged into components, which bounds a task's memory.
PAIR_BATCH = 1_000_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans], dtype=np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fp`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, fp bigint")


def _block_masks(n_blocks: int) -> list[int]:
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    return [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]


def _keys(n: int, max_bits: int) -> list[int]:
    """Masks of the bits that two near fingerprints share in at least one case.

    More blocks give longer keys: enough that chance puts about one of ``n``
    fingerprints in a bucket.
    """
    free = 1
    while BITS * free / (max_bits + free) < np.log2(max(n, 2)) and free < 4:
        free += 1
    blocks = _block_masks(max_bits + free)
    return [sum(chosen) for chosen in combinations(blocks, free)]


def _link_buckets(max_bits: int):
    """Links within runs of equal ``bucket`` of a sorted partition, as one star per component and run."""
    def links_of(bucket: np.ndarray, part: np.ndarray, fp: np.ndarray, side: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        table = np.bitwise_count(fp[:, None] ^ PIVOTS[None, :]).astype(np.int8)
        order = np.lexsort((table[:, 0], part, bucket))
        bucket, part, fp, side, node, table = (x[order] for x in (bucket, part, fp, side, node, table))
        labels = np.arange(len(fp))
        left = np.arange(len(fp))
        held_a: list[np.ndarray] = []
        held_b: list[np.ndarray] = []
        held, step = 0, 0
        while len(left):
            step += 1
            left = left[left + step < len(fp)]
            right = left + step
            # Rows are sorted by the first coordinate: once it is too far off, so are all later partners.
            near = (bucket[left] == bucket[right]) & (part[left] == part[right]) & (table[right, 0] - table[left, 0] <= max_bits)
            left, right = left[near], right[near]
            maybe = (side[left] != side[right]) | (side[left] == 2)
            a, b = left[maybe], right[maybe]
            passed = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
            a, b = a[passed], b[passed]
            close = np.bitwise_count(fp[a] ^ fp[b]) <= max_bits
            held_a.append(a[close])
            held_b.append(b[close])
            held += int(close.sum())
            if held > PAIR_BATCH or not len(left):
                labels = smallest_labels(len(fp), np.concatenate(held_a), np.concatenate(held_b), labels)
                held_a, held_b, held = [], [], 0
        linked = labels != np.arange(len(fp))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[labels[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            now = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            # The last bucket may go on in the next batch.
            end = int(np.flatnonzero((now[0] != now[0][-1]) | (now[1] != now[1][-1]))[-1]) + 1 if (
                (now[0] != now[0][-1]) | (now[1] != now[1][-1])).any() else 0
            held = [x[end:] for x in now]
            if end:
                b, p, fp, s, n = (x[:end] for x in now)
                yield links_of(b, p, fp.view(np.uint64), s, n)
        if held is not None and len(held[0]):
            b, p, fp, s, n = held
            yield links_of(b, p, fp.view(np.uint64), s, n)

    return run


def near_links(nodes: DataFrame, max_bits: int, cell: int) -> DataFrame:
    """Links between distinct fingerprints (``fp``, ``node``) at most ``max_bits`` apart.

    The links connect every component of the full link graph; pairs that add
    nothing to it are left out. A bucket of more than ``cell`` rows is dealt into
    parts, and each pair of parts is compared in a task of its own.
    """
    masks = _keys(nodes.count(), max_bits)
    keyed = nodes.select("fp", "node", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m))) for i, m in enumerate(masks)])).alias("bucket"))
    large = stage(keyed.groupBy("bucket").count().filter(F.col("count") > cell).select(
        "bucket", F.ceil(F.col("count") / cell).cast("int").alias("parts")), "large-buckets")
    dealt = keyed.join(large, "bucket", "left")
    own = F.pmod(F.xxhash64("fp", F.lit(1)), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    # Side 2 compares a part with itself; sides 0 and 1 are the two parts of a mixed cell.
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    cells = dealt.select("bucket", (low.cast("bigint") * (1 << 31) + high).alias("part"), "fp", side.cast("bigint").alias("side"), "node")
    return cells.repartition("bucket", "part").sortWithinPartitions("bucket", "part").mapInArrow(
        _link_buckets(max_bits), "a bigint, b bigint")


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, cell: int = 4096) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``fingerprint`` (16
    hex digits) and ``component_id``, the smallest ``doc_id`` that links reach.
    Texts without words, null ones too, have fingerprint zero and link like
    others; shorter texts than a shingle are one shingle. Copies share one
    fingerprint and are compared once. Repeated rows are returned as often as they
    come. A document without an id takes part through its fingerprint; if no member
    of a group has an id, ``component_id`` is null. An empty table gives no rows.
    """
    prints = stage(fingerprints(docs, shingle), "fingerprints")
    # A fingerprint stands for itself in the links; ids are shared or missing too often.
    nodes = stage(prints.groupBy("fp").agg(F.min("doc_id").alias("first")).withColumn("node", F.col("fp")), "distinct-fingerprints")
    roots = connected_components(near_links(nodes, max_bits, cell))
    groups = stage(nodes.join(roots, "node", "left").select("fp", "first", F.coalesce("root", "node").alias("root")), "groups")
    firsts = stage(groups.groupBy("root").agg(F.min("first").alias("component_id")), "group-firsts")
    named = stage(groups.join(firsts, "root").select("fp", "component_id"), "named-fingerprints")
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")

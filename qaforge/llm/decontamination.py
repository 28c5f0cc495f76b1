"""Finds documents that hold benchmark items, reworded ones too.

Documents are read as overlapping passages, weighted by TF-IDF over the words of
the benchmark. A randomised SVD, summed up over all passages of the corpus, gives
a small latent space. Passages close to an item there are candidates. Each is
verified on the words themselves: how many of the item's words it holds in order
(longest common subsequence) and, if that leaves doubt, whether it holds the
item's answer or, where none is given, a long piece of the item word for word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qaforge.llm.common import stage

WORD = re.compile(r"\w+")
# Passages start every STRIDE words and are twice as long.
STRIDE = 32
# Benchmark words in more than this share of passages say little about an item.
COMMON = 0.02
SURE, POSSIBLE, ANSWERED = 0.75, 0.5, 0.6
ANSWER_WORDS = 8
# So many words of an item in a row are a quotation; for short items half of their words, but not fewer than the second number.
QUOTED, LEAST_QUOTED = 13, 8
# Words that a task looks at together.
PORTION = 100_000


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def word_ids(docs: DataFrame, known: dict[str, int]) -> DataFrame:
    """``doc_id`` and ``words``: the benchmark index of every word of a text, -1 for other words, as packed integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (_words(t.as_py()) for t in batch.column("text"))
            ids = [np.fromiter(map(known.get, w, [-1] * len(w)), np.int32, len(w)).tobytes() for w in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "words"])

    return docs.mapInArrow(run, "doc_id bigint, words binary")


class Passages:
    """Some documents in a row, cut into blocks of ``STRIDE`` words; an empty block ends each document."""

    def __init__(self, texts: list[np.ndarray]):
        self.texts = texts
        sizes = np.array([-(-len(t) // STRIDE) for t in texts])
        self.first = np.cumsum(sizes + 1) - sizes - 1
        self.n_filled, self.n_blocks = int(sizes.sum()), int((sizes + 1).sum())
        ids = np.concatenate(texts)
        block = np.concatenate([k + np.arange(len(t)) // STRIDE for k, t in zip(self.first, texts)])
        self.ids, self.block = ids[ids >= 0], block[ids >= 0]

    def only(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = wanted[self.ids]
        return self.ids[keep], self.block[keep]


def _passages(column: pa.Array) -> Iterator[Passages]:
    """The texts of a batch in portions of bounded size; a longer text is a portion of its own."""
    texts: list[np.ndarray] = []
    held = 0
    for words in column:
        ids = np.frombuffer(words.as_py(), np.int32)
        if texts and held + len(ids) > PORTION:
            yield Passages(texts)
            texts, held = [], 0
        texts.append(ids)
        held += len(ids)
    if texts:
        yield Passages(texts)


def _summed(docs: DataFrame, height: int, width: int, add: Callable[[np.ndarray, Passages], None]) -> np.ndarray:
    """A ``height`` x ``width`` matrix that every task adds its texts to, summed row by row across tasks."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, width))
        for batch in batches:
            for passages in _passages(batch.column("words")):
                add(total, passages)
        yield pa.RecordBatch.from_arrays([pa.array(range(height)), pa.array([r.tobytes() for r in total], pa.binary())], ["row", "part"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, part in zip(batch.column("row").to_pylist(), batch.column("part")):
                rows[row] = rows.get(row, 0) + np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int64()), pa.array([r.tobytes() for r in rows.values()], pa.binary())], ["row", "part"])

    parts = docs.select("words").mapInArrow(local, "row bigint, part binary")
    out = np.zeros((height, width))
    for r in parts.repartition("row").mapInArrow(merged, "row bigint, part binary").collect():
        out[r.row] = np.frombuffer(r.part)
    return out


def passage_counts(docs: DataFrame, n_known: int) -> np.ndarray:
    """How many stride blocks of the corpus hold each benchmark word; the last entry counts all blocks."""
    def add(total: np.ndarray, passages: Passages) -> None:
        pairs = np.unique(passages.block * n_known + passages.ids)
        total[0, :-1] += np.bincount(pairs % n_known, minlength=n_known)
        total[0, -1] += passages.n_filled

    return _summed(docs, 1, n_known + 1, add)[0]


def _projected(ids: np.ndarray, block: np.ndarray, weighted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks with these words start, and the blocks' TF-IDF vectors times a basis given with the weights in it."""
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    return starts, np.add.reduceat(weighted[ids], starts, axis=0)


def latent_basis(docs: DataFrame, items: np.ndarray, weight: np.ndarray, rank: int) -> np.ndarray:
    """Orthonormal basis (words x rank) of the leading directions of the passages' TF-IDF matrix.

    One pass of randomised subspace iteration: A'(A X) for random X, summed over all
    passages. The items' own vectors join the sketch, so that the space can tell items
    apart that the corpus doesn't hold.
    """
    x = np.random.default_rng(13).standard_normal((len(weight), rank)) / np.sqrt(rank)
    weighted = (x * weight[:, None]).astype(np.float32)

    def add(total: np.ndarray, passages: Passages) -> None:
        ids, block = passages.only(weight > 0)
        if not len(ids):
            return
        starts, projected = _projected(ids, block, weighted)
        own = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(ids)))
        order = np.argsort(ids, kind="stable")
        firsts = np.flatnonzero(np.diff(ids[order], prepend=-1))
        total[ids[order][firsts]] += np.add.reduceat(projected[own[order]], firsts, axis=0)

    sketch = _summed(docs, len(weight), rank, add) * weight[:, None]
    own = items.T @ (items @ x)
    scale = np.linalg.norm(sketch) / max(np.linalg.norm(own), 1e-9)
    basis, _ = np.linalg.qr(sketch + own * max(scale, 1.0))
    return basis


def _common_length(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence with an item given as one bit mask per word."""
    full = (1 << size) - 1
    free = full
    for w in words:
        hit = free & masks.get(w, 0)
        if hit:
            free = ((free + hit) | (free - hit)) & full
    return size - free.bit_count()


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = 128, min_cosine: float = 0.35) -> DataFrame:
    """``doc_id``, ``item_ids`` and ``overlap`` of every document; no items for a clean one.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark``, a reference table that fits
    the driver, needs ``item_id`` and ``text`` and may have ``answer``. A passage
    matches if it holds three quarters of the item's words in order, or half of them and
    most of the answer. For an item without an answer, half of the words suffice if the
    passage holds most of the item's last words or a long unbroken run of any. ``overlap`` is the
    best share of an item's words. Null and empty texts and items match nothing;
    repeated rows are judged alike; an empty table gives no rows.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = [(r.item_id, _words(r.text), _words(r.answer)) for r in benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), "text", answer.cast("string").alias("answer")).collect()]
    answered_items = [bool(a) for _, w, a in items if w]
    items = [(i, w, set(a or w[-ANSWER_WORDS:])) for i, w, a in items if w]
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id bigint, item_ids array<bigint>, overlap double"
    if not items:
        return docs.select("doc_id", F.array().cast("array<bigint>").alias("item_ids"), F.lit(0.0).alias("overlap"))

    known = {w: i for i, w in enumerate(sorted({w for _, words, answer_words in items for w in (*words, *answer_words)}))}
    items = [(i, [known[w] for w in words], {known[w] for w in answer_words}) for i, words, answer_words in items]
    docs = stage(word_ids(docs, known), "benchmark-words")
    counts = passage_counts(docs, len(known))
    share = counts[:-1] / max(counts[-1], 1)
    idf = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 1
    telling = np.zeros(len(known), bool)
    for _, words, _ in items:
        own = np.unique(words)
        own = own[np.argsort(share[own], kind="stable")]
        # The rarer half of an item's words always counts, or an item that much of the corpus repeats would hide itself.
        telling[own[(share[own] <= COMMON) | (np.arange(len(own)) < len(own) / 2)]] = True
    weight = np.where(telling, idf, 0.0)
    matrix = np.zeros((len(items), len(known)))
    for k, (_, words, _) in enumerate(items):
        np.add.at(matrix[k], words, weight[words])
    basis = latent_basis(docs, matrix, weight, min(rank, len(known)))
    latent = matrix @ basis
    latent = (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)).T.astype(np.float32)
    weighted = (basis * weight[:, None]).astype(np.float32)
    rare = [{w for w in words if weight[w] > 0} for _, words, _ in items]
    masks = []
    for _, words, _ in items:
        mask: dict[int, int] = {}
        for k, w in enumerate(words):
            mask[w] = mask.get(w, 0) | 1 << k
        masks.append(mask)
    runs: list[tuple[int, set[tuple[int, ...]]]] = []
    for (_, words, _), has_answer in zip(items, answered_items):
        n = min(QUOTED, max(LEAST_QUOTED, -(-len(words) // 2)))
        runs.append((n, set() if has_answer else set(zip(*(words[i:] for i in range(n))))))

    def quoted(k: int, near: list[int]) -> bool:
        """Whether these words hold a long unbroken run of an item that has no answer."""
        n, own = runs[k]
        return bool(own) and not own.isdisjoint(zip(*(near[i:] for i in range(n))))

    def held_share(k: int, near: list[int]) -> float:
        """The share of an item's words that these words hold in order, 0 if that is no match."""
        _, own, answer_words = items[k]
        # Common words alone line up by chance; the item's own words must be there too, or a piece of it as it stands.
        if len(rare[k].intersection(near)) < POSSIBLE * len(rare[k]) and not quoted(k, near):
            return 0.0
        held = _common_length(masks[k], len(own), near) / len(own)
        if held >= SURE:
            return held
        answered = len(answer_words.intersection(near)) >= ANSWERED * len(answer_words)
        return held if held >= POSSIBLE and (answered or quoted(k, near)) else 0.0

    def matches(passages: Passages) -> list[dict[int, float]]:
        """For each text, the items it holds and the largest share of their words."""
        found: list[dict[int, float]] = [{} for _ in passages.texts]
        ids, block = passages.only(weight > 0)
        if not len(ids):
            return found
        starts, sums = _projected(ids, block, weighted)
        dense = np.zeros((passages.n_blocks, sums.shape[1]), np.float32)
        dense[block[starts]] = sums
        # A passage is two blocks, so items of up to a block lie in one whole; longer ones fill one.
        dense[1:] += dense[:-1].copy()
        cosine = dense @ latent / np.maximum(np.linalg.norm(dense, axis=1), 1e-9)[:, None]
        at, close = np.nonzero(cosine >= min_cosine)
        text = np.searchsorted(passages.first, at, side="right") - 1
        for t, passage, k in zip(text.tolist(), (at - passages.first[text]).tolist(), close.tolist()):
            item, own, _ = items[k]
            if item not in found[t]:
                near = passages.texts[t][max(0, (passage - 1) * STRIDE - len(own)):(passage + 1) * STRIDE + len(own)]
                held = held_share(k, near.tolist())
                if held:
                    found[t][item] = held
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [found for passages in _passages(batch.column("words")) for found in matches(passages)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([sorted(x) for x in out], pa.list_(pa.int64())),
                pa.array([max(x.values(), default=0.0) for x in out], pa.float64())], ["doc_id", "item_ids", "overlap"])

    return docs.mapInArrow(run, schema)

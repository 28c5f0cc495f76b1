"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The codebooks are means, improved in rounds. To spare most comparisons, the parts of
a few thousand vectors at a time are arranged in metric trees, built from the middle
outwards: about as many anchor points as the square root of their number collect the
points nearest to them; neighbouring anchors are merged upwards into larger balls, and
the points of each anchor are arranged below it in the same way. Each ball caches its
sum and count. On the way down, a ball inherits the list of entries that may be nearest
to some of its points and strikes out those that can't be. A ball with one entry left
belongs to it as a whole and adds its cached sum; only what is left open at the bottom
is compared point by point. Lists are cut by true bounds, so results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qaforge.llm.common import stage

# Components become integers: this many steps per unit. Those beyond the limit count as the limit.
SCALE = 256
LIMIT = 1 << 24
# Relative slack for rounding where entries are struck out; nearly tied entries stay on the list.
SLACK = 1e-9

FOREST = ("vec_id array<bigint>, label array<bigint>, points array<int>, leaf array<int>, part array<int>, parent array<int>, "
          "level array<int>, total array<bigint>, n array<int>, radius array<double>")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(axis=-1))


def deal_to_anchors(points: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The anchor, numbered from 0 within its group, of every point. Points are sorted by group.

    Each new anchor is the point farthest from its own one and takes over the points that
    are nearer to it. A point less than half as far from its anchor as the new one is can't move.
    Rounding may leave a point with the second nearest anchor, which does no harm.
    """
    points = points.astype(np.float32)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    wanted = np.ceil(np.sqrt(sizes)).astype(int)
    most, seat = wanted.max(), np.repeat(np.arange(len(starts)), sizes)
    pivots = np.zeros((len(starts), most, points.shape[1]), dtype=np.float32)
    pivots[:, 0] = points[starts]
    # Anchors have numbers over all groups meanwhile, and distances are squared.
    anchor = seat * most
    away = ((points - pivots[seat, 0]) ** 2).sum(axis=1)
    reach = np.full((len(starts), most), np.inf, dtype=np.float32)
    for new in range(1, most):
        farthest = np.maximum.reduceat(away, starts)
        farthest[(wanted <= new) | (farthest == 0)] = np.inf
        at = np.flatnonzero(away == np.repeat(farthest, sizes))
        if not len(at):
            break
        growing, first = np.unique(seat[at], return_index=True)
        pivots[growing, new] = points[at[first]]
        reach[:, :new] = np.inf
        reach[growing, :new] = ((pivots[growing, :new] - pivots[growing, new][:, None]) ** 2).sum(axis=2) / 4
        maybe = np.flatnonzero(away > reach.ravel().take(anchor))
        now = ((points.take(maybe, axis=0) - pivots[:, new].take(seat.take(maybe), axis=0)) ** 2).sum(axis=1)
        nearer = now < away[maybe]
        moved = maybe[nearer]
        anchor[moved] = seat[moved] * most + new
        away[moved] = now[nearer]
    return anchor - seat * most


@dataclass
class Balls:
    """Nodes under construction: sums, counts, radii and parents, in order of creation."""
    total: np.ndarray
    n: np.ndarray
    radius: np.ndarray
    parent: np.ndarray

    def add(self, total: np.ndarray, n: np.ndarray, radius: np.ndarray) -> np.ndarray:
        ids = np.arange(len(n)) + len(self.n)
        self.total, self.n = np.concatenate([self.total, total]), np.concatenate([self.n, n])
        self.radius, self.parent = np.concatenate([self.radius, radius]), np.concatenate([self.parent, np.full(len(n), -1)])
        return ids

    def center(self, ids: np.ndarray) -> np.ndarray:
        return self.total[ids] / self.n[ids][..., None]


def merge_upwards(balls: Balls, ids: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Merge the balls of each group pairwise into one, those that fit the smallest common ball first; returns the last ones."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    seat, width = np.repeat(np.arange(len(starts)), sizes), sizes.max()
    held = np.full((len(starts), width), -1)
    held[seat, np.arange(len(group)) - starts[seat]] = ids

    def common_radius(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ra, rb = balls.radius[a], balls.radius[b]
        cost = np.maximum((_distance(balls.center(a), balls.center(b)) + ra + rb) / 2, np.maximum(ra, rb))
        return np.where((a < 0) | (b < 0) | (a == b), np.inf, cost)

    cost = common_radius(held[:, :, None], held[:, None, :])
    open_groups = np.flatnonzero(sizes > 1)
    while len(open_groups):
        best = cost[open_groups].reshape(len(open_groups), -1).argmin(axis=1)
        i, j = best // width, best % width
        a, b = held[open_groups, i], held[open_groups, j]
        total, n = balls.total[a] + balls.total[b], balls.n[a] + balls.n[b]
        center = total / n[:, None]
        radius = np.maximum(_distance(balls.center(a), center) + balls.radius[a], _distance(balls.center(b), center) + balls.radius[b])
        new = balls.add(total, n, radius * (1 + SLACK))
        balls.parent[a] = balls.parent[b] = new
        held[open_groups, i], held[open_groups, j] = new, -1
        cost[open_groups, j, :] = cost[open_groups, :, j] = np.inf
        fresh = common_radius(new[:, None], held[open_groups])
        cost[open_groups, i, :] = cost[open_groups, :, i] = fresh
        sizes[open_groups] -= 1
        open_groups = open_groups[sizes[open_groups] > 1]
    return held.max(axis=1)


def _enclosing(points: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum, count and radius around the mean of each group; points are sorted by group."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    total, n = np.add.reduceat(points, starts), np.diff(np.r_[starts, len(group)])
    away = _distance(points, np.repeat(total / n[:, None], n, axis=0))
    return total, n, np.maximum.reduceat(away, starts) * (1 + SLACK)


def build_forest(vectors: np.ndarray, parts: int) -> dict[str, np.ndarray]:
    """One tree per part over integer ``vectors``; nodes are sorted by level, the roots first, in order of their parts."""
    n, width = len(vectors), vectors.shape[1] // parts
    points = vectors.reshape(n, parts, width).transpose(1, 0, 2).reshape(-1, width).astype(float)
    part = np.repeat(np.arange(parts), n)
    upper = part * n + deal_to_anchors(points, part)
    order = np.argsort(upper, kind="stable")
    points, upper = points[order], upper[order]
    lower = upper * n + deal_to_anchors(points, upper)
    inner = np.argsort(lower, kind="stable")
    order, points, upper, lower = order[inner], points[inner], upper[inner], lower[inner]

    balls = Balls(np.zeros((0, width)), np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0, dtype=np.int64))
    leaves = balls.add(*_enclosing(points, lower))
    first = np.flatnonzero(np.r_[True, lower[1:] != lower[:-1]])
    leaf = np.empty(len(points), dtype=np.int64)
    leaf[order] = np.repeat(leaves, np.diff(np.r_[first, len(points)]))
    tops = merge_upwards(balls, leaves, upper[first])
    # All points of an anchor are at hand, which gives a tighter ball than merging did.
    balls.radius[tops] = np.minimum(balls.radius[tops], _enclosing(points, upper)[2])
    merge_upwards(balls, tops, np.unique(upper) // n)

    level, above = np.zeros(len(balls.n), dtype=np.int64), balls.parent
    root = np.arange(len(above))
    while (above >= 0).any():
        inside = above >= 0
        level += inside
        root = np.where(inside, above, root)
        above = np.where(inside, balls.parent[above], -1)
    of_part = np.empty(len(balls.n), dtype=np.int64)
    of_part[leaf] = np.repeat(np.arange(parts), n)
    of_part[root[leaf]] = of_part[leaf]
    of_part = of_part[root]
    sort = np.lexsort((of_part, level))
    place = np.empty(len(sort), dtype=np.int64)
    place[sort] = np.arange(len(sort))
    parent = balls.parent[sort]
    return {"points": vectors.ravel(), "leaf": place[leaf], "part": of_part[sort], "parent": np.where(parent < 0, -1, place[parent]),
            "level": np.bincount(level), "total": balls.total[sort].ravel(), "n": balls.n[sort], "radius": balls.radius[sort]}


def assign(tree: dict[str, np.ndarray], books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part of every vector, ties to the lower one, and the owner of every node, -1 if there are several.

    ``books`` holds the integer entries by part, entry and component.
    """
    parts, entries, width = books.shape
    center, of_part = tree["total"].reshape(-1, width) / tree["n"][:, None], tree["part"]
    squares = (books.astype(float) ** 2).sum(axis=2)
    distances = np.empty((len(of_part), entries))
    for part in range(parts):
        nodes = np.flatnonzero(of_part == part)
        distances[nodes] = squares[part] - 2 * (center[nodes] @ books[part].T.astype(float))
    size = (center ** 2).sum(axis=1)
    between = np.sqrt(((books[:, :, None] - books[:, None]).astype(float) ** 2).sum(axis=3))
    owner = np.full(len(of_part), -1)
    # A list is a row of marks. An entry equal to an earlier one never wins, so it's on no list.
    lists = np.zeros((len(of_part), entries), dtype=bool)
    lists[:parts] = ~np.tril(between == 0, -1).any(axis=2)
    done = 0
    for count in tree["level"]:
        nodes = np.arange(done, done + count)
        done += count
        if nodes[0] >= parts:
            above = tree["parent"][nodes]
            owner[nodes] = owner[above]
            lists[nodes] = lists[above]
            nodes = nodes[owner[nodes] < 0]
        part = of_part[nodes]
        # Squared distances without the square of the centre, which all entries have in common.
        away = np.where(lists[nodes], distances[nodes], np.inf)
        best = away.argmin(axis=1)
        nearest = away[np.arange(len(nodes)), best][:, None]
        # Over a ball, the difference of the squared distances to two entries changes by at most this much.
        change = 2 * tree["radius"][nodes][:, None] * between[part, best]
        lists[nodes] = away - nearest <= change + SLACK * (size[nodes][:, None] + np.abs(nearest) + change + 1)
        single = lists[nodes].sum(axis=1) == 1
        owner[nodes[single]] = best[single]

    leaf = tree["leaf"].reshape(parts, -1)
    found = owner[leaf]
    points = tree["points"].reshape(-1, parts, width)
    for part in range(parts):
        undecided = np.flatnonzero(found[part] < 0)
        # All numbers are whole, so nothing is rounded here.
        away = squares[part] - 2 * (points[undecided, part].astype(float) @ books[part].T.astype(float))
        found[part, undecided] = np.where(lists[leaf[part, undecided]], away, np.inf).argmin(axis=1)
    return found, owner


def _trees(rows: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    for i in range(rows.num_rows):
        yield {c: rows.column(c)[i].values.to_numpy(zero_copy_only=False) for c in rows.schema.names if c not in ("vec_id", "label")}


def grow_forests(vectors: DataFrame, width: int, parts: int, chunk: int) -> DataFrame:
    """Metric trees over ``vec_id``, ``label`` and ``embedding``, ``chunk`` vectors a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        waiting = 0

        def rows() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            for at in range(0, len(table), chunk):
                part = table.slice(at, chunk)
                flat = part["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
                whole = np.clip(np.floor(flat * SCALE), -LIMIT, LIMIT).astype(np.int64).reshape(-1, width)
                forest = {"vec_id": part["vec_id"].to_pylist(), "label": part["label"].to_pylist(), **build_forest(whole, parts)}
                yield pa.RecordBatch.from_arrays([pa.array([forest[f.name]], f.type) for f in schema], schema=schema)

        for batch in batches:
            held.append(batch)
            waiting += batch.num_rows
            if waiting >= chunk:
                yield from rows()
                held, waiting = [], 0
        if waiting:
            yield from rows()

    kinds = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    fields = [f.strip().split(" ") for f in FOREST.split(",")]
    schema = pa.schema([(name, pa.list_(kinds[kind[6:-1]])) for name, kind in fields])
    return vectors.select("vec_id", "label", "embedding").mapInArrow(run, FOREST)


def improve(forests: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them; unused entries stay."""
    parts, entries, width = books.shape
    sums = [f"s{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros((parts * entries, width + 1), dtype=np.int64)
            for tree in _trees(batch):
                found, owner = assign(tree, books)
                # Balls that belong to one entry while the ball around them doesn't.
                whole = np.flatnonzero((owner >= 0) & ((tree["parent"] < 0) | (owner[tree["parent"]] < 0)))
                np.add.at(cells, tree["part"][whole] * entries + owner[whole],
                          np.column_stack([tree["n"][whole], tree["total"].reshape(-1, width)[whole]]))
                points = tree["points"].reshape(-1, parts, width)
                part, vector = np.nonzero(owner[tree["leaf"]].reshape(parts, -1) < 0)
                np.add.at(cells, part * entries + found[part, vector], np.column_stack([np.ones(len(part), dtype=np.int64), points[vector, part]]))
            used = np.flatnonzero(cells[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(used)] + [pa.array(c[used]) for c in cells.T], ["cell", "n", *sums])

    means = forests.drop("vec_id", "label").mapInArrow(run, "cell bigint, n bigint, " + ", ".join(f"{s} bigint" for s in sums))
    books = books.copy().reshape(-1, width)
    # One row per codebook entry.
    for row in means.groupBy("cell").agg(*[F.sum(c).alias(c) for c in ["n", *sums]]).collect():
        books[row["cell"]] = [row[s] // row["n"] for s in sums]
    return books.reshape(parts, entries, width)


def encode(forests: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error`` (squared distance to the entries) of every vector."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, tree in enumerate(_trees(batch)):
                found = assign(tree, books)[0]
                points = tree["points"].reshape(-1, parts, width).astype(np.int64)
                error = ((points - books[np.arange(parts), found.T]) ** 2).sum(axis=(1, 2))
                code = [row.tobytes().hex() for row in found.T.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id")[i].values, batch.column("label")[i].values, pa.array(code), pa.array(error)],
                                                 ["vec_id", "label", "code", "error"])

    return forests.mapInArrow(run, "vec_id bigint, label bigint, code string, error bigint")


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, chunk: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as integers by part, entry and component.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
    Vectors that are missing or hold missing or infinite components or no numbers are
    left out, as are those whose length differs from that of the smallest ``vec_id``.
    The codebooks start as the vectors with the smallest ids, missing ids last, so fewer
    vectors than ``entries`` give fewer entries. ``entries`` is at most 256. The codes have
    columns ``vec_id``, ``label``, ``code`` and ``error``. Repeated rows are returned as often
    as they come. An empty table gives no rows and empty codebooks.
    """
    sound = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), "embedding").filter(sound)
    smallest = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
    first = smallest.select(F.size("embedding")).first()
    if first is None:
        return kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), np.zeros((parts, 0, 0), dtype=np.int64)
    size = first[0]
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    width = size // parts
    alike = F.size("embedding") == size
    seeds = np.array([r[0] for r in smallest.filter(alike).select("embedding").limit(entries).collect()], dtype=float)
    books = np.clip(np.floor(seeds * SCALE), -LIMIT, LIMIT).astype(np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    forests = stage(grow_forests(kept.filter(alike), size, parts, chunk), "vector-trees")
    for _ in range(rounds):
        books = improve(forests, books)
    return encode(forests, books), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

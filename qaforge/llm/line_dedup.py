"""Removes lines that repeat an earlier line of the corpus, up to a few edits.

Similar lines are found by a segment-partition join. A line has ``max_edits + 1``
segments, counted from its start or, in its second half, from its end; a line within
that many edits must hold one of them unchanged, at nearly the same place. So every line
is indexed by its segments and looked up by the substrings that could match one of
an equally long or slightly shorter line. Long lines of similar length have equally long
segments, which keeps these substrings few. Short lines may differ by a single edit and
have two segments. Pairs are verified by a banded, bit-parallel edit distance.

Where very many lines share a segment, such as notices that differ in a number, they
aren't paired with each other. Each is tested against the lines before it, some hundred at
a time, until one is close enough: a line repeats another or it doesn't, however many it repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qaforge.functions.text import let
from qaforge.llm.common import ASCII_SPACE, maybe_among, stage


def _width(length: Column, edits: int) -> Column:
    """Length of a line's segments. Between a line and one ``edits`` shorter it takes two values at most."""
    even = F.floor(F.greatest(length, F.lit(0)) / (edits + 1)).cast("int")
    return F.when(even < 16, even).otherwise(even - even % 8)


def _keys(line: Column, n: Column, edits: int, width: Column, moves: bool) -> Column:
    """Keys of a line's segments of the given width; with ``moves``, also of the substrings to which edits can move them.

    One segment is unchanged with at most ``i`` edits before it and ``edits - i`` after
    it, ``i`` being its number. It is counted from the end that it is closer to.
    """
    keys = []
    for i in range(edits + 1):
        start = 1 + width * i if 2 * i <= edits else n + 1 - width * (edits + 1 - i)
        most = min(i, edits - i) if moves else 0
        keys += [F.xxhash64(width, F.lit(edits), F.lit(i), F.substring(line, start + move, width)) for move in range(-most, most + 1)]
    return F.array(*keys)


def _segment_keys(line: Column, n: Column, edits: int) -> Column:
    return _keys(line, n, edits, _width(n, edits), False)


def _probe_keys(line: Column, n: Column, edits: int) -> Column:
    """Keys of the substrings that can equal a segment of an equally long or shorter line."""
    width, less = _width(n, edits), _width(n - edits, edits)
    none = F.array().cast("array<bigint>")
    return F.concat(_keys(line, n, edits, width, True), F.when(less < width, _keys(line, n, edits, less, True)).otherwise(none))


def _letter_parity(line: Column) -> Column:
    """A bit per class of characters: whether the line holds an odd number of them. An edit flips two at most."""
    return F.aggregate(F.split(line, ""), F.lit(0), lambda s, c: s.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1), (F.ascii(c) % 31).cast("int"))))


def _shared_start(a: Column, b: Column) -> Column:
    """How many characters two texts have in common at the start, by steps of halving size."""
    most = F.least(F.char_length(a), F.char_length(b))
    return F.aggregate(F.array(*[F.lit(1 << i) for i in range(29, -1, -1)]), F.lit(0), lambda n, s: F.when(
        (n + s <= most) & (F.substring(a, n + 1, s) == F.substring(b, n + 1, s)), n + s).otherwise(n))


def banded_distance(a: Column, b: Column, edits: int) -> Column:
    """Edit distance of two texts if it is at most ``edits``, else some larger number.

    Bits stand for the ``2 * edits + 1`` cells around the diagonal of the distance
    table's current column, which slides down by one per character of ``b``. ``up``
    marks cells one above, ``down`` cells one below the value of the cell before them;
    ``low`` is the value of the last cell.
    """
    width = 2 * edits + 1
    full, last = (1 << width) - 1, 1 << (width - 1)
    bits = lambda n: F.lit(n).cast("bigint")

    def walk(x: Column, y: Column) -> Column:
        n, m = F.size(y), F.size(x)

        def step(s: Column, j: Column) -> Column:
            same = reduce(Column.bitwiseOR, [
                F.when(F.get(x, j + d - edits - 1) == F.get(y, j - 1), bits(1 << d)).otherwise(bits(0)) for d in range(width)])
            up, down = s["up"], s["down"]

            def next_column(level: Column) -> Column:
                # level: cells equal to the one diagonally before them.
                right_up = down.bitwiseOR(F.bitwise_not(level.bitwiseOR(up))).bitwiseAND(bits(full))
                right_down = level.bitwiseAND(up)
                moved = F.shiftright(level, 1)
                return F.struct(
                    right_down.bitwiseOR(F.bitwise_not(moved.bitwiseOR(right_up))).bitwiseAND(bits(full)).alias("up"),
                    moved.bitwiseAND(right_up).alias("down"),
                    (s["low"] + F.when(level.bitwiseAND(bits(last)) == 0, 1).otherwise(0)).alias("low"))

            level = let(same, lambda e: (e.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(e).bitwiseOR(down).bitwiseAND(bits(full)))
            return let(level, next_column)

        # Rows from 1 on start one above the row before; rows before them are level.
        start = F.struct(bits(full >> edits << edits).alias("up"), bits(0).alias("down"), F.lit(edits).alias("low"))

        def distance(s: Column) -> Column:
            below = bits((1 << (2 * edits)) - 1)
            rows = below.bitwiseXOR(F.call_function("shiftleft", bits(1), (m - n + edits).cast("int")) - 1)
            return s["low"] - F.bit_count(s["up"].bitwiseAND(rows)) + F.bit_count(s["down"].bitwiseAND(rows))

        steps = F.when(n > 0, F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).otherwise(F.array().cast("array<int>"))
        return F.when(F.abs(m - n) > edits, F.abs(m - n)).otherwise(F.aggregate(steps, start, step, distance))

    def chars(t: Column) -> Column:
        return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, ""))

    def ends(x: Column, y: Column) -> Column:
        same = _shared_start(F.reverse(x), F.reverse(y))
        return let(same, lambda k: F.struct(chars(F.left(x, F.char_length(x) - k)).alias("x"), chars(F.left(y, F.char_length(y) - k)).alias("y")))

    middle = let(_shared_start(a, b), lambda k: let(
        F.struct(F.substring(a, k + 1, F.char_length(a)).alias("a"), F.substring(b, k + 1, F.char_length(b)).alias("b")),
        lambda r: ends(r["a"], r["b"])))
    return let(middle, lambda r: walk(r["x"], r["y"])).cast("int")


def _earlier_hits(rows: DataFrame, others: DataFrame, edits: int, allowed: Callable[[Column], Column], cell: int) -> DataFrame:
    """For each of ``rows``, a similar line of ``others`` with the same ``key`` and an earlier ``place``, if there is one.

    The others of a key are dealt into cells of about ``cell`` lines, and each row visits every cell.
    """
    parts = F.ceil(F.count("*") / cell).cast("int")
    sizes = stage(others.groupBy("key").agg(parts.alias("parts")), "crowd-sizes")
    cells = others.join(sizes, "key").groupBy("key", F.pmod(F.xxhash64("line"), F.col("parts")).cast("int").alias("cell")).agg(
        F.collect_list(F.struct("line", "place", "letters")).alias("held"))
    visits = rows.join(sizes, "key").withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def test(hit: Column, other: Column) -> Column:
        most = allowed(F.least(F.char_length("line"), F.char_length(other["line"])))
        close = F.when((other["place"] < F.col("place")) & (F.bit_count(other["letters"].bitwiseXOR(F.col("letters"))) <= 2 * most),
                       banded_distance(other["line"], F.col("line"), edits) <= most)
        # Once there is a hit, the rest is passed over.
        return F.when(hit.isNotNull(), hit).when(close, F.struct(other["line"], other["place"])).otherwise(hit)

    nothing = F.lit(None).cast("struct<line:string,place:decimal(30,0)>")
    found = visits.join(cells, ["key", "cell"]).select("line", "place", F.aggregate("held", nothing, test).alias("hit"))
    return found.filter("hit is not null").select(F.col("line").alias("line_a"), F.col("place").alias("place_a"),
                                                  F.col("hit.line").alias("line_b"), F.col("hit.place").alias("place_b"))


def similar_lines(lines: DataFrame, edits: int, min_chars: int, one_edit_chars: int | None = None, crowd: int = 32, cell: int = 256) -> DataFrame:
    """Pairs of different lines within ``edits`` edits, as the columns of both with suffixes ``_a`` and ``_b``.

    ``lines`` is a stored table of distinct ``line`` texts with ``place``. Both lines of
    a pair have ``min_chars`` characters or more; from ``one_edit_chars`` on, if given,
    they may differ by one edit. Among more than ``crowd`` lines with a common segment, each
    line that is similar to earlier ones is paired with at least one of them, not with all.
    """
    least = min_chars if one_edit_chars is None or edits < 1 else min(one_edit_chars, min_chars)
    known = lines.filter(F.char_length("line") >= least).withColumns({"id": F.xxhash64("line"), "n": F.char_length("line")})
    n = F.col("n")
    own_keys, sought_keys = (f(F.col("line"), n, edits) for f in (_segment_keys, _probe_keys))
    if least < min_chars:
        # The shorter line of a pair decides; one of min_chars also seeks those that are a character shorter.
        single = _probe_keys(F.col("line"), n, 1)
        own_keys = F.when(n < min_chars, _segment_keys(F.col("line"), n, 1)).otherwise(own_keys)
        sought_keys = F.when(n < min_chars, single).when(n == min_chars, F.concat(sought_keys, single)).otherwise(sought_keys)

    def allowed(length: Column) -> Column:
        return F.when(length < min_chars, 1).otherwise(edits) if least < min_chars else F.lit(edits)

    own = known.select(F.explode(own_keys).alias("key"), F.col("id").alias("a"), F.col("n").alias("n_a"))
    sought = known.select(F.explode(sought_keys).alias("key"), F.col("id").alias("b"), F.col("n").alias("n_b"))
    crowded = stage(own.groupBy("key", "n_a").count().filter(F.col("count") > crowd).select("key", "n_a"), "crowded-keys")
    crowds = not crowded.isEmpty()
    if crowds:
        # A single row without a line stands for a crowd and meets all who seek it.
        own = own.join(crowded, ["key", "n_a"], "left_anti").unionByName(crowded.withColumn("a", F.lit(None).cast("bigint")))
    # The optimizer doesn't know how many keys a line has, so it would send all of them to every executor.
    met = own.hint("merge").join(sought, "key").filter(
        F.col("n_b").between(F.col("n_a"), F.col("n_a") + edits) & (F.col("a").isNull() | (F.col("n_a") < F.col("n_b")) | (F.col("a") < F.col("b"))))
    one = F.col("a").isNotNull()
    met = stage(met.select(F.when(~one, F.xxhash64("key", "n_a")).alias("crowd"), F.when(~one, F.col("n_a") == F.col("n_b")).alias("indexed"),
                           F.when(one, F.least("a", "b")).alias("a"), F.when(one, F.greatest("a", "b")).otherwise(F.col("b")).alias("b")).distinct(), "line-pairs")
    pairs = met.filter("crowd is null").select("a", "b")
    ids = stage(met.select(F.explode(F.array("a", "b")).alias("id")).filter("id is not null").distinct(), "line-ids")
    letters = _letter_parity(F.col("line")).alias("letters")
    # Few lines share a segment with another; the texts of the rest stay where they are.
    texts = stage(maybe_among(known, F.col("id"), ids).join(ids, "id", "left_semi").select("id", "line", "place", letters), "line-texts")

    def side(s: str) -> DataFrame:
        return texts.select(F.col("id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("line", "place", "letters")])

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    most = allowed(F.least(F.char_length("line_a"), F.char_length("line_b")))
    # Most pairs only share a segment; their letters tell at a fraction of the cost.
    alike = F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2 * most
    similar = both.filter(F.when(alike, banded_distance(F.col("line_a"), F.col("line_b"), edits) <= most)).select(
        "line_a", "place_a", "line_b", "place_b")
    if not crowds:
        return similar

    # The longer line of a pair seeks the shorter one, but either may be the earlier one.
    members = met.filter("crowd is not null").select(F.col("crowd").alias("key"), "indexed", F.col("b").alias("id"))
    longer_ones = stage(members.join(texts, "id").drop("id"), "crowd-members")
    shorter_ones = longer_ones.filter("indexed")
    return similar.unionByName(_earlier_hits(longer_ones, shorter_ones, edits, allowed, cell)).unionByName(
        _earlier_hits(shorter_ones, longer_ones, edits, allowed, cell))


def repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 40, one_edit_chars: int = 20) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus.

    ``docs`` needs ``doc_id`` and ``text``. Lines are ordered by document id, null
    last, then by number. A line repeats another if they are equal, or within ``edits``
    edits and both of ``min_chars`` characters or more, or one edit apart and both of
    ``one_edit_chars`` or more; in shorter lines an edit changes too much. The first line of a group of
    equals stays unless it is close to a line before it. Returns ``doc_id``, ``row`` (a
    hash of id and text), ``n_lines`` and ``repeated``, the sorted line numbers from 0.
    Blank lines are never repeats and null texts have no lines. Rows that repeat a whole
    document have the same places as it, so they get the same answer. An empty table
    gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), F.split("text", "\n").alias("lines"))
    order = F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("decimal(19,0)") * F.lit(1 << 31).cast("decimal(10,0)")
    lines = rows.select("row", order.alias("start"), F.posexplode("lines").alias("at", "line")).filter(
        F.btrim("line", F.lit(ASCII_SPACE)) != "").select("row", "at", "line", (F.col("start") + F.col("at")).cast("decimal(30,0)").alias("place"))
    distinct = stage(lines.groupBy("line").agg(F.min("place").alias("place"), F.count("*").alias("n")), "distinct-lines")

    near = stage(similar_lines(distinct, edits, min_chars, one_edit_chars), "near-lines")
    first = distinct.filter("n > 1").select("line", "place").unionByName(
        near.select(F.col("line_a").alias("line"), F.least("place_a", "place_b").alias("place"))).unionByName(
        near.select(F.col("line_b").alias("line"), F.least("place_a", "place_b").alias("place")))
    # Two hashes name a line, so that a chance match is out of the question at any size.
    name = [F.xxhash64("line").alias("h"), F.hash("line").alias("g")]
    first = stage(first.select(*name, "place").groupBy("h", "g").agg(F.min("place").alias("first")), "first-places")
    later = lines.select("row", "at", "place", *name).join(first, ["h", "g"]).filter("place > first")
    repeated = later.groupBy("row").agg(F.sort_array(F.collect_set("at")).alias("repeated"))
    n_lines = F.coalesce(F.size(F.filter("lines", lambda x: F.btrim(x, F.lit(ASCII_SPACE)) != "")), F.lit(0))
    return rows.select("doc_id", "row", F.when(F.col("lines").isNull(), 0).otherwise(n_lines).alias("n_lines")).join(repeated, "row", "left").select(
        "doc_id", "row", "n_lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))


def without_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 40, one_edit_chars: int = 20) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``; all rows and other columns stay."""
    found = repeated_lines(docs, edits, min_chars, one_edit_chars).filter(F.size("repeated") > 0).dropDuplicates(["row"])
    # Named apart from any column of the table.
    found = stage(found.select(F.struct("row", "repeated").alias("_repeats_of_row")), "repeated-lines")
    cut = F.col("_repeats_of_row.repeated")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains(cut, i)), "\n")
    row, rows = F.xxhash64(F.col("doc_id").cast("bigint"), "text"), found.select("_repeats_of_row.row")
    joined = maybe_among(docs, row, rows).join(found, row == F.col("_repeats_of_row.row"), "left")
    changed = joined.withColumn("text", F.when(cut.isNull(), F.col("text")).otherwise(kept)).select(*docs.columns)
    # Documents without repeats aren't shuffled.
    return changed.unionByName(maybe_among(docs, row, rows, "left_anti"))

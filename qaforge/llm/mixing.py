"""Mixes document sources to target weights by dependent rounding of copy counts.

A source's target is its weight's share of all words, at most ``max_repeats``
times what the source holds; what is cut off is shared out again by weight.
Every document of a source is then wanted ``target / source size`` times. The
whole part is taken as it is. The fractional parts are rounded by the pivotal
method: two documents meet, one's fraction moves to the other until either is
0 or 1, and the undecided one goes on to its next meeting. Each document keeps
its expected number of copies, while a source's total hardly varies.

Meetings happen in blocks of about ``block`` documents of similar size; each
block leaves one undecided document, and these form the next level's blocks,
until one is left per source. No source, however large, passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qaforge.llm.common import space_words, stage, uniform

ITEM = "struct<size:bigint,doc_id:bigint,digest:bigint,whole:int,part:double>"


def source_targets(sized: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """One row per source: its size and the size that the mix should take from it.

    Sources in code-point order, null last, get ``weights`` in turn. A source
    reaches its cap before another if its cap per weight is smaller, so one
    ordered pass finds the level at which the rest is shared.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    shares = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")))
    shares = shares.withColumn("cap", F.col("source_size") * float(max_repeats))

    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = left / weight_left
    # The first source whose cap is above the level ends the capped ones and fixes the level for the rest.
    shares = shares.withColumn("level", F.when(F.col("cap") >= level * F.col("weight"), level))
    shares = shares.withColumn("level", F.first("level", ignorenulls=True).over(
        by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.coalesce(F.least(F.col("cap"), F.col("level") * F.col("weight")), F.col("cap"))
    return shares.select("source", "source_size", target.alias("target"))


def _meet(state: Column, item: Column, seed: int) -> Column:
    """Let the undecided document meet the next one; at least one of them is settled."""
    held = state["held"]
    a, b = held["part"], item["part"]
    total = a + b
    draw = uniform(F.lit(seed), held["doc_id"], held["digest"], item["doc_id"], item["digest"])
    held_goes_on = F.when(total < 1.0, draw * total < a).otherwise(draw * (2.0 - total) < 1.0 - a)
    up = F.when(total < 1.0, 0).otherwise(1)
    rest = total - up

    def settled(x: Column) -> Column:
        return x.withField("whole", x["whole"] + up).withField("part", F.lit(0.0))

    return F.struct(
        F.when(held_goes_on, held.withField("part", rest)).otherwise(item.withField("part", rest)).alias("held"),
        F.concat(state["done"], F.array(F.when(held_goes_on, settled(item)).otherwise(settled(held)))).alias("done"))


def _round_blocks(items: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Per block: the settled documents (``done``) and the undecided one (``held``)."""
    blocks = items.groupBy("source", *keys).agg(F.array_sort(F.collect_list("item")).alias("items"))
    start = F.struct(F.col("items")[0].alias("held"), F.array().cast(f"array<{ITEM}>").alias("done"))
    rest = F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0)))
    folded = F.aggregate(rest, start, lambda s, x: _meet(s, x, seed))
    return blocks.select("source", *keys, folded.alias("f")).select("source", *keys, "f.held", "f.done")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3,
                seed: int = 17, block: int = 64) -> DataFrame:
    """How often the mix takes each document.

    Needs ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``digest`` (a hash of the text, to tell rows of one id apart),
    ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.
    A null source is a source of its own, null or blank texts have size 0 and get
    copies like others, repeated rows are documents of their own, and an empty
    table gives an empty result. The same rows give the same copies in any order.
    """
    sized = stage(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.size(space_words(F.col("text"))).cast("bigint").alias("size"), F.xxhash64("text").alias("digest")), "sizes")
    targets = stage(source_targets(sized, weights, max_repeats), "targets")
    t = targets.withColumnRenamed("source", "of")

    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(times).cast("int")
    # Documents of about the same size meet, so that moving a copy hardly changes the number of words.
    items = sized.join(t, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", F.floor(F.log2(F.col("size") + 1.0) * 4).cast("int").alias("kind"),
        F.struct("size", "doc_id", "digest", whole.alias("whole"), (times - whole).alias("part")).cast(ITEM).alias("item"))

    kinds = stage(items.groupBy("source", "kind").agg(F.count("*").alias("n")), "kinds")
    most = kinds.agg(F.max("n")).first()[0] or 0
    k = kinds.select(F.col("source").alias("of"), F.col("kind").alias("of_kind"), "n")
    settled = []
    size = block
    items = items.join(k, F.col("source").eqNullSafe(F.col("of")) & (F.col("kind") == F.col("of_kind")))
    while True:
        n_blocks = F.ceil(F.col("n") / F.lit(size))
        spread = F.pmod(F.xxhash64(F.lit(seed), "item.doc_id", "item.digest"), n_blocks)
        level = stage(_round_blocks(items.withColumn("block", spread), ["kind", "n", "block"], seed), "rounded")
        settled.append(level.select("source", F.explode("done").alias("item")))
        items = level.select("source", "kind", "n", F.col("held").alias("item"))
        if size >= most:
            break
        size *= block
    # One document is left per source and size class; these meet in order of size.
    last = stage(_round_blocks(items, [], seed), "rounded")
    settled.append(last.select("source", F.explode("done").alias("item")))
    by_chance = uniform(F.lit(seed + 1), F.col("held.doc_id"), F.col("held.digest")) < F.col("held.part")
    settled.append(last.select("source", F.col("held").withField(
        "whole", F.col("held.whole") + F.when(by_chance, 1).otherwise(0)).alias("item")))

    decided = settled[0]
    for more in settled[1:]:
        decided = decided.unionByName(more)
    return decided.join(t, F.col("source").eqNullSafe(F.col("of"))).select(
        "item.doc_id", "item.digest", "source", "item.size", "source_size", "target", F.col("item.whole").alias("copies"))

"""Finds licence texts by phrases and by an exact set-similarity join with templates.

A block of a document matches a template if it holds at least ``threshold`` of the
template's distinct words. Words are ordered by how many documents hold them, rare
ones first. A matching block must hold one of the template's first words in that
order (prefix filter), enough template words overall (length filter), and enough of
them from the first shared word on (positional filter). Survivors are counted out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qaforge.functions.text import let
from qaforge.llm.common import stage

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Standard notices as they stand in files under each licence.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files, to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    "apache-2": """Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with
        the License. Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or any later
        version.""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at mozilla.org/MPL/2.0/.""",
    "cc-by-nc": """This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.""",
}


def license_words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and non-ASCII characters; only A to Z change case."""
    low = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(low, SEPARATORS), lambda w: w != "")


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """Start index and label of every place where a phrase's words follow one another."""
    def places(parts: list[str], label: str) -> Column:
        def here(i: Column) -> Column:
            same = [F.coalesce(F.get(words, i + k) == part, F.lit(False)) for k, part in enumerate(parts)]
            return reduce(Column.__and__, same)

        starts = F.filter(F.sequence(F.lit(0), F.size(words)), here)
        return F.transform(starts, lambda i: F.struct(i.cast("bigint").alias("at"), F.lit(label).alias("label")))

    none = F.array().cast("array<struct<at:bigint,label:string>>")

    def find(joined: Column) -> Column:
        return F.flatten(F.array(*[
            F.when(joined.contains(f" {phrase} "), places(phrase.split(" "), label)).otherwise(none)
            for phrase, label in phrases.items()]))

    return let(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), find)


def template_matches(docs: DataFrame, templates: DataFrame, threshold: float, block: int) -> DataFrame:
    """``row``, ``label`` and ``containment`` of every template that some block of a document holds.

    ``docs`` has ``row`` and ``words``; ``templates`` has ``label`` and ``text``. Blocks are
    ``block`` words long and start every half block, so each run of half a block lies in one.
    """
    parts = templates.select("label", F.array_distinct(license_words(F.col("text"))).alias("words")).filter(F.size("words") > 0)
    vocabulary = F.array(*[F.lit(r.w) for r in parts.select(F.explode("words").alias("w")).distinct().orderBy("w").collect()])
    # How many documents hold each template word, over the whole corpus; the order is the same everywhere.
    held = docs.select(F.explode(F.array_intersect(vocabulary, "words")).alias("w")).groupBy("w").count()
    held = stage(held, "word-counts")
    ranks = parts.select(F.explode("words").alias("w")).distinct().join(held, "w", "left").select(
        F.struct(F.coalesce("count", F.lit(0)).alias("n"), "w").alias("rank"))
    order = [r.rank.w for r in ranks.orderBy("rank").collect()]
    ordered = F.array(*map(F.lit, order))

    needed = F.ceil(F.size("words") * F.lit(threshold) - 1e-9)
    index = parts.select("label", F.array_intersect(ordered, "words").alias("words")).select(
        "label", F.col("words").alias("of"), needed.alias("needed"),
        F.posexplode(F.slice("words", 1, (F.size("words") - needed + 1).cast("int"))).alias("place", "w"))
    index = stage(index, "template-prefixes")
    first = F.array(*[F.lit(r.w) for r in index.select("w").distinct().orderBy("w").collect()])

    half = block // 2
    maybe = docs.filter(F.arrays_overlap(first, "words"))
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(F.size("words") / half) - 2, F.lit(0)))
    blocks = maybe.select("row", F.explode(F.transform(
        starts, lambda i: F.array_intersect(ordered, F.slice("words", (i * half + 1).cast("int"), block)))).alias("has"))
    probes = blocks.filter(F.arrays_overlap(first, "has")).select("row", "has", F.posexplode("has").alias("at", "w"))
    pairs = probes.join(index, "w").filter(
        (F.size("has") >= F.col("needed"))
        & (F.least(F.size("has") - F.col("at"), F.size("of") - F.col("place")) + F.col("place") >= F.col("needed")))
    shared = F.size(F.array_intersect("has", "of"))
    return pairs.filter(shared >= F.col("needed")).groupBy("row", "label").agg(F.max(shared / F.size("of")).alias("containment"))


def by_block(templates: DataFrame, least: int) -> dict[int, DataFrame]:
    """Templates by the length of the blocks they are looked for in: ``least``, doubled until it is twice their words.

    Short templates keep short blocks, as a long one may hold their words by chance.
    """
    sized = templates.select("label", "text", F.size(license_words(F.col("text"))).alias("n"))
    groups: dict[int, list[tuple[str, str]]] = {}
    for t in sized.collect():
        block = least
        while block < 2 * t.n:
            block *= 2
        groups.setdefault(block, []).append((t.label, t.text))
    return {block: templates.sparkSession.createDataFrame(rows, "label string, text string") for block, rows in sorted(groups.items())}


def scan_licenses(docs: DataFrame, templates: DataFrame, phrases: dict[str, str] = PHRASES,
                  threshold: float = 0.8, block: int = 256) -> DataFrame:
    """Licence labels of every document, from phrases and from templates.

    ``docs`` needs ``doc_id`` and ``text``; ``templates`` needs ``label`` and ``text``
    and is a reference table that fits the driver. Blocks have ``block`` words, and more
    for templates longer than half of that. Returns word and phrase counts, the
    first and last phrase start (null without one), ``base_labels`` from phrases,
    ``labels`` with those of templates, and ``score``: 1 with a phrase, else the best
    containment found, else 0. Null texts have no words; repeated rows are labelled
    alike; an empty table gives no rows.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), license_words(F.col("text")).alias("words"))
    places = rows.select("doc_id", "row", F.size("words").cast("bigint").alias("n_words"), phrase_places(F.col("words"), phrases).alias("p"))
    found = [template_matches(rows.select("row", "words"), some, threshold, size) for size, some in by_block(templates, block).items()]
    matches = reduce(DataFrame.unionByName, found) if found else template_matches(rows.select("row", "words"), templates, threshold, block)
    matches = stage(matches.groupBy("row").agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("containment")), "template-matches")
    base = F.array_sort(F.array_distinct(F.col("p.label")))
    out = places.join(matches, "row", "left")
    return out.select(
        "doc_id", "n_words", F.size("p").cast("bigint").alias("n_base"),
        F.array_min("p.at").alias("first_word"), F.array_max("p.at").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("p") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))

"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qaforge.llm.common import stage


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Point every node of a neighbourhood to the neighbourhood's smallest node."""
    low = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return links.join(low, "a").select("a", "b", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that has a link; ``root`` is its component's smallest node.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Alternates two
    steps until nothing changes: every node tells its larger neighbours about the
    smallest node it knows, then tells its smaller ones. The number of passes
    grows with the logarithm of the longest chain. The driver sees one checksum
    per pass.
    """
    links = stage(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # A node that is the smallest it knows sends nothing above; its own link down is kept here.
        large = large.filter("a <> b").distinct()
        small = _towards_smallest(large)
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            small.select("a", F.col("low").alias("b"))).filter("a <> b").distinct()
        links = stage(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def smallest_labels(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """Component label (its smallest index) of each of ``n`` items under links ``a[i]``-``b[i]``."""
    labels = np.arange(n) if labels is None else labels
    while len(a):
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            break
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels

"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that its links (a, b) lead to.

    Every round hangs the larger neighbours of each node, then the smaller ones
    and the node itself, under the smallest node it knows.  Paths shrink fast and
    a hub with many links stays one row per link.  It ends when a round changes
    nothing.  Nodes without a link to another one are left out.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))

    def stored(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").distinct().checkpoint()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(both.join(smallest(both), "a").where("b > a")
                       .select(F.col("b").alias("a"), F.col("least").alias("b")))
        small = smallest(large)
        edges = stored(large.join(small, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(small.select("a", F.col("least").alias("b"))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = now

"""Connected components of a graph given as pairs, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Each round points all neighbours of a node to the smallest of them, first
    the larger neighbours, then the smaller ones, until every component is a
    star around its smallest node. Rounds grow with the logarithm of the longest
    chain. A node's neighbours are never gathered: only their minimum is.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        links = stored(_point_smaller(_point_larger(links)), "links")


def _point_larger(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours point to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    larger = links.select(F.col("b").alias("node"), F.col("a").alias("far"))
    return larger.join(least, "node").select(F.col("far").alias("a"), F.col("m").alias("b")).distinct()


def _point_smaller(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", "m")).distinct()

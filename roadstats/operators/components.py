"""Connected components of a graph too large for any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.sources.staged import written


def _stars(edges: DataFrame) -> DataFrame:
    """One round: hang every larger neighbour, then every smaller one, on the smallest known node."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("__m"))
    large = (
        both.join(lowest, "a")
        .filter("b > a")
        .select(F.col("b").alias("a"), F.least("a", "__m").alias("b"))
        .distinct()
    )
    lowest = large.groupBy("a").agg(F.min("b").alias("__m"))
    small = large.join(lowest, "a").filter("b != __m").select(F.col("b").alias("a"), F.col("__m").alias("b"))
    return small.union(lowest).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) that is not the smallest of its component.

    Nodes may have any type that Spark can sort. ``component`` is the smallest
    node that can be reached. Each round rewrites the edges as stars around
    smaller nodes until they stay the same; the number of rounds grows with the
    logarithm of the longest path. Loops and edges with a null end are ignored.
    """
    edges = edges.toDF("a", "b").filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = written(edges.distinct(), "edges"), None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1000003)).first()
        if mark == before or not mark[0]:
            return edges.toDF("node", "component")
        edges, before = written(_stars(edges), "edges"), mark

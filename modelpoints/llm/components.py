"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from modelpoints.llm.staging import stored


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node of the distinct ``edges`` (a, b) hangs under one root or is a root."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("above")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("above").alias("above"), F.min("above").alias("least"))
    return nodes.where("above > least").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (a, b); root is the smallest in reach.

    Each pass hangs neighbours under smaller ones (first those above a node, then those
    below it) until only stars are left, which takes about the logarithm of the longest
    path. Every pass is a stored table.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    while not _only_stars(edges):
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.distinct(), "links")
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(smallest).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())

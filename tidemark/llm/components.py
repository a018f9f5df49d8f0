"""Connected components of a graph given as links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def _hook(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included; ``edges`` has the columns u and v."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("k"), F.least("m", "u").alias("m"))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node that has a link.

    ``links`` has two columns of ids of one type; self-links and repeats are harmless.
    Every round is joins and aggregates over the links, so a node with very many links
    is split like any other skewed join key. The number of rounds grows with the
    logarithm of the longest chain.
    """
    a, b = links.columns
    edges = cut_lineage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")) \
                .union(edges.select("v", "v").distinct())
        before = now
        both = edges.union(edges.select("v", "u"))
        large = both.where("v > u").join(_hook(both), F.col("u") == F.col("k")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        small = large.join(_hook(large), F.col("u") == F.col("k"))
        edges = cut_lineage(small.select("u", F.col("m").alias("v")).union(small.select("v", "m")).where("u <> v").distinct())

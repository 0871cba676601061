"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import staging


def _least(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("m"))


def components(links: DataFrame, first: str, second: str) -> DataFrame:
    """`node` and `root`, the smallest node it is linked with, for every node that has a link to another.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones. A node's links are
    only ever reduced to a minimum, so none needs all its links in one place.
    The links shrink to stars in about log(n) rounds; each round is written, so
    a lost executor doesn't cost the rounds before.
    """
    a, b = F.col(first), F.col(second)
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, before = staging.written(edges, "links"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least(both).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        small = large.join(_least(large), "a").select(F.col("b").alias("a"), F.col("m").alias("b"), F.col("a").alias("own"))
        small = small.select("a", "b").union(small.select(F.col("own").alias("a"), "b")).where("a != b").distinct()
        edges = staging.written(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state

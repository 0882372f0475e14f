"""Connected components of a graph whose edges are a table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hourscope.llm.storage import stored


def star(links: DataFrame) -> DataFrame:
    """Links from every node's neighbours (and itself) to the smallest of them; ``links`` holds (u, v)."""
    least = stored(links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least")), "least-neighbours")
    return links.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node, given edges (a, b); returns (node, component)."""
    links = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        large = star(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u > v").distinct()
        large = stored(large, "links")
        small = star(large)
        links = small.select(F.col("v").alias("u"), F.col("least").alias("v")).union(small.select("u", F.col("least").alias("v")))
        links = stored(links.where("u > v").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now

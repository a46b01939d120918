"""Connected components of a graph held in a table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.arrays import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang each vertex's larger (or smaller) neighbours on the least vertex near it."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        both = both.union(edges.select("b", "a"))
    else:
        both = both.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    near = both.join(least, "u")
    if large:
        out = near.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = near.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    return out.where("a != b").distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """(vertex, component) of every vertex of ``edges`` (a, b); a component is named by its least vertex.

    Each step is written to ``folder``, a new shared folder, and read again by the next.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), f"{folder}/edges")
    before = None
    for step in range(100):
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            break
        before = seen
        edges = stored(_star(_star(edges, True), False), f"{folder}/step{step}")
    else:
        raise RuntimeError("components did not settle in 100 steps")
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()

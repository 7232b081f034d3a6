"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_minimum(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with ``m``, the smallest of a and everything beside it; a's with many edges are aggregated and joined, not gathered."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
    return edges.join(least, F.col("a") == F.col("k")).select("a", "b", "m")


def component_labels(edges: DataFrame) -> DataFrame:
    """Rows (id, component) for every id with an edge: the smallest id reachable.

    ``edges`` has two id columns, in either order, repeats and loops allowed.  Rounds of
    large-star and small-star steps turn each component into a star around its
    smallest id; every round is checkpointed.
    """
    left, right = edges.columns[:2]
    edges = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a <> b").distinct().checkpoint()
    known = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_minimum(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        star = _to_minimum(large)
        small = star.select("a", F.col("m").alias("b")).union(star.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = small.distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )

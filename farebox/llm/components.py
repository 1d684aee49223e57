"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import materialized, scratch


def _contracted(edges: DataFrame, around: DataFrame) -> DataFrame:
    """Ties the neighbours of each node to the smallest of them or the node itself."""
    least = (around.groupBy("a").agg(F.min("b").alias("low"))
             .select(F.col("a").alias("node"), F.least("a", "low").alias("low")))
    return around.join(least, F.col("a") == F.col("node")).select("a", "b", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for all nodes of edges ``a, b``.

    Each pass ties all larger neighbours of a node to its smallest neighbour,
    then all smaller ones, until nothing moves; the number of passes grows with
    the logarithm of the longest path.  Every pass is written to shared storage.
    """
    flipped = lambda e: e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    with scratch() as kept:
        edges, seen = materialized(edges, "edges"), None
        while True:
            state = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 20))).first()
            if state == seen or not state[0]:
                return kept(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                    edges.select("b", "b")).distinct(), "components")
            seen = state
            large = (_contracted(edges, flipped(edges)).where("b > a")
                     .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct())
            small = _contracted(large, large)
            small = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .union(small.select("a", F.col("low").alias("b"))))
            edges = materialized(small.where("a > b").distinct(), "edges")

"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``a`` and ``b`` with the smallest node they are connected to.

    Returns ``node`` and ``component``. Neighbours are joined to ever smaller nodes in two
    alternating steps until every edge leads straight to the smallest node of its component;
    the number of repetitions grows with the logarithm of the component's size. A node's
    neighbours are never gathered, only their minimum is. No edges give no rows.
    """
    now = stored(down(edges), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.union(now.select("b", "a"))
        # To the smallest neighbour: first every larger neighbour, then every smaller one.
        now = down(joined_to_least(both, F.col("b") > F.col("a")))
        now = stored(down(joined_to_least(now, F.lit(True), keep=True)), "edges")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node ``a`` to its smaller one ``b``."""
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.where(F.col("a") != F.col("b")).distinct()


def joined_to_least(edges: DataFrame, chosen, keep: bool = False) -> DataFrame:
    """Link the chosen neighbours ``b`` of each ``a`` to the least of its neighbours and itself."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = edges.where(chosen).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))) if keep else moved

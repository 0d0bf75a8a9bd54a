"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.storage import stored


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of the undirected edges
    ``(a, b)``; a component is named by its smallest node.

    Each pass hangs the larger neighbours of every node, then the smaller
    ones, on the smallest node of its neighbourhood, until the edges form one
    star per component.  The number of passes grows with the logarithm of a
    component's size.  Passes are minimum aggregates and joins, so no
    neighbourhood is ever gathered in one place.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = _digest(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        hung = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # A node that is smallest in its own neighbourhood keeps its larger ones.
        hung = hung.where("a <> b").distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        joined = hung.join(lowest, "a")
        edges = stored(joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, state = state, _digest(edges)
        if before == state:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

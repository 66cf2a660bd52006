"""Connected components of an edge table by alternating star contraction.

Each round hangs a node's neighbours under its smallest neighbour, so long chains
shrink in a logarithmic number of rounds and a hub costs one grouped minimum and a
join, never the pairs of its neighbours.  Rounds are checkpointed to the session's
shared checkpoint folder, and their joins merge sorted rows: broadcasts would pile up on
the driver round after round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours to the smallest node around: larger neighbours if ``both_ways``, else smaller ones."""
    around = edges
    if both_ways:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = around.join(least.hint("merge"), "a")
    if both_ways:
        return linked.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return (linked.filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node reachable.

    Edges with a null end and loops link nothing; nodes without any other edge are not listed.
    """
    edges = (edges.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
        edges = _hang(_hang(edges, True), False).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

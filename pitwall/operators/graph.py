"""Graph algorithms over membership relations, as iterative DataFrame jobs.

Drivers linked through shared groups (a team in a season) form a bipartite
graph of (node, group) memberships.  Walking it alternates two grouped
aggregations - group from its members, member from its groups - so no job ever
lists the pairs of members inside a group.  Each round's state is checkpointed
to the session's checkpoint folder, which cuts the lineage and survives lost
executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, members: DataFrame, node: str, groups: Sequence[str]) -> DataFrame:
    """(node, component) where component is the smallest node id reachable through shared groups.

    ``nodes`` lists every node (isolated ones included); ``members`` holds
    (node, *groups) memberships.
    """
    members = members.select(node, *groups).distinct().checkpoint()
    labels = nodes.select(node).distinct().withColumn("component", F.col(node)).checkpoint()
    while True:
        group_min = (members.join(labels, node).groupBy(*groups).agg(F.min("component").alias("_g")))
        reached = members.join(group_min, list(groups)).groupBy(node).agg(F.min("_g").alias("_r"))
        updated = (labels.join(reached, node, "left")
                   .select(node, F.least("component", F.coalesce("_r", "component")).alias("component"),
                           (F.col("_r") < F.col("component")).alias("_moved"))).checkpoint()
        moved = updated.filter(F.col("_moved")).limit(1).count()
        labels = updated.drop("_moved")
        if not moved:
            return labels


def hop_distances(members: DataFrame, node: str, groups: Sequence[str], source) -> DataFrame:
    """(node, hops): links on the shortest path from ``source`` through shared groups."""
    members = members.select(node, *groups).distinct().checkpoint()
    frontier = members.filter(F.col(node) == source).select(node).distinct().withColumn("hops", F.lit(0))
    visited = frontier.checkpoint()
    frontier = visited
    for step in count(1):
        reached_groups = members.join(frontier.select(node), node, "left_semi").select(*groups).distinct()
        nxt = (members.join(reached_groups, list(groups), "left_semi").select(node).distinct()
               .join(visited.select(node), node, "left_anti").withColumn("hops", F.lit(step))).checkpoint()
        if nxt.limit(1).count() == 0:
            return visited
        visited = visited.unionByName(nxt).checkpoint()
        frontier = nxt


def finishing_order_pagerank(entries: DataFrame, group: str, node: str, order: str, damping: float = 0.85,
                             tolerance: float = 1e-12) -> DataFrame:
    """PageRank on the "finished behind" graph of ranked groups (e.g. races), without listing pairs.

    In every group, each member links to every member with a strictly smaller
    ``order`` value, one unit of weight per shared group.  A member's
    out-weight is the number of members ahead of it, and the mass it receives
    is the sum, over the members behind it, of their rank per unit of
    out-weight - a running sum within the group, so no job ever pairs members.
    Members with no out-weight spread their rank evenly.  Iterates until the
    L1 distance to the stationary vector is below ``tolerance``.

    Returns (node, score); scores sum to 1.
    """
    ahead = Window.partitionBy(group).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    behind = Window.partitionBy(group).orderBy(order).rangeBetween(1, Window.unboundedFollowing)
    links = (entries.select(group, node, order)
             .withColumn("_ahead", F.count(F.lit(1)).over(ahead))).checkpoint()
    nodes = links.groupBy(node).agg(F.sum("_ahead").cast("double").alias("_out")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(node, F.lit(0.0).alias("score"))
    ranks = nodes.select(node, "_out", F.lit(1.0 / n).alias("score")).checkpoint()
    # Stop when successive vectors are this close: the remaining error is at
    # most damping / (1 - damping) times the last step.
    step_limit = tolerance * (1 - damping) / damping
    dangling = ranks.filter(F.col("_out") == 0).agg(F.sum("score")).first()[0] or 0.0
    while True:
        share = ranks.select(node, F.when(F.col("_out") > 0, F.col("score") / F.col("_out"))
                             .otherwise(F.lit(0.0)).alias("_share"))
        received = (links.join(share, node).withColumn("_in", F.coalesce(F.sum("_share").over(behind), F.lit(0.0)))
                    .groupBy(node).agg(F.sum("_in").alias("_in")))
        base = (1 - damping) / n + damping * dangling / n
        updated = (ranks.join(received, node, "left")
                   .select(node, "_out", F.col("score").alias("_old"),
                           (F.lit(base) + damping * F.coalesce(F.col("_in"), F.lit(0.0))).alias("score"))).checkpoint()
        stats = updated.agg(F.sum(F.abs(F.col("score") - F.col("_old"))).alias("diff"),
                            F.sum(F.when(F.col("_out") == 0, F.col("score"))).alias("dangling")).first()
        ranks = updated.drop("_old")
        dangling = stats.dangling or 0.0
        if stats.diff <= step_limit:
            return ranks.select(node, "score")

"""Teammate graph jobs: components and degrees of separation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.graph import connected_components, finishing_order_pagerank, hop_distances
from pitwall.operators.ranking import competition_rank
from pitwall.plans.processed import Processed


def teammate_memberships(proc: Processed) -> tuple[DataFrame, DataFrame]:
    """(drivers with an entry, (driver, constructor, season) memberships)."""
    entries = proc.entries()
    nodes = entries.select("driver_id").distinct()
    # The group key is a struct so that a NULL season still forms one group.
    members = (entries.filter(F.col("constructor_id").isNotNull())
               .select("driver_id", F.struct("constructor_id", "race_year").alias("team_season")).distinct())
    return nodes, members


def teammate_components(proc: Processed) -> DataFrame:
    """Connected components of the teammate graph, named by their smallest driver id."""
    nodes, members = teammate_memberships(proc)
    labels = connected_components(nodes, members, "driver_id", ["team_season"])
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("driver_id", F.col("component").alias("component_id"),
                                                  "component_size")


def teammate_hops(proc: Processed, source: int = 1) -> DataFrame:
    """Teammate links between ``source`` and every driver reachable from it."""
    nodes, members = teammate_memberships(proc)
    # A source with entries but no team is its own, unlinked component.
    start = nodes.filter(F.col("driver_id") == source).select(
        "driver_id", F.struct(F.lit(None).cast("bigint").alias("constructor_id"),
                              F.lit(-1).alias("race_year")).alias("team_season"))
    reach = hop_distances(members.unionByName(start), "driver_id", ["team_season"], source)
    return reach.select("driver_id", F.col("hops").cast("int").alias("hops"))


def driver_beat_pagerank(proc: Processed, damping: float = 0.85) -> DataFrame:
    """Drivers ranked by PageRank on who finished behind whom (classified finishes only)."""
    classified = proc.entries().filter(F.col("position").isNotNull()).select("race_id", "driver_id", "position")
    sizes = classified.groupBy("race_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    entries = classified.join(sizes.select("race_id"), "race_id", "left_semi")
    scores = finishing_order_pagerank(entries, "race_id", "driver_id", "position", damping)
    return competition_rank(scores, [("score", True)], name="score_rank")

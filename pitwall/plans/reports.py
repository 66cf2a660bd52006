"""Leaderboards and trends over the presentation tables.

Reports on scored finishes read them summed per season, driver and team
(:func:`season_scores`), which the stored layer keeps current batch by batch.
"Stats" are ``total_races`` (scored finishes), ``total_points`` (sum of the
era-neutral score) and ``avg_points`` (their mean).  No report funnels all
groups through a single-partition window (see :mod:`pitwall.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import aggregate_ratio
from pitwall.operators.conform import filter_range, semi_join_subquery
from pitwall.operators.ranking import competition_rank, group_count_sum_avg, reaggregate, top_k_with_ties
from pitwall.plans.presentation import PRESENTATION_SQL



def season_scores(calculated: DataFrame) -> DataFrame:
    """Scored finishes and their summed score per season, driver name and team name."""
    return group_count_sum_avg(calculated, ["race_year", "driver_name", "team_name"], "calculated_points",
                               ("scored_races", "score", "_mean")).drop("_mean").select(
        "driver_name", "team_name", "scored_races", "score", "race_year")


def _stats(scores: DataFrame, keys: list[str]) -> DataFrame:
    stats = reaggregate(scores, keys, {"total_races": "scored_races", "total_points": "score"})
    return stats.withColumn("avg_points", aggregate_ratio("total_points", "total_races"))


def dominant(scores: DataFrame, entity: str, lo: int, hi: int, min_races: int) -> DataFrame:
    """Stats per ``entity`` over seasons lo..hi, for entities with at least ``min_races``."""
    stats = _stats(filter_range(scores, "race_year", lo, hi), [entity])
    return stats.filter(F.col("total_races") >= min_races).orderBy(F.col("avg_points").desc())


def dominant_drivers(scores: DataFrame, lo: int, hi: int, min_races: int = 50) -> DataFrame:
    return dominant(scores, "driver_name", lo, hi, min_races)


def dominant_teams(scores: DataFrame, lo: int, hi: int, min_races: int = 100) -> DataFrame:
    return dominant(scores, "team_name", lo, hi, min_races)


def team_points_per_win(constructor_standings: DataFrame, lo: int = 2000, hi: int = 2020,
                        min_points: float = 10, min_wins: int = 3) -> DataFrame:
    """Championship points per race win of each team over seasons lo..hi."""
    totals = filter_range(constructor_standings, "race_year", lo, hi).groupBy("team").agg(
        F.sum("total_points").alias("cumulative_points"), F.sum("wins").cast("bigint").alias("cumulative_wins"))
    kept = totals.filter((F.col("cumulative_points") >= min_points) & (F.col("cumulative_wins") >= min_wins))
    return (kept.withColumn("avg_points_per_win", aggregate_ratio("cumulative_points", "cumulative_wins"))
            .orderBy(F.col("avg_points_per_win").desc()))


def all_time_ranking(scores: DataFrame, entity: str, min_races: int, rank_name: str) -> DataFrame:
    """All-season stats per entity with a rank by mean, ranked after the minimum applies."""
    stats = _stats(scores, [entity]).filter(F.col("total_races") >= min_races)
    return (competition_rank(stats, [("avg_points", True)], name=rank_name)
            .orderBy(F.col("avg_points").desc()))


def all_time_driver_ranking(scores: DataFrame, min_races: int = 50) -> DataFrame:
    return all_time_ranking(scores, "driver_name", min_races, "driver_rank")


def all_time_team_ranking(scores: DataFrame, min_races: int = 100) -> DataFrame:
    return all_time_ranking(scores, "team_name", min_races, "team_rank")


def top_trend(scores: DataFrame, entity: str, min_races: int, k: int) -> DataFrame:
    """Season-by-season stats of the entities ranked <= k all-time (ties at k kept)."""
    stats = _stats(scores, [entity]).filter(F.col("total_races") >= min_races)
    leaders = top_k_with_ties(stats, [("avg_points", True)], k).filter(F.col(entity).isNotNull())
    rows = semi_join_subquery(scores, leaders, entity)
    return _stats(rows, ["race_year", entity]).orderBy(F.col("race_year").asc(), F.col("avg_points").desc())


def top_driver_trend(scores: DataFrame, k: int = 10, min_races: int = 50) -> DataFrame:
    return top_trend(scores, "driver_name", min_races, k)


def top_team_trend(scores: DataFrame, k: int = 5, min_races: int = 100) -> DataFrame:
    return top_trend(scores, "team_name", min_races, k)


# --- the same results stated in SQL (DuckDB), for the tests -----------------

def _stats_sql(entity: str, where: str, having: int) -> str:
    return (f"SELECT {entity}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points, "
            f"avg(calculated_points) AS avg_points FROM calculated_race_results {where} "
            f"GROUP BY {entity} HAVING count(*) >= {having}")


def _ranking_sql(entity: str, having: int, rank_name: str) -> str:
    return (f"SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS {rank_name} "
            f"FROM ({_stats_sql(entity, '', having)})")


def _trend_sql(entity: str, having: int, rank_name: str, k: int) -> str:
    return (f"WITH {PRESENTATION_SQL}, ranking AS ({_ranking_sql(entity, having, rank_name)}) "
            f"SELECT race_year, {entity}, count(*) AS total_races, "
            f"CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points "
            f"FROM calculated_race_results WHERE {entity} IN "
            f"(SELECT {entity} FROM ranking WHERE {rank_name} <= {k} AND {entity} IS NOT NULL) "
            f"GROUP BY race_year, {entity}")


DOMINANT_DRIVERS_2011_2020_SQL = (f"WITH {PRESENTATION_SQL} "
                                  + _stats_sql("driver_name", "WHERE race_year BETWEEN 2011 AND 2020", 50))
DOMINANT_DRIVERS_2001_2010_SQL = (f"WITH {PRESENTATION_SQL} "
                                  + _stats_sql("driver_name", "WHERE race_year BETWEEN 2001 AND 2010", 50))
DOMINANT_TEAMS_2000_2020_SQL = (f"WITH {PRESENTATION_SQL} "
                                + _stats_sql("team_name", "WHERE race_year BETWEEN 2000 AND 2020", 100))
DOMINANT_TEAMS_2011_2020_SQL = (f"WITH {PRESENTATION_SQL} "
                                + _stats_sql("team_name", "WHERE race_year BETWEEN 2011 AND 2020", 100))
TEAM_POINTS_PER_WIN_SQL = f"""WITH {PRESENTATION_SQL}
SELECT team, sum(total_points) AS cumulative_points, CAST(sum(wins) AS BIGINT) AS cumulative_wins,
       sum(total_points) / sum(wins) AS avg_points_per_win
FROM constructor_standings WHERE race_year BETWEEN 2000 AND 2020
GROUP BY team HAVING sum(total_points) >= 10 AND sum(wins) >= 3"""
ALL_TIME_DRIVER_RANKING_SQL = f"WITH {PRESENTATION_SQL} " + _ranking_sql("driver_name", 50, "driver_rank")
ALL_TIME_TEAM_RANKING_SQL = f"WITH {PRESENTATION_SQL} " + _ranking_sql("team_name", 100, "team_rank")
TOP_DRIVER_TREND_SQL = _trend_sql("driver_name", 50, "driver_rank", 10)
TOP_TEAM_TREND_SQL = _trend_sql("team_name", 100, "team_rank", 5)

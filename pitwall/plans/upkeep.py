"""Corrections to the stored layers: withdrawn batches, newer dimensions, merged versions, refreshed reports."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.plans import lakehouse as lhm
from pitwall.plans import presentation as pres
from pitwall.plans import reports
from pitwall.plans.lakehouse import Lakehouse, Touched
from pitwall.plans.processed import conform
from pitwall.operators import validate
from pitwall.session import session_conf
from pitwall.sinks.tables import in_partitions, replace_partitions
from pitwall.sources.landing import Landing
from pitwall.sources.schemas import DIMENSIONS, FACTS, FEEDS

STANDING = ["race_year", "driver_name", "driver_nationality"]
# What the presentation tables take from each dimension.
PRESENTED = {"races": ["race_year", "name", "race_timestamp", "circuit_id"], "circuits": ["location"],
             "drivers": ["name", "number", "nationality"], "constructors": ["name"]}


def _seasons(rows: DataFrame) -> set[int | None]:
    return {r.race_year for r in rows.select("race_year").distinct().collect()}


def _of_seasons(seasons) -> Column:
    return in_partitions(["race_year"], [(season,) for season in seasons])


def _both(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Old and new rows side by side as structs ``old`` and ``new``, null where a side lacks the key."""
    left = old.select(F.struct(*old.columns).alias("old"))
    right = new.select(F.struct(*new.columns).alias("new"))
    return left.join(right, reduce(Column.__and__, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]),
                     "full_outer")


def _differ(columns: list[str]) -> Column:
    return reduce(Column.__or__, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns])


# -- withdrawing a batch -----------------------------------------------------------------

def standings_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Standings rows that only one side has, or whose points (to 6 decimals), wins or rank differ."""
    points = ~F.round("old.total_points", 6).eqNullSafe(F.round("new.total_points", 6))
    both = _both(old, new, STANDING)
    return both.filter(F.col("old").isNull() | F.col("new").isNull() | points | _differ(["wins", "rank"])).select(
        *[F.when(F.col("new").isNull(), F.col(f"old.{k}")).otherwise(F.col(f"new.{k}")).alias(k) for k in STANDING],
        *[F.col(f"{side}.{column}").alias(f"{side}_{name}") for name, column in
          (("points", "total_points"), ("wins", "wins"), ("rank", "rank")) for side in ("old", "new")])


def rescore_races(lh: Lakehouse, change: Touched) -> None:
    """Make the scores of the touched races follow from their current results; write times of pairs that stay are kept."""
    races = change.races.select("race_id")
    table = lh.read("calculated_race_results")
    held = table.join(races, "race_id", "left_semi")
    seasons = list(_seasons(held) | set(change.seasons))
    if not seasons:
        return
    results = lh.read("results", change.ranges).join(races, "race_id", "left_semi")
    scored = pres.scored_pairs(pres.scored_rows(results, lh))
    written = held.select("driver_id", "race_id", F.col("created_date").alias("_created"),
                          F.col("updated_date").alias("_updated"))
    scored = (scored.join(written, ["driver_id", "race_id"], "left")
              .withColumn("created_date", F.coalesce("_created", "created_date"))
              .withColumn("updated_date", F.when(F.col("updated_date").isNotNull(),
                                                 F.coalesce("_updated", "updated_date"))))
    others = table.filter(_of_seasons(seasons)).join(races, "race_id", "left_anti")
    replace_partitions(others.unionByName(scored.select(*table.columns)), lh.table("calculated_race_results"),
                       "race_year", seasons)
    lhm.replace_season_scores(lh, seasons)


def withdraw_batch(lh: Lakehouse, landing: Landing, file_date: str) -> DataFrame:
    """Take a batch's facts out of both layers, as if they had never landed; returns the standings this changes.

    Rows only the batch brought go, rows it replaced return in their earlier version, later batches still apply,
    dimensions stay.  Withdrawing a batch again changes nothing.  A load of the batch (:func:`~pitwall.plans.
    lakehouse.run_batch`) brings it back.  Scores of the races it touched are those of their current results.
    """
    step = ("withdraw:facts", file_date)
    standings = lh.read("driver_standings")
    if step in lh.steps("completed"):
        return standings_changes(standings.limit(0), standings.limit(0))
    with session_conf(lh.spark):
        change = lhm.touched(lh, file_date)
        before = standings.filter(_of_seasons(change.seasons)).checkpoint()
        lh.log("started", [step])
        for name in FACTS:
            if file_date <= lh.merged.get(name, ""):
                # The versions it replaced are no longer stored, so the other batches are loaded anew.
                for other in sorted({batch for batch, _ in lh.versions(name).partitions()} - {file_date}):
                    lhm.load_fact(lh, landing, name, other)
            lh.versions(name).withdraw(file_date)
            lhm.clear_quarantine(lh, name, file_date)
        present_change(lh, change, file_date, lambda: rescore_races(lh, change))
        lh.log("completed", [step])
        return standings_changes(before, lh.read("driver_standings").filter(_of_seasons(change.seasons)))


def present_change(lh: Lakehouse, change: Touched, label: str, score: Callable[[], None]) -> None:
    """Update the presentation tables for some touched races, as recorded steps that a restart can repair."""
    waves = [[("present:race_results", label, lambda: lhm.replace_race_results(lh, change))],
             [("present:driver_standings", label,
               lambda: lhm.replace_standings(lh, change.seasons, "driver_standings")),
              ("present:constructor_standings", label,
               lambda: lhm.replace_standings(lh, change.seasons, "constructor_standings")),
              ("present:calculated_race_results", label, score)]]
    lh.log("forgotten", [(step, date) for wave in waves for step, date, _ in wave])
    lhm.run_waves(lh, waves)


# -- newer dimensions ---------------------------------------------------------------------

def changed_ids(lh: Lakehouse, landing: Landing, name: str, file_date: str) -> DataFrame:
    """(id) of the dimension rows that a snapshot adds, drops or changes in what the presentation shows."""
    feed = FEEDS[name]
    key, = feed.merge_keys
    columns = [key, *PRESENTED[name]]
    new = conform(validate.dimension_rows(landing.feed(name, file_date), feed), feed).select(*columns)
    both = _both(lh.read(name).select(*columns), new, [key]).filter(_differ(columns))
    return both.select(F.coalesce(f"old.{key}", f"new.{key}").alias(key), F.col("old"), F.col("new"))


def affected_races(lh: Lakehouse, landing: Landing, newest: dict[str, str]) -> DataFrame:
    """The races whose presented rows may change with the newest dimensions."""
    changed = {name: changed_ids(lh, landing, name, d).persist() for name, d in newest.items()}
    races = changed["races"]
    at_circuits = lh.read("races").select("race_id", "circuit_id").join(changed["circuits"], "circuit_id", "left_semi")
    results = lh.read("results").select("race_id", "driver_id", "constructor_id")
    found = [races.select("race_id"), at_circuits.select("race_id"),
             results.join(changed["drivers"], "driver_id", "left_semi").select("race_id"),
             results.join(changed["constructors"], "constructor_id", "left_semi").select("race_id")]
    out = reduce(DataFrame.union, found).distinct().checkpoint()
    for frame in changed.values():
        frame.unpersist()
    return out


def refresh_dimensions(lh: Lakehouse, landing: Landing) -> DataFrame:
    """Load every dimension's newest snapshot and bring the presentation layer up to date with it.

    Only races with a changed race, circuit, driver or team, and their seasons, are presented anew.  Returns
    the race results that were added (a link was unknown before), removed or changed.
    """
    newest = {name: landing.batches(name)[-1] for name in DIMENSIONS}
    label = f"dimensions of {max(newest.values())}"
    with session_conf(lh.spark):
        # The affected races are noted first, so that a run which stops part-way can be repeated.
        lhm.record_touched_races(lh, affected_races(lh, landing, newest), label)
        noted = lh.spark.table(lh.table("touched_races")).filter(F.col("file_date") == label).select("race_id")
        presented = lh.read("race_results")
        held = presented.join(noted, "race_id", "left_semi").checkpoint()
        wave = [(f"ingest:{name}", d, lambda n=name, d=d: lhm.load_dimension(lh, landing, n, d, keep_quarantine=False))
                for name, d in newest.items()]
        lh.log("forgotten", [(step, d) for step, d, _ in wave])
        lhm.run_waves(lh, [wave])
        change = lhm.touched(lh, label)
        change.seasons = list(_seasons(held) | set(change.seasons))
        # A race that is no longer known still has to lose its rows.
        change.races = noted

        def score_recovered() -> None:
            results = lh.read("results", change.ranges).join(noted, "race_id", "left_semi")
            scored = lh.read("calculated_race_results").select("driver_id", "race_id")
            lhm.score_rows(lh, results.join(scored, ["driver_id", "race_id"], "left_anti"))

        present_change(lh, change, label, score_recovered)
        now = lh.read("race_results").filter(_of_seasons(change.seasons)).join(noted, "race_id", "left_semi")
        both = _both(held, now, ["race_id", "driver_id"]).filter(
            _differ([c for c in presented.columns if c != "ingestion_date"]))
        shown = F.coalesce("new", "old")
        kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
        return both.select(shown["race_id"].alias("race_id"), shown["driver_id"].alias("driver_id"),
                           kind.alias("change"), shown["race_year"].alias("race_year"),
                           shown["driver_name"].alias("driver_name"), shown["team"].alias("team"))


# -- versions ------------------------------------------------------------------------------

def merge_versions(lh: Lakehouse) -> None:
    """Drop the row versions that later batches replaced; readers see the same rows as before."""
    with session_conf(lh.spark):
        for name in FACTS:
            through = lh.versions(name).merge(lh.merged.get(name))
            if through is not None and through != lh.merged.get(name):
                lh.merged[name] = through
                lh.log("completed", [(f"merge:{name}", through)])


# -- reports over the stored layer ------------------------------------------------------------

# Each leaderboard over the stored tables, and the column that ranks it.
LEADERBOARDS: dict[str, tuple[Callable[[Lakehouse], DataFrame], str]] = {
    "dominant_drivers_2011_2020": (lambda lh: reports.dominant_drivers(lh.read("season_scores"), 2011, 2020),
                                   "avg_points"),
    "dominant_drivers_2001_2010": (lambda lh: reports.dominant_drivers(lh.read("season_scores"), 2001, 2010),
                                   "avg_points"),
    "team_points_per_win": (lambda lh: reports.team_points_per_win(lh.read("constructor_standings")),
                            "avg_points_per_win"),
    "dominant_teams_2000_2020": (lambda lh: reports.dominant_teams(lh.read("season_scores"), 2000, 2020), "avg_points"),
    "dominant_teams_2011_2020": (lambda lh: reports.dominant_teams(lh.read("season_scores"), 2011, 2020), "avg_points"),
    "all_time_driver_ranking": (lambda lh: reports.all_time_driver_ranking(lh.read("season_scores")), "avg_points"),
    "top_driver_trend": (lambda lh: reports.top_driver_trend(lh.read("season_scores")), "avg_points"),
    "all_time_team_ranking": (lambda lh: reports.all_time_team_ranking(lh.read("season_scores")), "avg_points"),
    "top_team_trend": (lambda lh: reports.top_team_trend(lh.read("season_scores")), "avg_points"),
}


def refresh_reports(lh: Lakehouse, landing: Landing) -> DataFrame:
    """Apply every batch to the stored layers and run the nine leaderboards after each; what they returned, and how fast."""
    log = []
    for file_date in landing.fact_batches():
        lhm.run_batch(lh, landing, file_date)
        for name, (report, value) in LEADERBOARDS.items():
            start = time.perf_counter()
            found = report(lh).agg(F.count(F.lit(1)).alias("n"), F.max(value).alias("top")).first()
            log.append((file_date, name, found.n, found.top, time.perf_counter() - start))
    return lh.spark.createDataFrame(log, "file_date string, report_name string, row_count long, top_value double, "
                                         "seconds double")

"""Runnable jobs: one function per job, each taking a session and the landing folder.

Every function reads the landing feeds under ``landing_dir`` (one Parquet
table per feed, all batches, see :class:`pitwall.sources.landing.Landing`)
and returns the job's result as a DataFrame.  Jobs that write tables take a
``warehouse`` folder; without one they use a new folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import presentation as pres
from pitwall.plans import graphs, laps, models, pits, race_day, reports, seasons, sketches
from pitwall.plans.processed import Processed
from pitwall.session import checkpoint_root
from pitwall.sources.landing import Landing


def processed(spark: SparkSession, landing_dir: str) -> Processed:
    return Processed(Landing(spark, landing_dir))


def new_warehouse(spark: SparkSession) -> str:
    """A fresh folder for one run's tables, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/pitwall-{uuid.uuid4().hex[:12]}"


# --- presentation tables (current contents) ---------------------------------

def race_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Results widened with race, circuit, driver and team, one row per race and driver."""
    return pres.race_results(processed(spark, landing_dir))


def driver_standings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Season driver standings: points, wins and rank."""
    return pres.driver_standings(race_results(spark, landing_dir))


def constructor_standings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Season constructor standings: points, wins and rank."""
    return pres.constructor_standings(race_results(spark, landing_dir))


def calculated_race_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every top-ten finish scored 11 - position, comparable across points systems."""
    return pres.calculated_race_results(processed(spark, landing_dir))


def season_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Scored finishes and their summed score per season, driver and team."""
    return reports.season_scores(calculated_race_results(spark, landing_dir))


# --- leaderboards -------------------------------------------------------------

def dominant_drivers_2011_2020(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.dominant_drivers(season_scores(spark, landing_dir), 2011, 2020)


def dominant_drivers_2001_2010(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.dominant_drivers(season_scores(spark, landing_dir), 2001, 2010)


def dominant_teams_2000_2020(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.dominant_teams(season_scores(spark, landing_dir), 2000, 2020)


def dominant_teams_2011_2020(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.dominant_teams(season_scores(spark, landing_dir), 2011, 2020)


def team_points_per_win(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.team_points_per_win(constructor_standings(spark, landing_dir))


def all_time_driver_ranking(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.all_time_driver_ranking(season_scores(spark, landing_dir))


def all_time_team_ranking(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.all_time_team_ranking(season_scores(spark, landing_dir))


def top_driver_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.top_driver_trend(season_scores(spark, landing_dir))


def top_team_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.top_team_trend(season_scores(spark, landing_dir))


# --- season and career summaries ---------------------------------------------

def _processed_job(module, name: str):
    """A job that runs ``module.name`` over the processed layer of a landing folder."""
    def job(spark: SparkSession, landing_dir: str) -> DataFrame:
        return getattr(module, name)(processed(spark, landing_dir))
    job.__name__ = name
    job.__doc__ = getattr(module, name).__doc__
    return job


def _season_job(name: str):
    return _processed_job(seasons, name)


driver_season_summary = _season_job("driver_season_summary")
constructor_season_summary = _season_job("constructor_season_summary")
championship_progression = _season_job("championship_progression")
driver_career_summary = _season_job("driver_career_summary")
circuit_history = _season_job("circuit_history")
pole_conversion_by_season = _season_job("pole_conversion_by_season")
teammate_race_duels = _season_job("teammate_race_duels")
teammate_qualifying_duels = _season_job("teammate_qualifying_duels")
modern_points_rescore = _season_job("modern_points_rescore")
points_share_by_season = _season_job("points_share_by_season")
nationality_season_counts = _season_job("nationality_season_counts")
first_win_age = _season_job("first_win_age")
grid_finish_correlation = _season_job("grid_finish_correlation")
positions_gained = _season_job("positions_gained")
reliability_by_constructor = _season_job("reliability_by_constructor")
driver_team_stints = _season_job("driver_team_stints")
longest_streaks = _season_job("longest_streaks")


# --- stored pipeline -----------------------------------------------------------

def lakehouse(spark: SparkSession, warehouse: str | None = None):
    from pitwall.plans.lakehouse import Lakehouse
    return Lakehouse(spark, warehouse or new_warehouse(spark))


def register_raw_tables(spark: SparkSession, landing_dir: str, database: str = "raw") -> DataFrame:
    """Register the eight landing feeds as raw tables queried in place; rows per table."""
    from pitwall.sources.catalog import register_raw_tables as register
    return register(Landing(spark, landing_dir), database)


def _ingest_dimension(name: str):
    def job(spark: SparkSession, landing_dir: str, file_date: str = "2021-03-21",
            warehouse: str | None = None) -> DataFrame:
        from pitwall.plans.lakehouse import load_dimension
        lh = lakehouse(spark, warehouse)
        load_dimension(lh, Landing(spark, landing_dir), name, file_date)
        return lh.read(name)
    job.__name__ = f"ingest_{name}"
    job.__doc__ = f"Replace the processed {name} table with one batch's cleaned snapshot."
    return job


def _ingest_fact(name: str):
    def job(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
        from pitwall.plans.lakehouse import ingest_waves, run_waves
        lh = lakehouse(spark, warehouse)
        landing = Landing(spark, landing_dir)
        run_waves(lh, ingest_waves(lh, landing, landing.batches(name), facts=(name,)))
        return lh.read(name)
    job.__name__ = f"ingest_{name}"
    job.__doc__ = f"Fold every {name} batch, in date order, into the processed {name} table."
    return job


def _present(name: str):
    def job(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
        from pitwall.plans.lakehouse import present_table
        return present_table(lakehouse(spark, warehouse), Landing(spark, landing_dir), name)
    job.__name__ = f"update_{name}"
    job.__doc__ = f"Apply every results batch, in date order, to the stored {name} table."
    return job


update_race_results = _present("race_results")
update_driver_standings = _present("driver_standings")
update_constructor_standings = _present("constructor_standings")
update_calculated_race_results = _present("calculated_race_results")
ingest_circuits = _ingest_dimension("circuits")
ingest_races = _ingest_dimension("races")
ingest_constructors = _ingest_dimension("constructors")
ingest_drivers = _ingest_dimension("drivers")
ingest_results = _ingest_fact("results")
ingest_pit_stops = _ingest_fact("pit_stops")
ingest_lap_times = _ingest_fact("lap_times")
ingest_qualifying = _ingest_fact("qualifying")


def backfill_ingest(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the processed layer; rows per (table, file_date)."""
    from pitwall.plans import lakehouse as lhm
    return lhm.backfill_ingest(lakehouse(spark, warehouse), Landing(spark, landing_dir))


def backfill_presentation(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the processed layer if needed, then the presentation layer; rows per (table, season)."""
    from pitwall.plans import lakehouse as lhm
    return lhm.backfill_presentation(lakehouse(spark, warehouse), Landing(spark, landing_dir))


def rebuild_layers(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Drop and reload both derived layers; rows per (layer, table)."""
    from pitwall.plans import lakehouse as lhm
    return lhm.rebuild_layers(lakehouse(spark, warehouse), Landing(spark, landing_dir))


def resume_backfill(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Finish a (possibly stopped) backfill in ``warehouse``; rows per (layer, table)."""
    from pitwall.plans import lakehouse as lhm
    return lhm.resume_backfill(lakehouse(spark, warehouse), Landing(spark, landing_dir))


def run_batch(spark: SparkSession, landing_dir: str, file_date: str = "2021-04-18",
              warehouse: str | None = None) -> DataFrame:
    """Load one landing batch end to end; what it wrote per table."""
    from pitwall.plans import lakehouse as lhm
    return lhm.run_batch(lakehouse(spark, warehouse), Landing(spark, landing_dir), file_date)


def withdraw_batch(spark: SparkSession, landing_dir: str, file_date: str = "2021-03-28",
                   warehouse: str | None = None) -> DataFrame:
    """Take one batch back out of the stored layers; the standings this changes."""
    from pitwall.plans import lakehouse as lhm, upkeep
    lh, landing = lakehouse(spark, warehouse), Landing(spark, landing_dir)
    lhm.backfill(lh, landing)
    return upkeep.withdraw_batch(lh, landing, file_date)


def refresh_dimensions(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Reload the dimensions from their newest snapshots; the race results this adds, removes or changes."""
    from pitwall.plans import lakehouse as lhm, upkeep
    lh, landing = lakehouse(spark, warehouse), Landing(spark, landing_dir)
    lhm.backfill(lh, landing)
    return upkeep.refresh_dimensions(lh, landing)


def stored_report_refresh(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the leaderboards over the stored tables after each batch; rows, best value and seconds of each."""
    from pitwall.plans import upkeep
    return upkeep.refresh_reports(lakehouse(spark, warehouse), Landing(spark, landing_dir))


def stored_layer_reattach(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Register a warehouse's tables in a catalog that knows none of them; rows per (layer, table).

    Without a ``warehouse`` a new one is filled first.
    """
    from pitwall.plans import lakehouse as lhm
    if warehouse is None:
        warehouse = new_warehouse(spark)
        lhm.backfill(lakehouse(spark, warehouse), Landing(spark, landing_dir))
    return lhm.layer_counts(lhm.Lakehouse(spark, warehouse, name=f"reattached_{uuid.uuid4().hex[:8]}"))


# --- audits and history ---------------------------------------------------------

def quarantine_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows the ingest rules set aside, per feed, batch and reason."""
    from pitwall.plans import quality
    return quality.quarantine_report(Landing(spark, landing_dir))


def results_quality_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per results batch: null keys, repeats, dropped pairs and unknown references."""
    from pitwall.plans import quality
    return quality.results_quality_report(Landing(spark, landing_dir))


def orphan_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current results that the presentation joins drop, with the first missing link."""
    from pitwall.plans import quality
    return quality.orphan_results(processed(spark, landing_dir))


def batch_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Change feed of the processed results table, batch by batch."""
    from pitwall.plans import history
    return history.batch_changes(processed(spark, landing_dir))


def dimension_snapshot_diff(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ids added, removed or changed between consecutive dimension snapshots."""
    from pitwall.plans import history
    return history.dimension_snapshot_diff(processed(spark, landing_dir))


def driver_history_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Versioned history of drivers across the landing snapshots."""
    from pitwall.plans import history
    return history.driver_history_versions(processed(spark, landing_dir))


def standings_as_of_batch(spark: SparkSession, landing_dir: str, as_of: str = "2021-03-28") -> DataFrame:
    """Driver standings as they stood after an earlier batch."""
    from pitwall.plans import history
    return history.standings_as_of_batch(Landing(spark, landing_dir), as_of)


def season_champions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Drivers' and constructors' champions of each season."""
    from pitwall.plans import history
    return history.season_champions(processed(spark, landing_dir))


# --- lap and pit-stop analytics ---------------------------------------------------

lap_time_stats = _processed_job(laps, "lap_time_stats")
fastest_lap_per_race = _processed_job(laps, "fastest_lap_per_race")
laps_led = _processed_job(laps, "laps_led")
overtakes_per_race = _processed_job(laps, "overtakes_per_race")
gap_to_leader = _processed_job(laps, "gap_to_leader")
lap_chart = _processed_job(laps, "lap_chart")
safety_car_laps = _processed_job(laps, "safety_car_laps")
top_fastest_laps_per_circuit = _processed_job(laps, "top_fastest_laps_per_circuit")
lap_time_percentiles = _processed_job(laps, "lap_time_percentiles")
race_time_reconciliation = _processed_job(laps, "race_time_reconciliation")
lap_time_text_check = _processed_job(laps, "lap_time_text_check")
final_lap_position_check = _processed_job(laps, "final_lap_position_check")
pit_stop_summary = _processed_job(pits, "pit_stop_summary")
team_pit_performance = _processed_job(pits, "team_pit_performance")
stints = _processed_job(pits, "stints")
tyre_degradation = _processed_job(pits, "tyre_degradation")
pit_loss_by_circuit = _processed_job(pits, "pit_loss_by_circuit")


# --- sketches, sampling and graphs ------------------------------------------------

approx_distinct_drivers_per_circuit = _processed_job(sketches, "approx_distinct_drivers_per_circuit")
approx_lap_time_quantiles = _processed_job(sketches, "approx_lap_time_quantiles")
heavy_hitter_drivers_by_laps = _processed_job(sketches, "heavy_hitter_drivers_by_laps")
stratified_lap_sample = _processed_job(sketches, "stratified_lap_sample")
lap_time_outliers = _processed_job(sketches, "lap_time_outliers")
teammate_components = _processed_job(graphs, "teammate_components")
teammate_hops = _processed_job(graphs, "teammate_hops")
podium_probability = _processed_job(models, "podium_probability")
latest_lap_positions = _processed_job(laps, "latest_lap_positions")
fastest_lap_records = _processed_job(laps, "fastest_lap_records")
title_clinch_race = _processed_job(seasons, "title_clinch_race")
undercut_success = _processed_job(pits, "undercut_success")
pit_duration_clusters = _processed_job(pits, "pit_duration_clusters")
driver_beat_pagerank = _processed_job(graphs, "driver_beat_pagerank")
constructor_championship_progression = _processed_job(seasons, "constructor_championship_progression")
race_report = _processed_job(race_day, "race_report")
qualifying_gaps = _processed_job(race_day, "qualifying_gaps")
qualifying_107_rule = _processed_job(race_day, "qualifying_107_rule")

"""Presentation tables: race results, season standings and era-neutral scores.

Each function returns the table's full contents as a DataFrame; the stored
pipeline (:mod:`pitwall.plans.lakehouse`) writes the same tables batch by
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import position_score
from pitwall.operators.conform import pick_one
from pitwall.operators.ranking import competition_rank, conditional_count, exact_sum
from pitwall.plans.processed import PROCESSED_LAYER_SQL, Processed, processed_layer_sql

RACE_RESULTS_COLUMNS = ["race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_id",
                        "driver_name", "driver_number", "driver_nationality", "team", "grid", "fastest_lap",
                        "race_time", "points", "position", "file_date", "ingestion_date"]
CALCULATED_COLUMNS = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
                      "calculated_points", "created_date", "updated_date"]


def join_dimensions(results: DataFrame, proc) -> DataFrame:
    """Widen result rows with race, circuit, driver and team attributes.

    Inner joins: a result whose race, driver or constructor is unknown, or
    whose race is at an unknown circuit, drops out.  Dimensions hold one row
    per id, so no row is multiplied.  ``proc`` is anything with a
    ``dimension(name)`` method: the computed processed layer or a stored one.
    Join strategy is left to the planner
    (a dimension is broadcast only when its measured size is under the
    broadcast threshold).
    """
    races = proc.dimension("races").select("race_id", "race_year", F.col("name").alias("race_name"),
                                           F.col("race_timestamp").alias("race_date"), "circuit_id")
    circuits = proc.dimension("circuits").select("circuit_id", F.col("location").alias("circuit_location"))
    drivers = proc.dimension("drivers").select("driver_id", F.col("name").alias("driver_name"),
                                               F.col("number").alias("driver_number"),
                                               F.col("nationality").alias("driver_nationality"))
    teams = proc.dimension("constructors").select("constructor_id", F.col("name").alias("team"))
    return (results.join(races, "race_id").join(circuits, "circuit_id")
            .join(drivers, "driver_id").join(teams, "constructor_id"))


def widen_results(results: DataFrame, proc) -> DataFrame:
    """Result rows -> race_results rows (one per race and driver, latest batch first)."""
    wide = join_dimensions(results, proc).withColumnRenamed("time", "race_time")
    keep = [c for c in RACE_RESULTS_COLUMNS if c != "ingestion_date"] + ["result_id"]
    picked = pick_one(wide.select(*keep), ["race_id", "driver_id"], [("file_date", True), ("result_id", False)])
    return picked.withColumn("ingestion_date", F.current_timestamp()).select(*RACE_RESULTS_COLUMNS)


def race_results(proc: Processed) -> DataFrame:
    """The presentation race_results table after every batch."""
    return widen_results(proc.fact("results"), proc)


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    """Points, wins and season rank per (race_year, driver_name, driver_nationality)."""
    totals = race_results_df.groupBy("race_year", "driver_name", "driver_nationality").agg(
        exact_sum("points").alias("total_points"), conditional_count(F.col("position") == 1).alias("wins"))
    return competition_rank(totals, [("total_points", True), ("wins", True)], ["race_year"])


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    """Points, wins and season rank per (race_year, team), both cars counted."""
    totals = race_results_df.groupBy("race_year", "team").agg(
        exact_sum("points").alias("total_points"), conditional_count(F.col("position") == 1).alias("wins"))
    return competition_rank(totals, [("total_points", True), ("wins", True)], ["race_year"])


def scored_rows(batch_results: DataFrame, proc, cutoff: int = 10) -> DataFrame:
    """Top-``cutoff`` finishes of known races, drivers, teams and circuits, scored."""
    top = batch_results.filter(F.col("position") <= cutoff)
    wide = join_dimensions(top, proc)
    return wide.select("file_date", "race_year", F.col("team").alias("team_name"), "driver_id", "driver_name",
                       "race_id", "position", F.col("points").cast("int").alias("points"),
                       position_score("position", cutoff).alias("calculated_points"))


def calculated_race_results(proc: Processed, cutoff: int = 10) -> DataFrame:
    """One scored row per (driver_id, race_id) that ever scored.

    Batches are scored in date order as each is loaded: descriptive columns
    come from the first batch in which the pair scored, the score from the
    last; a later version outside the top ten changes nothing.
    """
    return scored_pairs(scored_rows(proc.fact_batches("results"), proc, cutoff))


def scored_pairs(scored: DataFrame) -> DataFrame:
    """The scored rows of several batches folded into one row per (driver_id, race_id)."""
    per_pair = scored.groupBy("driver_id", "race_id").agg(
        F.min(F.struct("file_date", "race_year", "team_name", "driver_name")).alias("first"),
        F.max(F.struct("file_date", "position", "points", "calculated_points")).alias("last"),
        F.count(F.lit(1)).alias("batches"))
    now = F.current_timestamp()
    return per_pair.select(
        F.col("first.race_year").alias("race_year"), F.col("first.team_name").alias("team_name"), "driver_id",
        F.col("first.driver_name").alias("driver_name"), "race_id", F.col("last.position").alias("position"),
        F.col("last.points").alias("points"), F.col("last.calculated_points").alias("calculated_points"),
        now.alias("created_date"), F.when(F.col("batches") > 1, now).alias("updated_date"))


# --- the same results stated in SQL (DuckDB), for the tests -----------------

RACE_RESULTS_WIDE_SQL = """
wide AS (SELECT r.*, ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date,
                c.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
                d.nationality AS driver_nationality, t.name AS team
         FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id
         JOIN p_circuits c ON ra.circuit_id = c.circuit_id
         JOIN p_drivers d ON r.driver_id = d.driver_id
         JOIN p_constructors t ON r.constructor_id = t.constructor_id),
race_results AS (SELECT race_id, race_year, race_name, race_date, circuit_location, driver_id, driver_name,
                        driver_number, driver_nationality, team, grid, fastest_lap, time AS race_time, points,
                        position, file_date
                 FROM wide QUALIFY row_number() OVER (PARTITION BY race_id, driver_id
                                                      ORDER BY file_date DESC, result_id ASC) = 1)"""

STANDINGS_SQL = """
driver_standings AS (SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST,
                                                 wins DESC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT race_year, driver_name, driver_nationality, sum(points) AS total_points,
               CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
        FROM race_results GROUP BY ALL)),
constructor_standings AS (SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST,
                                                      wins DESC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT race_year, team, sum(points) AS total_points,
               CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
        FROM race_results GROUP BY ALL))"""

CALCULATED_SQL = """
scored AS (SELECT r.file_date, ra.race_year, t.name AS team_name, r.driver_id, d.name AS driver_name, r.race_id,
                  r.position, CAST(trunc(r.points) AS INTEGER) AS points,
                  CAST(11 - r.position AS INTEGER) AS calculated_points
           FROM pb_results r JOIN p_races ra ON r.race_id = ra.race_id
           JOIN p_circuits c ON ra.circuit_id = c.circuit_id
           JOIN p_drivers d ON r.driver_id = d.driver_id
           JOIN p_constructors t ON r.constructor_id = t.constructor_id
           WHERE r.position <= 10),
calculated_race_results AS (
  SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, l.points,
         l.calculated_points
  FROM (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) = 1) f
  JOIN (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1) l
  USING (driver_id, race_id))"""

PRESENTATION_SQL = ",\n".join([PROCESSED_LAYER_SQL, RACE_RESULTS_WIDE_SQL, STANDINGS_SQL, CALCULATED_SQL])


def presentation_sql_as_of(as_of: str) -> str:
    """The presentation WITH-clause over only the batches up to ``as_of``."""
    feeds = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
    early = ",\n".join(f"{n}_early AS (SELECT * FROM {n} WHERE file_date <= '{as_of}')" for n in feeds)
    return ",\n".join([early, processed_layer_sql("_early"), RACE_RESULTS_WIDE_SQL, STANDINGS_SQL, CALCULATED_SQL])

# SQL statements of the presentation tables (audit instants left out).
RACE_RESULTS_SQL = f"WITH {PRESENTATION_SQL} SELECT * FROM race_results"
DRIVER_STANDINGS_SQL = f"WITH {PRESENTATION_SQL} SELECT * FROM driver_standings"
CONSTRUCTOR_STANDINGS_SQL = f"WITH {PRESENTATION_SQL} SELECT * FROM constructor_standings"
CALCULATED_RACE_RESULTS_SQL = f"WITH {PRESENTATION_SQL} SELECT * FROM calculated_race_results"

"""Season and career summaries over the current processed results.

"Entries" are one current result per (race_id, driver_id) of a known race
(:meth:`Processed.entries`); some summaries instead count every current
result row, as their docstrings say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import modern_points, parse_date
from pitwall.operators import validate
from pitwall.operators.conform import join_required_dimension, pick_one
from pitwall.operators.ranking import competition_rank, conditional_count, exact_sum
from pitwall.operators.stats import pearson
from pitwall.plans.processed import PROCESSED_LAYER_SQL, Processed
from pitwall.sources.schemas import FEEDS



def _results_of_known_races(proc: Processed) -> DataFrame:
    races = proc.dimension("races").select("race_id", "race_year", "round", "circuit_id")
    return proc.fact("results").join(races, "race_id")


def driver_season_summary(proc: Processed) -> DataFrame:
    """Starts, wins, podiums, poles, non-classifications, best finish and points per
    (race_year, driver_id), counting every current result row of a known race."""
    rows = _results_of_known_races(proc)
    return rows.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("starts"), conditional_count(F.col("position") == 1).alias("wins"),
        conditional_count(F.col("position").between(1, 3)).alias("podiums"),
        conditional_count(F.col("grid") == 1).alias("poles"), conditional_count(F.col("position").isNull()).alias("dnfs"),
        F.min("position").alias("best_finish"), F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"))


def constructor_season_summary(proc: Processed) -> DataFrame:
    """Entries, wins, podiums, one-two finishes and points per (race_year, constructor_id)."""
    rows = _results_of_known_races(proc)
    per_race = rows.groupBy("race_year", "constructor_id", "race_id").agg(
        F.count(F.lit(1)).alias("entries"), conditional_count(F.col("position") == 1).alias("wins"),
        conditional_count(F.col("position").between(1, 3)).alias("podiums"),
        (F.max(F.coalesce(F.col("position") == 1, F.lit(False))) & F.max(F.coalesce(F.col("position") == 2, F.lit(False)))).alias("one_two"),
        F.sum("points").alias("points"))
    return per_race.groupBy("race_year", "constructor_id").agg(
        F.sum("entries").cast("bigint").alias("entries"), F.sum("wins").cast("bigint").alias("wins"),
        F.sum("podiums").cast("bigint").alias("podiums"), conditional_count(F.col("one_two")).alias("one_twos"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"))


def season_table(proc: Processed, entity: str = "driver_id") -> DataFrame:
    """Every driver's (or constructor's) running points and wins after each round of the season.

    Each season's entrants are carried through the season's later rounds (an
    entrants x rounds table per season, bounded by the calendar length), with
    ``raced`` marking the rounds they actually entered.
    """
    entries = proc.entries().filter(F.col("round").isNotNull() & F.col(entity).isNotNull())
    # As a struct, a NULL season is a season of its own in the joins below.
    per_round = entries.groupBy(F.struct("race_year").alias("season"), "round", entity).agg(
        F.coalesce(exact_sum("points"), F.lit(0.0)).alias("round_points"),
        conditional_count(F.col("position") == 1).alias("round_wins"))
    rounds = per_round.select("season", F.col("round").alias("at_round")).distinct()
    debut = per_round.groupBy("season", entity).agg(F.min("round").alias("debut"))
    grid = debut.join(rounds, "season").filter(F.col("at_round") >= F.col("debut"))
    table = (grid.join(per_round.withColumnRenamed("round", "at_round"), ["season", entity, "at_round"],
                       "left")
             .withColumn("raced", F.col("round_points").isNotNull()))
    running = Window.partitionBy("season", entity).orderBy("at_round").rowsBetween(
        Window.unboundedPreceding, 0)
    return (table.withColumn("points_to_date", F.sum(F.coalesce("round_points", F.lit(0.0)).cast("decimal(20,6)")).over(running).cast("double"))
            .withColumn("wins_to_date", F.sum(F.coalesce("round_wins", F.lit(0))).over(running).cast("bigint"))
            .withColumn("race_year", F.col("season.race_year")).drop("season"))


def _progression(proc: Processed, entity: str) -> DataFrame:
    ranked = competition_rank(season_table(proc, entity), [("points_to_date", True), ("wins_to_date", True)],
                              ["race_year", "at_round"], "standing")
    return ranked.filter("raced").select("race_year", F.col("at_round").alias("round"), entity,
                                         "points_to_date", "wins_to_date", "standing")


def championship_progression(proc: Processed) -> DataFrame:
    """Every driver's points, wins and standing after each round they raced."""
    return _progression(proc, "driver_id")


def constructor_championship_progression(proc: Processed) -> DataFrame:
    """Every constructor's points, wins and standing after each round it raced, all its cars counted."""
    return _progression(proc, "constructor_id")


def title_clinch_race(proc: Processed) -> DataFrame:
    """For each season, the round after which the champion could no longer be caught on points.

    The champion leads the final standings on points (a points tie at the top
    has no clinch).  After round R the points still available are, for every
    later race, the most points any entry scored in it.  The title is clinched
    at the first round where the champion's lead over the best rival exceeds
    what is still available.  Columns: race_year, driver_id (champion),
    clinch_round, races_after (races still to run), lead_points and
    points_remaining at that round.
    """
    table = season_table(proc)
    last = table.groupBy("race_year").agg(F.max("at_round").alias("at_round"))
    final = table.join(last, ["race_year", "at_round"])
    top = final.groupBy("race_year").agg(F.max("points_to_date").alias("_top"))
    leaders = final.join(top, "race_year").filter(F.col("points_to_date") == F.col("_top"))
    champions = (leaders.groupBy("race_year").agg(F.count(F.lit(1)).alias("_n"), F.min("driver_id").alias("champion"))
                 .filter(F.col("_n") == 1).select("race_year", "champion"))
    standing = table.join(champions, "race_year").groupBy("race_year", "at_round", "champion").agg(
        F.max(F.when(F.col("driver_id") == F.col("champion"), F.col("points_to_date"))).alias("_champ"),
        F.max(F.when(F.col("driver_id") != F.col("champion"), F.col("points_to_date"))).alias("_rival"))
    races = proc.entries().filter(F.col("round").isNotNull()).groupBy("race_year", "round", "race_id").agg(
        F.coalesce(F.max("points"), F.lit(0.0)).alias("_max"))
    per_round = races.groupBy("race_year", F.col("round").alias("at_round")).agg(
        F.sum("_max").alias("_avail"), F.count(F.lit(1)).alias("_races"))
    later = Window.partitionBy("race_year").orderBy("at_round").rowsBetween(1, Window.unboundedFollowing)
    per_round = (per_round.withColumn("points_remaining", F.coalesce(F.sum("_avail").over(later), F.lit(0.0)))
                 .withColumn("races_after", F.coalesce(F.sum("_races").over(later), F.lit(0)).cast("bigint")))
    lead = F.col("_champ") - F.coalesce(F.col("_rival"), F.lit(0.0))
    safe = (standing.join(per_round, ["race_year", "at_round"]).withColumn("lead_points", lead)
            .filter(F.col("_champ").isNotNull() & (F.col("lead_points") > F.col("points_remaining"))))
    first = pick_one(safe.select("race_year", "at_round", "champion", "races_after", "lead_points",
                                 "points_remaining"), ["race_year"], [("at_round", False)])
    return first.select("race_year", F.col("champion").alias("driver_id"), F.col("at_round").alias("clinch_round"),
                        "races_after", "lead_points", "points_remaining")


def driver_career_summary(proc: Processed) -> DataFrame:
    """One career line per driver id."""
    return proc.entries().groupBy("driver_id").agg(
        F.min("race_year").alias("first_year"), F.max("race_year").alias("last_year"),
        F.countDistinct("race_year").alias("seasons"), F.count(F.lit(1)).alias("starts"),
        conditional_count(F.col("position") == 1).alias("wins"), conditional_count(F.col("position").between(1, 3)).alias("podiums"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"), F.countDistinct("constructor_id").alias("teams"))


def circuit_history(proc: Processed) -> DataFrame:
    """Races held with results, seasons, distinct winners and the top winner per circuit."""
    rows = join_required_dimension(_results_of_known_races(proc), proc.dimension("circuits"), "circuit_id")
    summary = rows.groupBy("circuit_id").agg(
        F.countDistinct("race_id").alias("races"), F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
        F.countDistinct(F.when(F.col("position") == 1, F.col("driver_id"))).alias("distinct_winners"))
    wins = (rows.filter(F.col("position") == 1).groupBy("circuit_id", "driver_id")
            .agg(F.countDistinct("race_id").alias("top_winner_wins")))
    top = pick_one(wins, ["circuit_id"], [("top_winner_wins", True), ("driver_id", False)])
    return (summary.join(top.withColumnRenamed("driver_id", "top_winner"), "circuit_id", "left")
            .withColumn("top_winner_wins", F.coalesce("top_winner_wins", F.lit(0)).cast("bigint")))


def pole_conversion_by_season(proc: Processed) -> DataFrame:
    """Races with a pole sitter and how often the pole sitter won, per season."""
    per_race = _results_of_known_races(proc).groupBy("race_year", "race_id").agg(
        F.max(F.coalesce(F.col("grid") == 1, F.lit(False))).alias("pole"),
        F.max(F.coalesce((F.col("grid") == 1) & (F.col("position") == 1), F.lit(False))).alias("pole_win"))
    out = per_race.filter("pole").groupBy("race_year").agg(
        F.count(F.lit(1)).alias("pole_races"), conditional_count(F.col("pole_win")).alias("pole_wins"))
    return out.withColumn("conversion", F.col("pole_wins") / F.col("pole_races"))


def _duels(rows: DataFrame, count_name: str) -> DataFrame:
    """Head-to-head of teammates (same race, same constructor) with both positions set."""
    rows = rows.filter(F.col("constructor_id").isNotNull() & F.col("position").isNotNull()).select(
        "race_year", "race_id", "constructor_id", "driver_id", "position")
    a = rows.select("race_year", "race_id", "constructor_id", F.col("driver_id").alias("driver_a"),
                    F.col("position").alias("pos_a"))
    b = rows.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"),
                    F.col("position").alias("pos_b"))
    pairs = a.join(b, ["race_id", "constructor_id"]).filter(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias(count_name), conditional_count(F.col("pos_a") < F.col("pos_b")).alias("a_ahead"),
        conditional_count(F.col("pos_b") < F.col("pos_a")).alias("b_ahead"))


def teammate_race_duels(proc: Processed) -> DataFrame:
    """Which teammate finished ahead, per season, team and driver pair."""
    return _duels(proc.entries(), "races")


def teammate_qualifying_duels(proc: Processed) -> DataFrame:
    """Which teammate qualified ahead, per season, team and driver pair."""
    quali = pick_one(proc.fact("qualifying"), ["race_id", "driver_id"], [("qualify_id", False)])
    races = proc.dimension("races").select("race_id", "race_year")
    return _duels(quali.join(races, "race_id"), "sessions")


def modern_points_rescore(proc: Processed) -> DataFrame:
    """Each season re-scored with the modern points table, with the resulting rank."""
    scored = proc.entries().groupBy("race_year", "driver_id").agg(
        F.sum(modern_points("position")).cast("bigint").alias("modern_points"),
        conditional_count(F.col("position") == 1).alias("_wins"))
    ranked = competition_rank(scored, [("modern_points", True), ("_wins", True)], ["race_year"], "modern_rank")
    return ranked.drop("_wins")


def points_share_by_season(proc: Processed) -> DataFrame:
    """Each driver's share of all points awarded in the season."""
    per_driver = proc.entries().groupBy("race_year", "driver_id").agg(
        F.sum(F.coalesce("points", F.lit(0.0))).alias("points"))
    season = per_driver.groupBy(F.col("race_year").alias("_year")).agg(F.sum("points").alias("season_points"))
    return (per_driver.join(season, per_driver["race_year"].eqNullSafe(season["_year"])).drop("_year")
            .withColumn("share", F.try_divide(F.col("points"), F.col("season_points"))))


def nationality_season_counts(proc: Processed) -> DataFrame:
    """Distinct drivers and races won per (race_year, nationality)."""
    drivers = proc.dimension("drivers").select("driver_id", "nationality")
    rows = _results_of_known_races(proc).join(drivers, "driver_id")
    return rows.groupBy("race_year", "nationality").agg(
        F.countDistinct("driver_id").alias("drivers"),
        F.countDistinct(F.when(F.col("position") == 1, F.col("race_id"))).alias("wins"))


def first_win_age(proc: Processed) -> DataFrame:
    """Each winner's first win and age (days) on that day.

    Race dates are the date text of the races feed's earliest batch.
    """
    feed = FEEDS["races"]
    snapshot = validate.dimension_rows(proc.landing.feed("races", proc.dimension_batch), feed)
    dates = snapshot.select(F.col("raceId").alias("race_id"), parse_date("date").alias("race_date"))
    wins = proc.fact("results").filter(F.col("position") == 1).select("driver_id", "race_id").join(dates, "race_id", "left")
    first = wins.groupBy("driver_id").agg(
        F.min(F.struct(F.col("race_date").isNull().alias("_nd"), "race_date", "race_id")).alias("_f"))
    drivers = proc.dimension("drivers").select("driver_id", "dob")
    return (first.select("driver_id", F.col("_f.race_id").alias("race_id"), F.col("_f.race_date").alias("race_date"))
            .join(drivers, "driver_id", "left")
            .withColumn("age_days", F.datediff("race_date", "dob").cast("int")))


def _classified_starts(proc: Processed) -> DataFrame:
    return proc.entries().filter((F.col("grid") > 0) & F.col("position").isNotNull())


def grid_finish_correlation(proc: Processed) -> DataFrame:
    """Per season, the Pearson correlation of starting slot and finishing position."""
    return _classified_starts(proc).groupBy("race_year").agg(
        F.count(F.lit(1)).alias("n"), pearson("grid", "position").alias("correlation"))


def positions_gained(proc: Processed) -> DataFrame:
    """Places gained (grid minus finish) per season and driver."""
    gain = F.col("grid") - F.col("position")
    return _classified_starts(proc).groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("classified_starts"), F.sum(gain).cast("bigint").alias("total_gain"),
        F.avg(gain).alias("avg_gain"), F.max(gain).cast("int").alias("best_gain"))


def reliability_by_constructor(proc: Processed) -> DataFrame:
    """How entries ended - classified, retired, disqualified, withdrawn, other - per team and season."""
    text = F.col("position_text")
    classified = F.coalesce(text.rlike("^[0-9]+$"), F.lit(False))
    kinds = {"retired": "R", "disqualified": "D", "withdrawn": "W"}
    known = classified
    for code in kinds.values():
        known = known | F.coalesce(text == code, F.lit(False))
    out = proc.entries().groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"), conditional_count(classified).alias("classified"),
        *[conditional_count(text == code).alias(name) for name, code in kinds.items()],
        conditional_count(~known).alias("other"))
    return out.withColumn("retirement_rate", F.col("retired") / F.col("entries"))


def _career_order(partition: str = "driver_id") -> Window:
    return Window.partitionBy(partition).orderBy(F.col("race_year"), F.col("round").asc_nulls_first(),
                                                 F.col("race_id"))


def driver_team_stints(proc: Processed) -> DataFrame:
    """A driver's career as maximal runs of consecutive races for one constructor."""
    rows = proc.entries().filter(F.col("constructor_id").isNotNull())
    order = _career_order()
    rows = rows.withColumn("_change", F.coalesce(
        F.lag("constructor_id").over(order) != F.col("constructor_id"), F.lit(True)).cast("int"))
    rows = rows.withColumn("stint_no", F.sum("_change").over(order.rowsBetween(Window.unboundedPreceding, 0))
                           .cast("int"))
    return rows.groupBy("driver_id", "stint_no").agg(
        F.first("constructor_id").alias("constructor_id"),
        F.min(F.struct("race_year", "round", "race_id"))["race_year"].alias("first_year"), F.max("race_year").alias("last_year"), F.count(F.lit(1)).alias("races"))


def longest_streaks(proc: Processed) -> DataFrame:
    """Longest runs of consecutive wins, podiums and points finishes per driver."""
    conds = {"win_streak": F.col("position") == 1, "podium_streak": F.col("position").between(1, 3), "points_streak": F.col("points") > 0}
    order = _career_order().rowsBetween(Window.unboundedPreceding, 0)
    rows = proc.entries()
    for name, cond in conds.items():
        hit = F.coalesce(cond, F.lit(False))
        rows = rows.withColumn(f"_{name}_hit", hit).withColumn(
            f"_{name}_run", F.sum(F.when(hit, 0).otherwise(1)).over(order))
    runs = []
    for name in conds:
        r = (rows.filter(F.col(f"_{name}_hit")).groupBy("driver_id", f"_{name}_run")
             .agg(F.count(F.lit(1)).alias("len")).groupBy("driver_id").agg(F.max("len").cast("int").alias(name)))
        runs.append(r)
    out = rows.select("driver_id").distinct()
    for r in runs:
        out = out.join(r, "driver_id", "left")
    return out.fillna(0, subset=list(conds))


# --- the same results stated in SQL (DuckDB), for the tests -----------------

_RK = "known AS (SELECT r.*, ra.race_year, ra.round, ra.circuit_id FROM p_results r JOIN p_races ra USING (race_id))"
_W = f"WITH {PROCESSED_LAYER_SQL}, {_RK}\n"

DRIVER_SEASON_SUMMARY_SQL = _W + """SELECT race_year, driver_id, count(*) AS starts,
  count(*) FILTER (WHERE position = 1) AS wins, count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
  count(*) FILTER (WHERE grid = 1) AS poles, count(*) FILTER (WHERE position IS NULL) AS dnfs,
  min(position) AS best_finish, coalesce(sum(points), 0.0) AS points FROM known GROUP BY ALL"""

CONSTRUCTOR_SEASON_SUMMARY_SQL = _W + """SELECT race_year, constructor_id, count(*) AS entries,
  count(*) FILTER (WHERE position = 1) AS wins, count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
  count(DISTINCT race_id) FILTER (WHERE race_id IN (SELECT k1.race_id FROM known k1 JOIN known k2
       ON k1.race_id = k2.race_id AND k1.constructor_id = k2.constructor_id
       WHERE k1.position = 1 AND k2.position = 2 AND k1.constructor_id = known.constructor_id)) AS one_twos,
  coalesce(sum(points), 0.0) AS points FROM known GROUP BY ALL"""

def _progression_sql(entity: str) -> str:
    return f"""WITH {PROCESSED_LAYER_SQL}, e AS (SELECT * FROM entries WHERE round IS NOT NULL AND {entity} IS NOT NULL),
rounds AS (SELECT DISTINCT race_year, round FROM e),
state AS (SELECT r.race_year, r.round, d.{entity},
                 coalesce(sum(e2.points), 0.0) AS points_to_date,
                 count(*) FILTER (WHERE e2.position = 1) AS wins_to_date
          FROM rounds r JOIN (SELECT DISTINCT race_year, {entity} FROM e) d
            ON r.race_year IS NOT DISTINCT FROM d.race_year
          JOIN e e2 ON e2.race_year IS NOT DISTINCT FROM r.race_year AND e2.{entity} = d.{entity} AND e2.round <= r.round
          GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY race_year, round ORDER BY points_to_date DESC,
                                       wins_to_date DESC) AS INTEGER) AS standing FROM state)
SELECT * FROM ranked WHERE EXISTS (SELECT 1 FROM e WHERE e.race_year IS NOT DISTINCT FROM ranked.race_year
  AND e.round = ranked.round AND e.{entity} = ranked.{entity})"""


CHAMPIONSHIP_PROGRESSION_SQL = _progression_sql("driver_id")
CONSTRUCTOR_CHAMPIONSHIP_PROGRESSION_SQL = _progression_sql("constructor_id")

DRIVER_CAREER_SUMMARY_SQL = f"WITH {PROCESSED_LAYER_SQL} " + """SELECT driver_id, min(race_year) AS first_year,
  max(race_year) AS last_year, count(DISTINCT race_year) AS seasons, count(*) AS starts,
  count(*) FILTER (WHERE position = 1) AS wins, count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
  coalesce(sum(points), 0.0) AS points, count(DISTINCT constructor_id) AS teams FROM entries GROUP BY driver_id"""

CIRCUIT_HISTORY_SQL = _W + """, k AS (SELECT * FROM known WHERE circuit_id IN (SELECT circuit_id FROM p_circuits)),
wins AS (SELECT circuit_id, driver_id, count(DISTINCT race_id) AS w FROM k WHERE position = 1 GROUP BY ALL),
top AS (SELECT * FROM wins QUALIFY row_number() OVER (PARTITION BY circuit_id ORDER BY w DESC, driver_id) = 1)
SELECT k.circuit_id, count(DISTINCT k.race_id) AS races, min(k.race_year) AS first_year,
  max(k.race_year) AS last_year, count(DISTINCT k.driver_id) FILTER (WHERE k.position = 1) AS distinct_winners, any_value(top.driver_id) AS top_winner,
  CAST(coalesce(any_value(top.w), 0) AS BIGINT) AS top_winner_wins
FROM k LEFT JOIN top ON k.circuit_id = top.circuit_id GROUP BY k.circuit_id"""

POLE_CONVERSION_BY_SEASON_SQL = _W + """, per_race AS (SELECT race_year, race_id, bool_or(grid = 1) AS pole,
  bool_or(grid = 1 AND position = 1) AS pole_win FROM known GROUP BY ALL)
SELECT race_year, count(*) AS pole_races, count(*) FILTER (WHERE pole_win) AS pole_wins,
  count(*) FILTER (WHERE pole_win) / count(*) AS conversion FROM per_race WHERE pole GROUP BY race_year"""

_DUEL_SQL = """SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
  count(*) AS {n}, count(*) FILTER (WHERE a.position < b.position) AS a_ahead,
  count(*) FILTER (WHERE b.position < a.position) AS b_ahead
FROM x a JOIN x b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
WHERE a.position IS NOT NULL AND b.position IS NOT NULL GROUP BY ALL"""

TEAMMATE_RACE_DUELS_SQL = (f"WITH {PROCESSED_LAYER_SQL}, x AS (SELECT * FROM entries) "
                           + _DUEL_SQL.replace("{n}", "races"))
TEAMMATE_QUALIFYING_DUELS_SQL = (
    f"WITH {PROCESSED_LAYER_SQL}, x AS (SELECT q.*, ra.race_year FROM (SELECT * FROM p_qualifying QUALIFY "
    "row_number() OVER (PARTITION BY race_id, driver_id ORDER BY qualify_id) = 1) q JOIN p_races ra USING (race_id)) "
    + _DUEL_SQL.replace("{n}", "sessions"))

MODERN_POINTS_RESCORE_SQL = f"WITH {PROCESSED_LAYER_SQL} " + """, s AS (SELECT race_year, driver_id,
  CAST(sum(CASE WHEN position BETWEEN 1 AND 10 THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position] ELSE 0 END)
       AS BIGINT) AS modern_points, count(*) FILTER (WHERE position = 1) AS w FROM entries GROUP BY ALL)
SELECT race_year, driver_id, modern_points, CAST(rank() OVER (PARTITION BY race_year ORDER BY modern_points DESC,
  w DESC) AS INTEGER) AS modern_rank FROM s"""

POINTS_SHARE_BY_SEASON_SQL = f"WITH {PROCESSED_LAYER_SQL}, " + """p AS (SELECT race_year, driver_id,
  sum(coalesce(points, 0.0)) AS points FROM entries GROUP BY ALL)
SELECT *, sum(points) OVER (PARTITION BY race_year) AS season_points,
  points / nullif(sum(points) OVER (PARTITION BY race_year), 0) AS share FROM p"""

NATIONALITY_SEASON_COUNTS_SQL = _W + """SELECT race_year, d.nationality, count(DISTINCT k.driver_id) AS drivers,
  count(DISTINCT race_id) FILTER (WHERE position = 1) AS wins FROM known k JOIN p_drivers d USING (driver_id)
GROUP BY ALL"""

FIRST_WIN_AGE_SQL = f"WITH {PROCESSED_LAYER_SQL}, " + """dates AS (SELECT raceId AS race_id,
  CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS race_date FROM races_dim),
w AS (SELECT r.driver_id, r.race_id, dates.race_date FROM p_results r LEFT JOIN dates USING (race_id)
      WHERE r.position = 1),
f AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY race_date NULLS LAST, race_id) = 1)
SELECT f.driver_id, f.race_id, f.race_date, d.dob, CAST(f.race_date - d.dob AS INTEGER) AS age_days
FROM f LEFT JOIN p_drivers d USING (driver_id)"""

_CS = f"WITH {PROCESSED_LAYER_SQL}, cs AS (SELECT * FROM entries WHERE grid > 0 AND position IS NOT NULL) "
GRID_FINISH_CORRELATION_SQL = _CS + """SELECT race_year, count(*) AS n, CASE WHEN count(*) >= 3
  AND var_samp(grid) > 0 AND var_samp(position) > 0 THEN corr(grid, position) END AS correlation FROM cs
GROUP BY race_year"""
POSITIONS_GAINED_SQL = _CS + """SELECT race_year, driver_id, count(*) AS classified_starts,
  CAST(sum(grid - position) AS BIGINT) AS total_gain, avg(grid - position) AS avg_gain,
  CAST(max(grid - position) AS INTEGER) AS best_gain FROM cs GROUP BY ALL"""

RELIABILITY_BY_CONSTRUCTOR_SQL = f"WITH {PROCESSED_LAYER_SQL} " + """SELECT race_year, constructor_id,
  count(*) AS entries, count(*) FILTER (WHERE regexp_full_match(position_text, '[0-9]+')) AS classified,
  count(*) FILTER (WHERE position_text = 'R') AS retired, count(*) FILTER (WHERE position_text = 'D') AS disqualified,
  count(*) FILTER (WHERE position_text = 'W') AS withdrawn,
  count(*) FILTER (WHERE position_text IS NULL OR NOT (regexp_full_match(position_text, '[0-9]+')
                   OR position_text IN ('R', 'D', 'W'))) AS other,
  count(*) FILTER (WHERE position_text = 'R') / count(*) AS retirement_rate FROM entries GROUP BY ALL"""

_ORDERED = "ORDER BY race_year NULLS FIRST, round NULLS FIRST, race_id"
DRIVER_TEAM_STINTS_SQL = f"WITH {PROCESSED_LAYER_SQL}, " + f"""e AS (SELECT *, CASE WHEN lag(constructor_id)
  OVER (PARTITION BY driver_id {_ORDERED}) = constructor_id THEN 0 ELSE 1 END AS chg
  FROM entries WHERE constructor_id IS NOT NULL),
s AS (SELECT *, CAST(sum(chg) OVER (PARTITION BY driver_id {_ORDERED} ROWS UNBOUNDED PRECEDING) AS INTEGER)
  AS stint_no FROM e)
SELECT driver_id, stint_no, any_value(constructor_id) AS constructor_id,
  first(race_year ORDER BY race_year NULLS FIRST) AS first_year,
  max(race_year) AS last_year, count(*) AS races FROM s GROUP BY ALL"""

LONGEST_STREAKS_SQL = f"WITH {PROCESSED_LAYER_SQL}, " + f"""e AS (SELECT driver_id,
  coalesce(position = 1, false) AS w, coalesce(position BETWEEN 1 AND 3, false) AS p,
  coalesce(points > 0, false) AS s, row_number() OVER (PARTITION BY driver_id {_ORDERED}) AS rn FROM entries),
g AS (SELECT *, sum(CASE WHEN w THEN 0 ELSE 1 END) OVER (PARTITION BY driver_id ORDER BY rn) AS gw,
  sum(CASE WHEN p THEN 0 ELSE 1 END) OVER (PARTITION BY driver_id ORDER BY rn) AS gp,
  sum(CASE WHEN s THEN 0 ELSE 1 END) OVER (PARTITION BY driver_id ORDER BY rn) AS gs FROM e)
SELECT driver_id,
  CAST(coalesce((SELECT max(c) FROM (SELECT count(*) c FROM g g2 WHERE g2.driver_id = g.driver_id AND g2.w
        GROUP BY gw)), 0) AS INTEGER) AS win_streak,
  CAST(coalesce((SELECT max(c) FROM (SELECT count(*) c FROM g g2 WHERE g2.driver_id = g.driver_id AND g2.p
        GROUP BY gp)), 0) AS INTEGER) AS podium_streak,
  CAST(coalesce((SELECT max(c) FROM (SELECT count(*) c FROM g g2 WHERE g2.driver_id = g.driver_id AND g2.s
        GROUP BY gs)), 0) AS INTEGER) AS points_streak
FROM (SELECT DISTINCT driver_id FROM g) g"""

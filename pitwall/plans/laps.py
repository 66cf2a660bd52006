"""Lap-time analytics over the processed lap_times table.

Lap data is the largest table, so every job here is an aggregation or a window
over one (race, driver) or one race: groups whose size is bounded by the race
distance and field size, never by the history.  Medians use Spark's exact
mergeable percentile, nearest-rank percentiles a histogram of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import timing_ms
from pitwall.operators.conform import pick_one
from pitwall.operators.ranking import conditional_count, top_k_with_ties
from pitwall.operators.stats import median, nearest_rank
from pitwall.plans.processed import PROCESSED_LAYER_SQL, Processed

def _laps(proc: Processed) -> DataFrame:
    return proc.fact("lap_times").select("race_id", "driver_id", "lap", "position", "time", "milliseconds")


def _laps_at_circuits(proc: Processed) -> DataFrame:
    races = proc.dimension("races").filter(F.col("circuit_id").isNotNull()).select("race_id", "race_year",
                                                                                   "circuit_id")
    return _laps(proc).filter(F.col("milliseconds").isNotNull()).join(races, "race_id")


def _entries_any_race(proc: Processed) -> DataFrame:
    """One current result per (race_id, driver_id), known race or not."""
    return pick_one(proc.fact("results"), ["race_id", "driver_id"], [("file_date", True), ("result_id", False)])


def lap_time_stats(proc: Processed) -> DataFrame:
    """Lap count and best, mean, median and spread of lap times per race and driver."""
    return _laps(proc).groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"), F.count("milliseconds").alias("timed_laps"),
        F.min("milliseconds").alias("best_ms"), F.avg("milliseconds").alias("mean_ms"),
        median("milliseconds").alias("median_ms"), F.stddev_samp("milliseconds").alias("stddev_ms"))


def fastest_lap_per_race(proc: Processed) -> DataFrame:
    """The fastest lap(s) of every race; equal fastest laps are all kept."""
    laps = _laps(proc).filter(F.col("milliseconds").isNotNull())
    best = laps.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    return laps.join(best, ["race_id", "milliseconds"]).select("race_id", "driver_id", "lap", "milliseconds")


def laps_led(proc: Processed) -> DataFrame:
    """Laps led and races with a led lap per season and driver."""
    races = proc.dimension("races").select("race_id", "race_year")
    led = _laps(proc).filter(F.col("position") == 1).join(races, "race_id")
    return led.groupBy("race_year", "driver_id").agg(F.count(F.lit(1)).alias("laps_led"),
                                                     F.countDistinct("race_id").alias("races_led"))


def overtakes_per_race(proc: Processed) -> DataFrame:
    """Places gained and lost from one lap to the next, per race and driver."""
    laps = _laps(proc).filter(F.col("position").isNotNull())
    in_order = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    steps = (laps.withColumn("_change", F.lag("position").over(in_order) - F.col("position"))
             .withColumn("_last", F.lag("lap").over(in_order)).filter(F.col("_last") == F.col("lap") - 1))
    return steps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.sum(F.greatest(F.col("_change"), F.lit(0))).cast("bigint").alias("places_gained"),
        F.sum(F.greatest(-F.col("_change"), F.lit(0))).cast("bigint").alias("places_lost"))


def running_order(proc: Processed) -> DataFrame:
    """Position and elapsed race time after each lap (NULL unless all laps up to it are timed)."""
    upto = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    started = F.col("lap") >= 1
    total = F.sum(F.when(started, F.col("milliseconds").cast("bigint"))).over(upto)
    timed = F.count(F.when(started, F.col("milliseconds"))).over(upto)
    return _laps(proc).select("race_id", "driver_id", "lap", "position",
                              F.when(started & (timed == F.col("lap")), total).alias("elapsed_ms"))


def gap_to_leader(proc: Processed) -> DataFrame:
    """Elapsed race time after each lap and the gap to the fastest elapsed time at that lap."""
    elapsed = running_order(proc).filter(F.col("elapsed_ms").isNotNull())
    return (elapsed.withColumn("leader_ms", F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap")))
            .withColumn("gap_ms", F.col("elapsed_ms") - F.col("leader_ms"))
            .select("race_id", "driver_id", "lap", "elapsed_ms", "leader_ms", "gap_ms"))


def lap_chart(proc: Processed) -> DataFrame:
    """Running position lap by lap per race and driver (NULL where a lap is missing)."""
    laps = _laps(proc).filter(F.col("lap") >= 1)
    per_car = laps.groupBy("race_id", "driver_id").agg(
        F.max("lap").alias("last_lap"), F.map_from_entries(F.collect_list(F.struct("lap", "position"))).alias("_m"))
    positions = F.transform(F.sequence(F.lit(1), F.col("last_lap")), lambda i: F.col("_m")[i])
    return per_car.select("race_id", "driver_id", "last_lap", positions.alias("positions"))


def safety_car_laps(proc: Processed, factor: float = 1.2) -> DataFrame:
    """Laps whose field median lap time is far above the race median (neutralised laps)."""
    laps = _laps(proc).filter(F.col("milliseconds").isNotNull())
    race = laps.groupBy("race_id").agg(median("milliseconds").alias("race_median_ms"))
    per_lap = laps.groupBy("race_id", "lap").agg(F.count(F.lit(1)).alias("cars"),
                                                 median("milliseconds").alias("lap_median_ms"))
    return (per_lap.join(race, "race_id").filter(F.col("lap_median_ms") > factor * F.col("race_median_ms"))
            .select("race_id", "lap", "cars", "lap_median_ms", "race_median_ms"))


def top_fastest_laps_per_circuit(proc: Processed, k: int = 10) -> DataFrame:
    """The k fastest laps ever at each circuit, ties at k-th place included."""
    laps = _laps_at_circuits(proc)
    top = top_k_with_ties(laps, [("milliseconds", False)], k, ["circuit_id"], "lap_rank")
    return top.select("circuit_id", "race_id", "driver_id", "lap", "milliseconds", "lap_rank")


def lap_time_percentiles(proc: Processed) -> DataFrame:
    """Nearest-rank 10th, 50th and 90th percentile lap time per circuit and season."""
    out = nearest_rank(_laps_at_circuits(proc), ["circuit_id", "race_year"], "milliseconds",
                       {"p10_ms": 10, "p50_ms": 50, "p90_ms": 90})
    return out.select("circuit_id", "race_year", F.col("n").cast("bigint").alias("n"), "p10_ms", "p50_ms", "p90_ms")


def race_time_reconciliation(proc: Processed) -> DataFrame:
    """Classified race times checked against the lap rows of the same race and driver."""
    entries = _entries_any_race(proc).filter(F.col("milliseconds").isNotNull() & F.col("laps").isNotNull()).select(
        "race_id", "driver_id", F.col("milliseconds").alias("result_ms"), F.col("laps").alias("result_laps"))
    laps = _laps(proc).groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("lap_rows"), F.coalesce(F.sum(F.col("milliseconds").cast("bigint")), F.lit(0)).alias("lap_sum_ms"),
        conditional_count(F.col("milliseconds").isNull()).alias("_untimed"))
    joined = entries.join(laps, ["race_id", "driver_id"], "left").fillna(0, ["lap_rows", "lap_sum_ms", "_untimed"])
    issue = (F.when(F.col("lap_rows") != F.col("result_laps"), "lap_count")
             .when(F.col("_untimed") > 0, "missing_time")
             .when(F.col("lap_sum_ms") != F.col("result_ms"), "time_mismatch"))
    return (joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("race_id", "driver_id", "result_ms", "result_laps", "lap_rows", "lap_sum_ms", "issue"))


def lap_time_text_check(proc: Processed) -> DataFrame:
    """Lap rows whose time text is missing, unreadable or disagrees with milliseconds."""
    laps = _laps(proc).withColumn("parsed_ms", timing_ms("time"))
    issue = (F.when(F.col("time").isNull() | F.col("milliseconds").isNull(), "missing")
             .when(F.col("parsed_ms").isNull(), "unparseable")
             .when(F.col("parsed_ms") != F.col("milliseconds"), "mismatch"))
    return (laps.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("race_id", "driver_id", "lap", "time", "milliseconds", "parsed_ms", "issue"))


def final_lap_position_check(proc: Processed) -> DataFrame:
    """Classified positions checked against the running position on the last recorded lap."""
    entries = _entries_any_race(proc).filter(F.col("position").isNotNull()).select("race_id", "driver_id",
                                                                                  "position")
    last = pick_one(_laps(proc).select("race_id", "driver_id", "lap", F.col("position").alias("lap_position")),
                    ["race_id", "driver_id"], [("lap", True)]).withColumnRenamed("lap", "last_lap")
    joined = entries.join(last, ["race_id", "driver_id"], "left")
    issue = (F.when(F.col("last_lap").isNull(), "no_laps")
             .when(~F.col("lap_position").eqNullSafe(F.col("position")), "position_differs"))
    return (joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("race_id", "driver_id", "position", "last_lap", "lap_position", "issue"))


# --- the same results stated in SQL (DuckDB), for the tests -----------------

_L = f"WITH {PROCESSED_LAYER_SQL}, "
_E = ("ea AS (SELECT * FROM p_results QUALIFY row_number() OVER (PARTITION BY race_id, driver_id "
      "ORDER BY file_date DESC, result_id ASC) = 1), ")
_LC = ("lc AS (SELECT l.*, ra.race_year, ra.circuit_id FROM p_lap_times l JOIN p_races ra USING (race_id) "
       "WHERE l.milliseconds IS NOT NULL AND ra.circuit_id IS NOT NULL), ")

LAP_TIME_STATS_SQL = _L + """x AS (SELECT 1) SELECT race_id, driver_id, count(*) AS laps,
  count(milliseconds) AS timed_laps, min(milliseconds) AS best_ms, avg(milliseconds) AS mean_ms,
  CAST(median(milliseconds) AS DOUBLE) AS median_ms, stddev_samp(milliseconds) AS stddev_ms
FROM p_lap_times GROUP BY ALL"""
FASTEST_LAP_PER_RACE_SQL = _L + """x AS (SELECT 1) SELECT race_id, driver_id, lap, milliseconds FROM p_lap_times
WHERE milliseconds IS NOT NULL QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY race_id)"""
LAPS_LED_SQL = _L + """x AS (SELECT 1) SELECT ra.race_year, l.driver_id, count(*) AS laps_led,
  count(DISTINCT l.race_id) AS races_led FROM p_lap_times l JOIN p_races ra USING (race_id) WHERE l.position = 1
GROUP BY ALL"""
OVERTAKES_PER_RACE_SQL = _L + """x AS (SELECT 1) SELECT a.race_id, a.driver_id, count(*) AS steps,
  CAST(sum(greatest(b.position - a.position, 0)) AS BIGINT) AS places_gained,
  CAST(sum(greatest(a.position - b.position, 0)) AS BIGINT) AS places_lost
FROM p_lap_times a JOIN p_lap_times b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap = a.lap - 1
WHERE a.position IS NOT NULL AND b.position IS NOT NULL GROUP BY ALL"""
GAP_TO_LEADER_SQL = _L + """r AS (SELECT race_id, driver_id, lap,
  sum(CAST(milliseconds AS BIGINT)) OVER w AS s, count(milliseconds) OVER w AS c FROM p_lap_times WHERE lap >= 1
  WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS UNBOUNDED PRECEDING)),
e AS (SELECT race_id, driver_id, lap, CAST(s AS BIGINT) AS elapsed_ms FROM r WHERE c = lap)
SELECT *, min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS leader_ms,
  elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms FROM e"""
SAFETY_CAR_LAPS_SQL = _L + """t AS (SELECT * FROM p_lap_times WHERE milliseconds IS NOT NULL),
rm AS (SELECT race_id, CAST(median(milliseconds) AS DOUBLE) AS race_median_ms FROM t GROUP BY race_id),
lm AS (SELECT race_id, lap, count(*) AS cars, CAST(median(milliseconds) AS DOUBLE) AS lap_median_ms FROM t
       GROUP BY ALL)
SELECT lm.race_id, lm.lap, lm.cars, lm.lap_median_ms, rm.race_median_ms FROM lm JOIN rm USING (race_id)
WHERE lm.lap_median_ms > 1.2 * rm.race_median_ms"""
TOP_FASTEST_LAPS_PER_CIRCUIT_SQL = _L + _LC + """x AS (SELECT 1) SELECT * FROM (SELECT circuit_id, race_id,
  driver_id, lap, milliseconds, CAST(rank() OVER (PARTITION BY circuit_id ORDER BY milliseconds) AS INTEGER)
  AS lap_rank FROM lc) WHERE lap_rank <= 10"""
LAP_TIME_PERCENTILES_SQL = _L + _LC + """o AS (SELECT circuit_id, race_year, milliseconds,
  row_number() OVER (PARTITION BY circuit_id, race_year ORDER BY milliseconds) AS k,
  count(*) OVER (PARTITION BY circuit_id, race_year) AS n FROM lc)
SELECT circuit_id, race_year, any_value(n) AS n,
  min(milliseconds) FILTER (WHERE k = (n * 10 + 99) // 100) AS p10_ms,
  min(milliseconds) FILTER (WHERE k = (n * 50 + 99) // 100) AS p50_ms,
  min(milliseconds) FILTER (WHERE k = (n * 90 + 99) // 100) AS p90_ms FROM o GROUP BY ALL"""
RACE_TIME_RECONCILIATION_SQL = _L + _E + """lr AS (SELECT race_id, driver_id, count(*) AS lap_rows,
  CAST(coalesce(sum(milliseconds), 0) AS BIGINT) AS lap_sum_ms, count(*) FILTER (WHERE milliseconds IS NULL) AS u
  FROM p_lap_times GROUP BY ALL),
j AS (SELECT e.race_id, e.driver_id, e.milliseconds AS result_ms, e.laps AS result_laps,
  coalesce(lr.lap_rows, 0) AS lap_rows, coalesce(lr.lap_sum_ms, 0) AS lap_sum_ms, coalesce(lr.u, 0) AS u
  FROM ea e LEFT JOIN lr USING (race_id, driver_id) WHERE e.milliseconds IS NOT NULL AND e.laps IS NOT NULL)
SELECT race_id, driver_id, result_ms, result_laps, lap_rows, lap_sum_ms,
  CASE WHEN lap_rows <> result_laps THEN 'lap_count' WHEN u > 0 THEN 'missing_time'
       WHEN lap_sum_ms <> result_ms THEN 'time_mismatch' END AS issue FROM j
WHERE lap_rows <> result_laps OR u > 0 OR lap_sum_ms <> result_ms"""
LAP_TIME_TEXT_CHECK_SQL = _L + """p AS (SELECT *, CASE WHEN regexp_full_match(time, '[0-9]+:[0-5][0-9]\\.[0-9]{3}')
  THEN TRY_CAST(TRY_CAST(split_part(time, ':', 1) AS BIGINT) * 60000
       + CAST(split_part(split_part(time, ':', 2), '.', 1) AS BIGINT) * 1000
       + CAST(split_part(time, '.', 2) AS BIGINT) AS INTEGER) END AS parsed_ms FROM p_lap_times)
SELECT race_id, driver_id, lap, time, milliseconds, parsed_ms,
  CASE WHEN time IS NULL OR milliseconds IS NULL THEN 'missing' WHEN parsed_ms IS NULL THEN 'unparseable'
       WHEN parsed_ms <> milliseconds THEN 'mismatch' END AS issue FROM p
WHERE time IS NULL OR milliseconds IS NULL OR parsed_ms IS NULL OR parsed_ms <> milliseconds"""
FINAL_LAP_POSITION_CHECK_SQL = _L + _E + """ll AS (SELECT race_id, driver_id, lap AS last_lap,
  position AS lap_position FROM p_lap_times QUALIFY row_number() OVER (PARTITION BY race_id, driver_id
  ORDER BY lap DESC) = 1)
SELECT e.race_id, e.driver_id, e.position, ll.last_lap, ll.lap_position,
  CASE WHEN ll.last_lap IS NULL THEN 'no_laps' ELSE 'position_differs' END AS issue
FROM ea e LEFT JOIN ll USING (race_id, driver_id)
WHERE e.position IS NOT NULL AND (ll.last_lap IS NULL OR ll.lap_position IS DISTINCT FROM e.position)"""
LAP_CHART_SQL = _L + """l AS (SELECT * FROM p_lap_times WHERE lap >= 1),
g AS (SELECT race_id, driver_id, last_lap, unnest(range(1, last_lap + 1)) AS i
      FROM (SELECT race_id, driver_id, max(lap) AS last_lap FROM l GROUP BY ALL))
SELECT g.race_id, g.driver_id, g.last_lap, list(l.position ORDER BY g.i) AS positions
FROM g LEFT JOIN l ON l.race_id = g.race_id AND l.driver_id = g.driver_id AND l.lap = g.i GROUP BY ALL"""


def last_laps(laps: DataFrame) -> DataFrame:
    """The last of ``laps`` per race and driver, with its position and time."""
    last = pick_one(laps.select("race_id", "driver_id", "lap", "position", "milliseconds"),
                    ["race_id", "driver_id"], [("lap", True)])
    return last.select("race_id", "driver_id", F.col("lap").alias("last_lap"), "position", "milliseconds")


def record_laps(laps: DataFrame) -> DataFrame:
    """Each of ``laps`` whose time is the best of its lap and beats every earlier lap of the race."""
    laps = laps.filter(F.col("milliseconds").isNotNull())
    best = laps.groupBy("race_id", "lap").agg(F.min("milliseconds").alias("_best"))
    before = Window.partitionBy("race_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    best = best.withColumn("prev_best_ms", F.min("_best").over(before))
    records = best.filter(F.col("prev_best_ms").isNull() | (F.col("_best") < F.col("prev_best_ms")))
    return (laps.join(records, ["race_id", "lap"]).filter(F.col("milliseconds") == F.col("_best"))
            .select("race_id", "lap", "driver_id", "milliseconds", "prev_best_ms"))


def latest_lap_positions(proc: Processed) -> DataFrame:
    """Batch form of the live board: latest lap, its position and time per race and driver."""
    return last_laps(_laps(proc))


def fastest_lap_records(proc: Processed) -> DataFrame:
    """Batch form of the record feed: each lap whose best time beats every earlier lap of the race."""
    return record_laps(_laps(proc))


LATEST_LAP_POSITIONS_SQL = _L + """x AS (SELECT 1) SELECT race_id, driver_id, lap AS last_lap, position, milliseconds
FROM p_lap_times QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lap DESC) = 1"""
FASTEST_LAP_RECORDS_SQL = _L + """b AS (SELECT race_id, lap, min(milliseconds) AS best FROM p_lap_times
  WHERE milliseconds IS NOT NULL GROUP BY ALL),
p AS (SELECT *, min(best) OVER (PARTITION BY race_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  AS prev_best_ms FROM b)
SELECT l.race_id, l.lap, l.driver_id, l.milliseconds, p.prev_best_ms FROM p_lap_times l JOIN p USING (race_id, lap)
WHERE l.milliseconds = p.best AND (p.prev_best_ms IS NULL OR p.best < p.prev_best_ms)"""

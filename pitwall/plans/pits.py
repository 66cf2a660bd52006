"""Pit-stop analytics: stop summaries, team stop times, stints and tyre wear."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.conform import pick_one
from pitwall.operators.stats import median, ols
from pitwall.plans.processed import PROCESSED_LAYER_SQL, Processed

def pit_stop_summary(proc: Processed) -> DataFrame:
    """Stops, total and fastest stationary time and the last stop's lap per race and driver."""
    return proc.fact("pit_stops").groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"), F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"), F.max("lap").alias("last_stop_lap"))


def team_pit_performance(proc: Processed) -> DataFrame:
    """Stops and their median and mean stationary time per season and constructor."""
    entries = pick_one(proc.fact("results"), ["race_id", "driver_id"],
                       [("file_date", True), ("result_id", False)]).select("race_id", "driver_id", "constructor_id")
    races = proc.dimension("races").select("race_id", "race_year")
    stops = proc.fact("pit_stops").filter(F.col("milliseconds").isNotNull()).join(entries, ["race_id", "driver_id"]).join(races, "race_id")
    return stops.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("stops"), median("milliseconds").alias("median_ms"),
        F.avg("milliseconds").alias("mean_ms"))


def stint_laps(proc: Processed) -> tuple[DataFrame, DataFrame]:
    """(stints, lap rows tagged with their stint).

    A stint ends on a pit lap: with pit laps p1 < ... < pk inside the race
    (1 <= p <= last_lap - 1), stint j covers p(j-1)+1 .. pj and the last stint
    runs to the final lap.  Lap rows learn their stint from a running count of
    pit laps in lap order, so no lap is ever paired with every stop.
    """
    laps = proc.fact("lap_times").select("race_id", "driver_id", "lap", "milliseconds")
    last = laps.groupBy("race_id", "driver_id").agg(F.max("lap").alias("race_last_lap"))
    pit_laps = (proc.fact("pit_stops").select("race_id", "driver_id", "lap").distinct()
                .join(last, ["race_id", "driver_id"])
                .filter((F.col("lap") >= 1) & (F.col("lap") <= F.col("race_last_lap") - 1)))
    order = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    ends = pit_laps.select("race_id", "driver_id", F.col("lap").alias("last_lap"),
                           F.row_number().over(order).cast("int").alias("stint_no"))
    final = (pit_laps.groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("k"))
             .join(last, ["race_id", "driver_id"], "right")
             .select("race_id", "driver_id", (F.coalesce("k", F.lit(0)) + 1).cast("int").alias("stint_no"),
                     F.col("race_last_lap").alias("last_lap")))
    bounds = ends.unionByName(final)
    prev_end = Window.partitionBy("race_id", "driver_id").orderBy("stint_no")
    stints = bounds.withColumn("first_lap", (F.coalesce(F.lag("last_lap").over(prev_end), F.lit(0)) + 1).cast("int"))
    stints = stints.withColumn("ends_on_pit", F.col("stint_no") <= F.max("stint_no").over(
        Window.partitionBy("race_id", "driver_id")) - 1)
    markers = pit_laps.select("race_id", "driver_id", "lap", F.lit(1).alias("_pit"), F.lit(None).cast("int")
                              .alias("milliseconds"))
    rows = laps.select("race_id", "driver_id", "lap", F.lit(0).alias("_pit"), "milliseconds").unionByName(markers)
    before = Window.partitionBy("race_id", "driver_id").orderBy("lap", "_pit").rowsBetween(Window.unboundedPreceding, -1)
    tagged = (rows.withColumn("stint_no", (F.coalesce(F.sum("_pit").over(before), F.lit(0)) + 1).cast("int"))
              .filter(F.col("_pit") == 0).drop("_pit"))
    return stints, tagged


def stints(proc: Processed) -> DataFrame:
    """Each driver's race split into stints between pit stops."""
    stint_rows, tagged = stint_laps(proc)
    per = tagged.groupBy("race_id", "driver_id", "stint_no").agg(F.count(F.lit(1)).alias("laps"),
                                                                 F.avg("milliseconds").alias("mean_ms"))
    return (stint_rows.join(per, ["race_id", "driver_id", "stint_no"], "left")
            .withColumn("laps", F.coalesce("laps", F.lit(0)).cast("bigint"))
            .select("race_id", "driver_id", "stint_no", "first_lap", "last_lap", "laps", "mean_ms"))


def tyre_degradation(proc: Processed) -> DataFrame:
    """Least-squares slope of lap time on lap number within each stint."""
    stint_rows, tagged = stint_laps(proc)
    fitted = (tagged.join(stint_rows, ["race_id", "driver_id", "stint_no"])
              .filter(F.col("milliseconds").isNotNull() & (F.col("lap") != 1)
                      & ~((F.col("stint_no") > 1) & (F.col("lap") == F.col("first_lap")))
                      & ~(F.col("ends_on_pit") & (F.col("lap") == F.col("last_lap")))))
    slope, intercept = ols("milliseconds", "lap")
    fit = fitted.groupBy("race_id", "driver_id", "stint_no").agg(
        F.count(F.lit(1)).alias("n"), slope.alias("slope_ms_per_lap"), intercept.alias("intercept_ms"))
    return (stint_rows.select("race_id", "driver_id", "stint_no").join(fit, ["race_id", "driver_id", "stint_no"], "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
            .select("race_id", "driver_id", "stint_no", "n", "slope_ms_per_lap", "intercept_ms"))


def pit_loss_by_circuit(proc: Processed) -> DataFrame:
    """Typical time lost on a pit-stop lap against the driver's median lap, per circuit."""
    laps = proc.fact("lap_times").filter(F.col("milliseconds").isNotNull()).select("race_id", "driver_id", "lap", "milliseconds")
    normal = laps.groupBy("race_id", "driver_id").agg(median("milliseconds").alias("_median"))
    stop_laps = proc.fact("pit_stops").select("race_id", "driver_id", "lap").distinct()
    races = proc.dimension("races").filter(F.col("circuit_id").isNotNull()).select("race_id", "circuit_id")
    loss = (stop_laps.join(laps, ["race_id", "driver_id", "lap"]).join(normal, ["race_id", "driver_id"])
            .join(races, "race_id").withColumn("loss_ms", F.col("milliseconds") - F.col("_median")))
    return loss.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("stop_laps"), median("loss_ms").alias("median_loss_ms"))


def undercut_success(proc: Processed, window_laps: int = 5, close_ms: int = 3000) -> DataFrame:
    """Undercut attempts and whether they worked.

    An attempt is a stop by a car running directly behind a rival (one place,
    within ``close_ms`` of elapsed race time on the lap before the stop) when
    the rival stops later, within ``window_laps`` laps.  It succeeds when, on
    the lap after the rival's stop, the attacker runs ahead.

    A race's laps lie together, so the car one place ahead on each lap is found
    there, and only close pairs meet the stops.
    """
    from pitwall.plans.laps import running_order
    running = running_order(proc)
    stops = proc.fact("pit_stops").select("race_id", "driver_id", "lap").distinct()
    places = Window.partitionBy("race_id", "lap").orderBy("position").rangeBetween(-1, -1)
    ahead = F.collect_list(F.struct(F.col("driver_id").alias("rival_id"), F.col("elapsed_ms").alias("_b_ms"))).over(places)
    before = (running.filter(F.col("position").isNotNull() & F.col("elapsed_ms").isNotNull()).withColumn("_ahead", ahead)
              .select("race_id", "driver_id", (F.col("lap") + 1).alias("pit_lap"), F.col("position").alias("position_before"),
                      F.col("elapsed_ms").alias("_a_ms"), F.explode("_ahead").alias("_rival")))
    close = (before.select("race_id", "driver_id", "pit_lap", "position_before", "_rival.rival_id",
                           (F.col("_a_ms") - F.col("_rival._b_ms")).alias("gap_before_ms"))
             .filter(F.col("gap_before_ms").between(0, close_ms)))
    pairs = stops.withColumnRenamed("lap", "pit_lap").join(close, ["race_id", "driver_id", "pit_lap"])
    rival_stops = stops.select("race_id", F.col("driver_id").alias("rival_id"), F.col("lap").alias("rival_pit_lap"))
    answered = pairs.join(rival_stops, ["race_id", "rival_id"]).filter(
        (F.col("rival_pit_lap") > F.col("pit_lap")) & (F.col("rival_pit_lap") <= F.col("pit_lap") + window_laps))
    answered = pick_one(answered.select("race_id", "driver_id", "rival_id", "pit_lap", "rival_pit_lap",
                                        "position_before", "gap_before_ms"),
                        ["race_id", "driver_id", "pit_lap", "rival_id"], [("rival_pit_lap", False)])
    # Both cars are looked up in one map of a lap's positions.
    laps_after = (running.select("race_id", (F.col("lap") - 1).alias("rival_pit_lap"), "driver_id", "position")
                  .groupBy("race_id", "rival_pit_lap")
                  .agg(F.map_from_entries(F.collect_list(F.struct("driver_id", "position"))).alias("_after")))
    judged = (answered.join(laps_after, ["race_id", "rival_pit_lap"])
              .filter(F.map_contains_key("_after", F.col("driver_id")) & F.map_contains_key("_after", F.col("rival_id")))
              .withColumn("position_after", F.col("_after")[F.col("driver_id")])
              .withColumn("rival_position_after", F.col("_after")[F.col("rival_id")]))
    return judged.withColumn("success", F.col("position_after") < F.col("rival_position_after")).select(
        "race_id", "driver_id", "rival_id", "pit_lap", "rival_pit_lap", "gap_before_ms", "position_before",
        "position_after", "rival_position_after", "success")


CLUSTER_NAMES = ["routine", "slow", "suspended"]   # clusters in increasing stationary time


def stop_times(proc: Processed) -> DataFrame:
    """How many ``stops`` of each season took each stationary time."""
    races = proc.dimension("races").select("race_id", "race_year")
    return (proc.fact("pit_stops").filter(F.col("milliseconds") > 0).join(races, "race_id")
            .groupBy("race_year", "milliseconds").agg(F.count(F.lit(1)).alias("stops")))


def pit_duration_clusters(proc: Processed, seed: int = 7) -> DataFrame:
    """Stops clustered by stationary time into routine, slow and suspended-race stops, per season.

    One k-means model (k = 3) is fitted on log stationary time over all stops
    (distributed training), clusters are named by increasing centre, and each
    season reports its stops per cluster with their spread.  Stops of one season
    that took equally long are one row, weighted by their number.
    """
    times = stop_times(proc).withColumn("log_ms", F.log(F.col("milliseconds").cast("double")))
    features = VectorAssembler(inputCols=["log_ms"], outputCol="features").transform(times)
    model = KMeans(k=len(CLUSTER_NAMES), seed=seed, featuresCol="features", predictionCol="cluster_id",
                   weightCol="stops").fit(features)
    centres = sorted((float(c[0]), i) for i, c in enumerate(model.clusterCenters()))
    names = F.create_map(*[x for rank, (_, i) in enumerate(centres)
                           for x in (F.lit(i), F.lit(CLUSTER_NAMES[rank]))])
    labelled = model.transform(features).withColumn("cluster", names[F.col("cluster_id")])
    return labelled.groupBy("race_year", "cluster").agg(
        F.sum("stops").alias("stops"), F.min("milliseconds").alias("min_ms"),
        median("milliseconds", "stops").alias("median_ms"), F.max("milliseconds").alias("max_ms"))


# --- the same results stated in SQL (DuckDB), for the tests -----------------

_P = f"WITH {PROCESSED_LAYER_SQL}, "
PIT_STOP_SUMMARY_SQL = _P + """x AS (SELECT 1) SELECT race_id, driver_id, count(*) AS stops,
  CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS fastest_ms, max(lap) AS last_stop_lap
FROM p_pit_stops GROUP BY ALL"""
TEAM_PIT_PERFORMANCE_SQL = _P + """ea AS (SELECT * FROM p_results QUALIFY row_number() OVER (PARTITION BY race_id,
  driver_id ORDER BY file_date DESC, result_id ASC) = 1)
SELECT ra.race_year, e.constructor_id, count(*) AS stops, CAST(median(s.milliseconds) AS DOUBLE) AS median_ms,
  avg(s.milliseconds) AS mean_ms
FROM p_pit_stops s JOIN ea e USING (race_id, driver_id) JOIN p_races ra USING (race_id)
WHERE s.milliseconds IS NOT NULL GROUP BY ALL"""
_STINTS = """ll AS (SELECT race_id, driver_id, max(lap) AS last FROM p_lap_times GROUP BY ALL),
pl AS (SELECT DISTINCT s.race_id, s.driver_id, s.lap FROM p_pit_stops s JOIN ll USING (race_id, driver_id)
       WHERE s.lap >= 1 AND s.lap <= ll.last - 1),
b AS (SELECT race_id, driver_id, lap AS last_lap FROM pl
      UNION ALL SELECT race_id, driver_id, last FROM ll),
st AS (SELECT race_id, driver_id, CAST(row_number() OVER w AS INTEGER) AS stint_no,
       CAST(coalesce(lag(last_lap) OVER w, 0) + 1 AS INTEGER) AS first_lap, last_lap,
       row_number() OVER w < count(*) OVER (PARTITION BY race_id, driver_id) AS ends_on_pit
       FROM b WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY last_lap)),
tl AS (SELECT st.*, l.lap, l.milliseconds FROM st JOIN p_lap_times l USING (race_id, driver_id)
       WHERE l.lap BETWEEN st.first_lap AND st.last_lap)"""
STINTS_SQL = _P + _STINTS + """ SELECT st.race_id, st.driver_id, st.stint_no, st.first_lap, st.last_lap,
  count(tl.lap) AS laps, avg(tl.milliseconds) AS mean_ms FROM st LEFT JOIN tl USING (race_id, driver_id, stint_no)
GROUP BY st.race_id, st.driver_id, st.stint_no, st.first_lap, st.last_lap"""
TYRE_DEGRADATION_SQL = _P + _STINTS + """, f AS (SELECT * FROM tl WHERE milliseconds IS NOT NULL AND lap <> 1
  AND NOT (stint_no > 1 AND lap = first_lap) AND NOT (ends_on_pit AND lap = last_lap))
SELECT st.race_id, st.driver_id, st.stint_no, count(f.lap) AS n,
  CASE WHEN count(f.lap) >= 3 THEN regr_slope(f.milliseconds, f.lap) END AS slope_ms_per_lap,
  CASE WHEN count(f.lap) >= 3 THEN regr_intercept(f.milliseconds, f.lap) END AS intercept_ms
FROM st LEFT JOIN f USING (race_id, driver_id, stint_no) GROUP BY st.race_id, st.driver_id, st.stint_no"""
PIT_LOSS_BY_CIRCUIT_SQL = _P + """t AS (SELECT * FROM p_lap_times WHERE milliseconds IS NOT NULL),
m AS (SELECT race_id, driver_id, median(milliseconds) AS med FROM t GROUP BY ALL),
s AS (SELECT DISTINCT race_id, driver_id, lap FROM p_pit_stops),
x AS (SELECT ra.circuit_id, t.milliseconds - m.med AS loss FROM s JOIN t USING (race_id, driver_id, lap)
      JOIN m USING (race_id, driver_id) JOIN p_races ra USING (race_id) WHERE ra.circuit_id IS NOT NULL)
SELECT circuit_id, count(*) AS stop_laps, CAST(median(loss) AS DOUBLE) AS median_loss_ms FROM x GROUP BY ALL"""

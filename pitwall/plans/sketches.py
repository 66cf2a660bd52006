"""Approximate summaries, heavy hitters, sampling and robust outliers over lap data.

The approximate jobs use Spark's mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna for quantiles), whose size per group is fixed by the
accuracy, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.sampling import stratified_sample
from pitwall.operators.stats import median
from pitwall.plans.processed import PROCESSED_LAYER_SQL, Processed


def _laps_at_circuits(proc: Processed) -> DataFrame:
    races = proc.dimension("races").filter(F.col("circuit_id").isNotNull()).select("race_id", "circuit_id")
    return proc.fact("lap_times").join(races, "race_id")


def approx_distinct_drivers_per_circuit(proc: Processed, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct drivers with a lap at each circuit (HLL++, ``rsd`` relative error)."""
    return _laps_at_circuits(proc).groupBy("circuit_id").agg(
        F.approx_count_distinct("driver_id", rsd).alias("approx_drivers"))


def approx_lap_time_quantiles(proc: Processed, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit; rank error at most n / accuracy."""
    laps = _laps_at_circuits(proc).filter(F.col("milliseconds").isNotNull())
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return laps.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "circuit_id", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"))


def heavy_hitter_drivers_by_laps(proc: Processed, threshold: float = 0.01) -> DataFrame:
    """Drivers holding at least ``threshold`` of all lap rows, with their lap counts.

    Counts are exact: a grouped count is combined on the map side, so it costs
    one small shuffle whatever the skew.  The total is the sum of these counts.
    """
    counts = proc.fact("lap_times").groupBy("driver_id").agg(F.count(F.lit(1)).alias("approx_laps")).checkpoint()
    total = counts.agg(F.sum("approx_laps")).first()[0] or 0
    return (counts.filter(F.col("approx_laps") >= F.lit(threshold * total))
            .select("driver_id", "approx_laps", (F.col("approx_laps") / F.lit(float(total))).alias("share")))


def stratified_lap_sample(proc: Processed, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """ceil(fraction * m) random laps from each race of m laps, repeatable by ``seed``."""
    laps = proc.fact("lap_times").select("race_id", "driver_id", "lap", "position", "time", "milliseconds")
    return stratified_sample(laps, ["race_id"], ["race_id", "driver_id", "lap"], fraction, seed)


def lap_time_outliers(proc: Processed, cutoff: float = 5.0) -> DataFrame:
    """Laps far from the race's median lap time, scored by the median absolute deviation."""
    laps = proc.fact("lap_times").filter(F.col("milliseconds").isNotNull()).select(
        "race_id", "driver_id", "lap", "milliseconds")
    centre = laps.groupBy("race_id").agg(median("milliseconds").alias("race_median_ms"))
    dev = laps.join(centre, "race_id").withColumn("_dev", F.abs(F.col("milliseconds") - F.col("race_median_ms")))
    spread = dev.groupBy("race_id").agg(median("_dev").alias("mad_ms"))
    scored = dev.join(spread, "race_id").filter(F.col("mad_ms") > 0).withColumn(
        "score", F.col("_dev") / F.col("mad_ms"))
    return scored.filter(F.col("score") > cutoff).select("race_id", "driver_id", "lap", "milliseconds",
                                                         "race_median_ms", "mad_ms", "score")


# --- the same results stated in SQL (DuckDB), for the tests -----------------

LAP_TIME_OUTLIERS_SQL = f"WITH {PROCESSED_LAYER_SQL}, " + """t AS (SELECT race_id, driver_id, lap, milliseconds
  FROM p_lap_times WHERE milliseconds IS NOT NULL),
m AS (SELECT race_id, CAST(median(milliseconds) AS DOUBLE) AS race_median_ms FROM t GROUP BY race_id),
d AS (SELECT t.*, m.race_median_ms, abs(t.milliseconds - m.race_median_ms) AS dev FROM t JOIN m USING (race_id)),
s AS (SELECT race_id, CAST(median(dev) AS DOUBLE) AS mad_ms FROM d GROUP BY race_id)
SELECT d.race_id, d.driver_id, d.lap, d.milliseconds, d.race_median_ms, s.mad_ms, d.dev / s.mad_ms AS score
FROM d JOIN s USING (race_id) WHERE s.mad_ms > 0 AND d.dev / s.mad_ms > 5"""

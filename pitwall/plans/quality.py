"""Data quality and audit jobs: what the loads rejected, dropped or could not link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import validate
from pitwall.operators.ranking import conditional_count
from pitwall.plans.processed import PROCESSED_LAYER_SQL, Processed
from pitwall.sources.landing import Landing
from pitwall.sources.schemas import FEEDS


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quarantine_report(landing: Landing) -> DataFrame:
    """Rows set aside per (feed, file_date, reason), over every batch of every feed."""
    return _union([validate.quarantine_counts(landing.feed(name), feed) for name, feed in FEEDS.items()])


def results_quality_report(landing: Landing) -> DataFrame:
    """Per results batch: rows, null keys, repeats, pairs dropped by the lowest-id rule,
    and rows pointing at races, drivers or teams missing from the same batch."""
    feed = FEEDS["results"]
    raw = landing.feed("results")
    keyed = F.col("resultId").isNotNull() & F.col("raceId").isNotNull() & F.col("driverId").isNotNull()
    totals = raw.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows"),
                                         conditional_count(~keyed).alias("null_key_rows"),
                                         conditional_count(keyed).alias("_keyed"))
    distinct = raw.filter(keyed).dropDuplicates()

    def ids(name: str, col: str) -> DataFrame:
        return (landing.feed(name).select("file_date", F.col(col).alias(f"_{col}")).distinct()
                .withColumn(f"_known_{col}", F.lit(True)))

    linked = distinct
    for name, col in (("races", "raceId"), ("drivers", "driverId"), ("constructors", "constructorId")):
        ref = ids(name, col)
        linked = linked.join(ref, (linked["file_date"] == ref["file_date"]) & (linked[col] == ref[f"_{col}"]),
                             "left").drop(ref["file_date"]).drop(f"_{col}")
    per_batch = linked.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.countDistinct("raceId", "driverId").alias("_pairs"),
        conditional_count(F.col("_known_raceId").isNull()).alias("unknown_race"),
        conditional_count(F.col("_known_driverId").isNull()).alias("unknown_driver"),
        conditional_count(F.col("_known_constructorId").isNull()).alias("unknown_constructor"))
    out = totals.join(per_batch, "file_date", "left").fillna(0)
    return out.select("file_date", "rows", "null_key_rows",
                      (F.col("_keyed") - F.col("_distinct")).alias("repeated_rows"),
                      (F.col("_distinct") - F.col("_pairs")).alias("dropped_pairs"),
                      "unknown_race", "unknown_driver", "unknown_constructor")


def orphan_results(proc: Processed) -> DataFrame:
    """Current results the presentation joins drop, with the first missing link."""
    results = proc.fact("results").select("result_id", "race_id", "driver_id", "constructor_id")
    races = proc.dimension("races").select("race_id", "circuit_id", F.lit(True).alias("_race"))
    circuits = proc.dimension("circuits").select("circuit_id", F.lit(True).alias("_circuit"))
    drivers = proc.dimension("drivers").select("driver_id", F.lit(True).alias("_driver"))
    teams = proc.dimension("constructors").select("constructor_id", F.lit(True).alias("_team"))
    linked = (results.join(races, "race_id", "left").join(circuits, "circuit_id", "left")
              .join(drivers, "driver_id", "left").join(teams, "constructor_id", "left"))
    reason = (F.when(F.col("_race").isNull(), "unknown_race").when(F.col("_circuit").isNull(), "unknown_circuit")
              .when(F.col("_driver").isNull(), "unknown_driver").when(F.col("_team").isNull(), "unknown_constructor"))
    return (linked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("result_id", "race_id", "driver_id", "constructor_id", "reason"))


# --- the same results stated in SQL (DuckDB), for the tests -----------------

def _quarantine_sql(name: str) -> str:
    feed = FEEDS[name]
    null = " OR ".join(f"{c} IS NULL" for c in feed.id_cols)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in feed.id_cols)
    if feed.kind == "dimension":
        (key,) = feed.id_cols
        rejected = (f"SELECT file_date, count(*) - count(DISTINCT {key}) AS n FROM (SELECT DISTINCT * FROM {name} "
                    f"WHERE {not_null}) GROUP BY file_date")
        reason = "repeated_id"
    else:
        conflict = ", ".join(feed.conflict_cols)
        base = f"(SELECT DISTINCT * FROM {name} WHERE {not_null})"
        if name == "results":
            base = (f"(SELECT * FROM {base} QUALIFY resultId = min(resultId) OVER "
                    f"(PARTITION BY file_date, raceId, driverId))")
        rejected = (f"SELECT file_date, sum(c) AS n FROM (SELECT file_date, count(*) AS c FROM {base} "
                    f"GROUP BY file_date, {conflict} HAVING count(*) > 1) GROUP BY file_date")
        reason = "conflicting_key"
    return (f"SELECT '{name}' AS feed, file_date, 'null_key' AS reason, count(*) AS quarantined_rows "
            f"FROM (SELECT DISTINCT * FROM {name}) WHERE {null} GROUP BY file_date UNION ALL SELECT '{name}', file_date, '{reason}', "
            f"CAST(n AS BIGINT) FROM ({rejected}) WHERE n > 0")


QUARANTINE_REPORT_SQL = " UNION ALL ".join(_quarantine_sql(n) for n in FEEDS)

RESULTS_QUALITY_REPORT_SQL = """WITH d AS (SELECT DISTINCT * FROM results
    WHERE resultId IS NOT NULL AND raceId IS NOT NULL AND driverId IS NOT NULL),
t AS (SELECT file_date, count(*) AS rows,
    count(*) FILTER (WHERE resultId IS NULL OR raceId IS NULL OR driverId IS NULL) AS null_key_rows,
    count(*) FILTER (WHERE NOT (resultId IS NULL OR raceId IS NULL OR driverId IS NULL)) AS keyed
    FROM results GROUP BY file_date),
p AS (SELECT file_date, count(*) AS dn, count(DISTINCT (raceId, driverId)) AS pairs,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM races r WHERE r.file_date = d.file_date AND r.raceId = d.raceId))
      AS unknown_race,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM drivers r WHERE r.file_date = d.file_date
      AND r.driverId = d.driverId)) AS unknown_driver,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM constructors r WHERE r.file_date = d.file_date
      AND r.constructorId = d.constructorId)) AS unknown_constructor
    FROM d GROUP BY file_date)
SELECT t.file_date, t.rows, t.null_key_rows, CAST(t.keyed - coalesce(p.dn, 0) AS BIGINT) AS repeated_rows,
  CAST(coalesce(p.dn - p.pairs, 0) AS BIGINT) AS dropped_pairs, coalesce(p.unknown_race, 0) AS unknown_race,
  coalesce(p.unknown_driver, 0) AS unknown_driver, coalesce(p.unknown_constructor, 0) AS unknown_constructor
FROM t LEFT JOIN p USING (file_date)"""

ORPHAN_RESULTS_SQL = f"WITH {PROCESSED_LAYER_SQL} " + """SELECT r.result_id, r.race_id, r.driver_id,
  r.constructor_id, CASE WHEN ra.race_id IS NULL THEN 'unknown_race' WHEN c.circuit_id IS NULL THEN 'unknown_circuit'
  WHEN d.driver_id IS NULL THEN 'unknown_driver' ELSE 'unknown_constructor' END AS reason
FROM p_results r LEFT JOIN p_races ra ON r.race_id = ra.race_id LEFT JOIN p_circuits c ON ra.circuit_id = c.circuit_id
LEFT JOIN p_drivers d ON r.driver_id = d.driver_id LEFT JOIN p_constructors t ON r.constructor_id = t.constructor_id
WHERE ra.race_id IS NULL OR c.circuit_id IS NULL OR d.driver_id IS NULL OR t.constructor_id IS NULL"""

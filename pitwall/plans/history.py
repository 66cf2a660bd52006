"""Change history: per-batch change feeds, snapshot diffs, versioned dimensions,
standings as of an earlier batch and season champions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans import presentation as pres
from pitwall.plans.processed import PROCESSED_LAYER_SQL, Processed
from pitwall.sources.landing import Landing
from pitwall.sources.schemas import DIMENSIONS, FEEDS


def _differs(cols: list[str], left: str, right: str) -> Column:
    return reduce(lambda a, b: a | b, [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def batch_changes(proc: Processed) -> DataFrame:
    """What each results batch inserted, changed or rewrote unchanged.

    The stored row a batch row is compared with is the same key's row from the
    latest earlier batch that loaded it.
    """
    feed = FEEDS["results"]
    rows = proc.fact_batches("results")
    keys = list(feed.merge_keys)
    values = [c for c in rows.columns if c not in keys + ["file_date"]]
    history = Window.partitionBy(*keys).orderBy("file_date")
    prev = rows.withColumn("_prev", F.lag(F.struct(*values)).over(history))
    changed = reduce(lambda a, b: a | b, [~F.col(f"_prev.{c}").eqNullSafe(F.col(c)) for c in values])
    change = F.when(F.col("_prev").isNull(), "insert").when(changed, "update").otherwise("same")
    return prev.select("file_date", "result_id", "race_id", change.alias("change"),
                       F.col("_prev.position").alias("old_position"), F.col("position").alias("new_position"),
                       F.col("_prev.points").alias("old_points"), F.col("points").alias("new_points"))


def _batch_order(proc: Processed, name: str) -> DataFrame:
    """(file_date, previous file_date, snapshot index) of a feed's batches; one row per batch."""
    batches = proc.landing.batches(name)
    rows = [(d, batches[i - 1] if i else None, i) for i, d in enumerate(batches)]
    return proc.landing.spark.createDataFrame(rows, "file_date string, prev_date string, idx int")


def dimension_snapshot_diff(proc: Processed) -> DataFrame:
    """Ids added, removed or changed between consecutive snapshots of each dimension."""
    frames = []
    for name in DIMENSIONS:
        feed = FEEDS[name]
        (key,) = feed.merge_keys
        snaps = proc.dimension_snapshots(name)
        values = [c for c in feed.processed_columns if c != key]
        order = _batch_order(proc, name).filter(F.col("prev_date").isNotNull())
        later = snaps.join(order, "file_date").alias("n")
        earlier = snaps.join(order.select(F.col("file_date").alias("_later"), F.col("prev_date").alias("file_date")),
                             "file_date").alias("o")
        pairs = later.join(earlier, (F.col("n.file_date") == F.col("o._later")) & (F.col(f"n.{key}") == F.col(f"o.{key}")),
                           "full_outer")
        change = (F.when(F.col(f"o.{key}").isNull(), "added").when(F.col(f"n.{key}").isNull(), "removed")
                  .when(_differs(values, "n", "o"), "changed"))
        frames.append(pairs.select(F.lit(name).alias("table_name"),
                                   F.coalesce(F.col("n.file_date"), F.col("o._later")).alias("file_date"),
                                   F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}")).alias("id"), change.alias("change"))
                      .filter(F.col("change").isNotNull()))
    return reduce(DataFrame.unionByName, frames)


def driver_history_versions(proc: Processed) -> DataFrame:
    """Versioned drivers: each run of consecutive snapshots with unchanged attributes."""
    attrs = ["driver_ref", "number", "code", "name", "dob", "nationality"]
    order = _batch_order(proc, "drivers")
    snaps = proc.dimension_snapshots("drivers").join(order.select("file_date", "idx"), "file_date")
    w = Window.partitionBy("driver_id").orderBy("idx")
    prev = F.lag(F.struct("idx", F.struct(*attrs).alias("a"))).over(w)
    snaps = snaps.withColumn("_prev", prev).withColumn(
        "_new", (F.col("_prev").isNull() | (F.col("_prev.idx") != F.col("idx") - 1)
                 | ~F.col("_prev.a").eqNullSafe(F.struct(*attrs))).cast("int"))
    snaps = snaps.withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = snaps.groupBy("driver_id", "_version").agg(
        F.min("idx").alias("_from"), F.max("idx").alias("_to"), F.first(F.struct(*attrs)).alias("_a"))
    dates = order.select("idx", "file_date")
    out = (versions.join(dates.withColumnRenamed("idx", "_from").withColumnRenamed("file_date", "valid_from"), "_from")
           .withColumn("_next", F.col("_to") + 1)
           .join(dates.withColumnRenamed("idx", "_next").withColumnRenamed("file_date", "valid_to"), "_next", "left"))
    return out.select("driver_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                      *[F.col(f"_a.{c}").alias(c) for c in attrs])


def standings_as_of_batch(landing: Landing, as_of: str = "2021-03-28") -> DataFrame:
    """Driver standings as they stood after ``as_of``, ignoring later batches."""
    past = Landing(landing.spark, landing.root, landing.layout, as_of=as_of)
    return pres.driver_standings(pres.race_results(Processed(past)))


def season_champions(proc: Processed) -> DataFrame:
    """Rank-one entries of the driver and constructor standings, per season."""
    rr = pres.race_results(proc)
    drivers = pres.driver_standings(rr).filter(F.col("rank") == 1).select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"),
        F.col("driver_nationality").alias("nationality"), "total_points", "wins")
    teams = pres.constructor_standings(rr).filter(F.col("rank") == 1).select(
        "race_year", F.lit("constructor").alias("kind"), F.col("team").alias("name"),
        F.lit(None).cast("string").alias("nationality"), "total_points", "wins")
    return drivers.unionByName(teams)


# --- the same results stated in SQL (DuckDB), for the tests -----------------

_RESULT_VALUES = [v for k, v in FEEDS["results"].renames.items() if v not in ("result_id", "race_id")]
BATCH_CHANGES_SQL = f"WITH {PROCESSED_LAYER_SQL}, " + """h AS (SELECT *, lag(struct_pack(""" + ", ".join(
    f"{c} := {c}" for c in _RESULT_VALUES) + """)) OVER (PARTITION BY result_id, race_id ORDER BY file_date) AS prev
  FROM pb_results)
SELECT file_date, result_id, race_id, CASE WHEN prev IS NULL THEN 'insert' WHEN """ + " OR ".join(
    f"prev.{c} IS DISTINCT FROM {c}" for c in _RESULT_VALUES) + """ THEN 'update' ELSE 'same' END AS change,
  prev.position AS old_position, position AS new_position, prev.points AS old_points, points AS new_points FROM h"""

SEASON_CHAMPIONS_SQL = f"WITH {pres.PRESENTATION_SQL} " + """SELECT race_year, 'driver' AS kind, driver_name AS name,
  driver_nationality AS nationality, total_points, wins FROM driver_standings WHERE rank = 1
UNION ALL SELECT race_year, 'constructor', team, CAST(NULL AS VARCHAR), total_points, wins
FROM constructor_standings WHERE rank = 1"""

# Driver standings after the 2021-03-28 batch, later batches ignored.
STANDINGS_AS_OF_BATCH_SQL = f"WITH {pres.presentation_sql_as_of('2021-03-28')} SELECT * FROM driver_standings"


def _snapshot_diff_sql(name: str) -> str:
    feed = FEEDS[name]
    (raw_key,) = feed.id_cols
    (key,) = feed.merge_keys
    cols = [f.name for f in feed.schema.fields]
    tie = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    derived = {"race_timestamp": "try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S')",
               "full_name": "name.forename || ' ' || name.surname"}
    values = [(derived.get(src, src), dst) for src, dst in feed.renames.items() if dst != key]
    select = ", ".join(f"{expr} AS {dst}" for expr, dst in values)
    differs = " OR ".join(f"n.{dst} IS DISTINCT FROM o.{dst}" for _, dst in values)
    return f"""SELECT '{name}' AS table_name, coalesce(n.file_date, o.next_date) AS file_date,
  coalesce(n.id, o.id) AS id, CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
  ELSE 'changed' END AS change
FROM (SELECT {raw_key} AS id, file_date, {select} FROM (SELECT * FROM (SELECT DISTINCT * FROM {name}
        WHERE {raw_key} IS NOT NULL) QUALIFY row_number() OVER (PARTITION BY file_date, {raw_key}
        ORDER BY {feed.keep_smallest} ASC NULLS LAST, {tie}) = 1)
      WHERE file_date > (SELECT min(file_date) FROM {name})) n
FULL JOIN (SELECT s.*, b.next_date FROM (SELECT {raw_key} AS id, file_date, {select} FROM (SELECT * FROM
        (SELECT DISTINCT * FROM {name} WHERE {raw_key} IS NOT NULL) QUALIFY row_number() OVER
        (PARTITION BY file_date, {raw_key} ORDER BY {feed.keep_smallest} ASC NULLS LAST, {tie}) = 1)) s
      JOIN (SELECT file_date, lead(file_date) OVER (ORDER BY file_date) AS next_date
            FROM (SELECT DISTINCT file_date FROM {name})) b USING (file_date)
      WHERE b.next_date IS NOT NULL) o
  ON n.file_date = o.next_date AND n.id = o.id
WHERE o.id IS NULL OR n.id IS NULL OR {differs}"""


DIMENSION_SNAPSHOT_DIFF_SQL = " UNION ALL ".join(_snapshot_diff_sql(n) for n in DIMENSIONS)

_DRIVER_ATTRS = ["driver_ref", "number", "code", "name", "dob", "nationality"]
_DRIVER_TIE = ", ".join(f"{f.name} ASC NULLS FIRST" for f in FEEDS["drivers"].schema.fields)
DRIVER_HISTORY_VERSIONS_SQL = f"""WITH snaps AS (SELECT * FROM (SELECT DISTINCT * FROM drivers WHERE driverId IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY file_date, driverId ORDER BY driverRef ASC NULLS LAST, {_DRIVER_TIE}) = 1),
b AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS idx FROM (SELECT DISTINCT file_date FROM drivers)),
s AS (SELECT d.driverId AS driver_id, b.idx, d.driverRef AS driver_ref, d.number, d.code,
             d.name.forename || ' ' || d.name.surname AS name, d.dob, d.nationality FROM snaps d JOIN b USING (file_date)),
l AS (SELECT *, lag(idx) OVER w AS p_idx, {", ".join(f"lag({c}) OVER w AS p_{c}" for c in _DRIVER_ATTRS)}
      FROM s WINDOW w AS (PARTITION BY driver_id ORDER BY idx)),
v AS (SELECT *, sum(CASE WHEN p_idx IS NULL OR p_idx <> idx - 1 OR {" OR ".join(
    f"p_{c} IS DISTINCT FROM {c}" for c in _DRIVER_ATTRS)} THEN 1 ELSE 0 END)
      OVER (PARTITION BY driver_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS version FROM l),
g AS (SELECT driver_id, version, min(idx) AS first_idx, max(idx) AS last_idx,
             {", ".join(f"any_value({c}) AS {c}" for c in _DRIVER_ATTRS)} FROM v GROUP BY driver_id, version)
SELECT g.driver_id, bf.file_date AS valid_from, bt.file_date AS valid_to, bt.file_date IS NULL AS is_current,
       {", ".join(f"g.{c}" for c in _DRIVER_ATTRS)}
FROM g JOIN b bf ON bf.idx = g.first_idx LEFT JOIN b bt ON bt.idx = g.last_idx + 1"""

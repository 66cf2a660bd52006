"""The stored lakehouse: processed and presentation layers written batch by batch.

Layout under ``root``::

    processed/      circuits races constructors drivers   (full snapshot loads)
                    results pit_stops lap_times qualifying (row versions by batch and race_bucket;
                                                            readers see each key's latest)
                    touched_races (races that each batch of results touched)
                    quarantine (rejected rows, partitioned by feed and file_date)
                    load_steps (started and completed steps, for restarts)
    presentation/   race_results driver_standings constructor_standings
                    calculated_race_results (all partitioned by race_year)
                    season_scores (the last one's sums per season, driver and team, for reports)

Every job is a *step* (table, batch).  ``load_steps`` records when a step starts
and completes; a restarted backfill skips completed steps.  A fact load that
started but never completed is repeated, which replaces its own rows only.  Any
other table with such a step is emptied and all its batches are loaded again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import stamp_ingestion
from pitwall.operators import validate
from pitwall.plans import presentation as pres
from pitwall.plans.processed import conform
from pitwall.plans.reports import season_scores
from pitwall.session import session_conf
from pitwall.sinks.tables import (empty_table, in_partitions, overwrite_partitions, overwrite_table,
                                  replace_partitions, upsert_columns, write_declared_schema)
from pitwall.sinks.versions import VersionedTable
from pitwall.sources.landing import Landing, with_file_date
from pitwall.sources.schemas import DIMENSIONS, FACTS, FEEDS

BUCKET = "race_bucket"
PRESENTATION = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")
CALCULATED_DDL = ("race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
                  "position INT, points INT, calculated_points INT, created_date TIMESTAMP, "
                  "updated_date TIMESTAMP")
STANDINGS_KEYS = {"driver_standings": ["race_year", "driver_name", "driver_nationality"],
                  "constructor_standings": ["race_year", "team"]}


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


@dataclass
class Lakehouse:
    """Processed and presentation databases stored under ``root``.

    Opening a folder that an earlier process filled registers its tables again.
    Within a batch, processed facts are partitioned by ranges of
    ``races_per_bucket`` race ids, so work on some races reads their ranges only.
    """

    spark: SparkSession
    root: str
    name: str | None = None
    races_per_bucket: int = 200
    merged: dict[str, str] = field(default_factory=dict, init=False)    # fact -> batch up to which versions are merged

    def __post_init__(self) -> None:
        suffix = self.name or hashlib.sha1(self.root.encode()).hexdigest()[:10]
        self.processed_db = f"processed_{suffix}"
        self.presentation_db = f"presentation_{suffix}"
        self.create_layers()
        self.merged = {step.split(":")[1]: d for step, d in sorted(self.steps("completed")) if step.startswith("merge:")}

    # -- layout ---------------------------------------------------------------
    def create_layers(self) -> None:
        root = self.root.rstrip("/")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.processed_db} LOCATION '{root}/processed'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.presentation_db} LOCATION '{root}/presentation'")

        declare = lambda name, ddl, parts=(): write_declared_schema(self.spark, self.table(name), ddl, parts)
        declare("load_steps", "step STRING, file_date STRING, event STRING, logged_at TIMESTAMP")
        declare("touched_races", "race_id BIGINT, file_date STRING", ["file_date"])
        declare("quarantine", "reason STRING, record STRING, feed STRING, file_date STRING", ["feed", "file_date"])
        for name, feed in FEEDS.items():
            rows = stamp_ingestion(conform(self.spark.createDataFrame([], with_file_date(feed.schema)), feed))
            if name in FACTS:
                declare(name, _ddl(rows.withColumn(BUCKET, self.bucket(F.col("race_id")))), ["file_date", BUCKET])
            else:
                declare(name, _ddl(rows))
        declare("race_results", _ddl(pres.widen_results(self.read("results"), self)), ["race_year"])
        declare("driver_standings", _ddl(pres.driver_standings(self.read("race_results"))), ["race_year"])
        declare("constructor_standings", _ddl(pres.constructor_standings(self.read("race_results"))), ["race_year"])
        declare("calculated_race_results", CALCULATED_DDL, ["race_year"])
        declare("season_scores", _ddl(season_scores(self.read("calculated_race_results"))), ["race_year"])

    def clear_layers(self) -> None:
        """Empty every derived table and the step log; landing data is never touched."""
        for name in ("load_steps", "touched_races", "quarantine", *FEEDS, *PRESENTATION, "season_scores"):
            empty_table(self.spark, self.table(name))
        self.merged = {}

    def table(self, name: str) -> str:
        db = self.presentation_db if name in (*PRESENTATION, "season_scores") else self.processed_db
        return f"{db}.{name}"

    def versions(self, name: str) -> VersionedTable:
        """The row versions of a processed fact table."""
        return VersionedTable(self.spark, self.table(name), FEEDS[name].merge_keys, BUCKET)

    def read(self, name: str, ranges: set[int] | None = None) -> DataFrame:
        """A stored table with its documented columns (storage-only columns dropped).

        Of a fact table, ``ranges`` reads only some race ranges.
        """
        if name in FACTS:
            df = self.versions(name).current(ranges, self.merged.get(name))
        else:
            self.spark.catalog.refreshTable(self.table(name))   # pick up files a rewrite just replaced
            df = self.spark.table(self.table(name))
        if name in FEEDS:
            return df.select(*FEEDS[name].processed_columns, "file_date", "ingestion_date")
        if name == "race_results":
            return df.select(*pres.RACE_RESULTS_COLUMNS)
        if name == "calculated_race_results":
            return df.select(*pres.CALCULATED_COLUMNS)
        if name in STANDINGS_KEYS:
            return df.select(*STANDINGS_KEYS[name], "total_points", "wins", "rank")
        return df

    def dimension(self, name: str) -> DataFrame:
        return self.read(name)

    def bucket(self, race_id: Column) -> Column:
        return F.floor(race_id / self.races_per_bucket).cast("int")

    # -- step log -------------------------------------------------------------
    def log(self, event: str, steps: list[tuple[str, str]]) -> None:
        """Append what happened to some steps: 'started', 'completed' or 'forgotten'."""
        if steps:
            rows = self.spark.createDataFrame(steps, "step string, file_date string").coalesce(1)
            (rows.withColumn("event", F.lit(event)).withColumn("logged_at", F.current_timestamp())
             .write.mode("append").insertInto(self.table("load_steps")))

    def steps(self, event: str) -> set[tuple[str, str]]:
        """The steps whose latest event is ``event`` (one row per table and batch)."""
        self.spark.catalog.refreshTable(self.table("load_steps"))
        latest = self.spark.table(self.table("load_steps")).groupBy("step", "file_date").agg(
            F.max_by("event", "logged_at").alias("event"))
        return {(r.step, r.file_date) for r in latest.filter(F.col("event") == event).collect()}

    def repair(self) -> None:
        """Make every table with an unfinished step ready for loading what it lacks.

        A fact load writes only its own batch, so it is simply due again.  An overwrite
        of another table that stopped part-way may have lost rows of earlier batches:
        that table is emptied and its steps are forgotten, so all its batches load again.
        """
        unfinished = {step for step in self.steps("started") if step[0].startswith(("ingest:", "present:"))}
        repeated = {step for step in unfinished if step[0].split(":")[1] in FACTS}
        torn = {step for step, _ in unfinished - repeated}
        for step in torn:
            empty_table(self.spark, self.table(step.split(":")[1]))
        self.log("forgotten", sorted(repeated | {s for s in unfinished | self.steps("completed") if s[0] in torn}))


# -- processed layer loads ------------------------------------------------------

def load_dimension(lh: Lakehouse, landing: Landing, name: str, file_date: str,
                   keep_quarantine: bool = True) -> DataFrame:
    """Replace a processed dimension with one batch's cleaned snapshot.

    Returns the rejected rows; they are written to the quarantine table unless
    the caller batches that write (``keep_quarantine=False``).
    """
    feed = FEEDS[name]
    raw = landing.feed(name, file_date)
    rows = stamp_ingestion(conform(validate.dimension_rows(raw, feed), feed))
    overwrite_table(rows, lh.table(name))
    return _quarantine(lh, raw, name, validate.quarantined_rows(raw, feed), keep_quarantine)


def _quarantine(lh: Lakehouse, raw: DataFrame, name: str, rejected: DataFrame, write: bool) -> DataFrame:
    rejected = rejected.select("reason", "record", "feed", "file_date")
    if write:
        for file_date in {d for d, in raw.select("file_date").distinct().collect()}:
            clear_quarantine(lh, name, file_date)       # rows that are no longer rejected go
        overwrite_partitions(rejected, lh.table("quarantine"), ["feed", "file_date"])
    return rejected


def clear_quarantine(lh: Lakehouse, name: str, file_date: str) -> None:
    lh.spark.sql(f"INSERT OVERWRITE {lh.table('quarantine')} PARTITION (feed = '{name}', file_date = '{file_date}') "
                 "SELECT '' AS reason, '' AS record WHERE false")


def load_fact(lh: Lakehouse, landing: Landing, name: str, file_date: str,
              keep_quarantine: bool = True) -> DataFrame:
    """Load one batch of a fact feed; returns the rejected rows."""
    return store_fact(lh, landing.feed(name, file_date), name, file_date, keep_quarantine)


def store_fact(lh: Lakehouse, raw: DataFrame, name: str, file_date: str, keep_quarantine: bool = True) -> DataFrame:
    """Validate all rows of one batch and store them as that batch's row versions; returns the rejected rows."""
    feed = FEEDS[name]
    by_range = "raceId" in feed.conflict_cols       # then rows that contradict each other lie in one race range
    counted = validate.counted_rows(raw, feed, lh.bucket(F.col("raceId")) if by_range else None).persist()
    judged = validate.judged_shared_rows(counted, feed).persist()
    try:
        rows = stamp_ingestion(conform(validate.loaded_rows(counted, judged), feed))
        rows = rows.withColumn(BUCKET, lh.bucket(F.col("race_id")))
        lh.versions(name).put(rows, file_date, spread=by_range)      # one row per key is left
        if name == "results":
            record_touched_races(lh, rows.select("race_id").distinct(), file_date)
        rejected = validate.quarantined_rows(raw, feed, judged).localCheckpoint()
    finally:
        judged.unpersist()
        counted.unpersist()
    if file_date <= lh.merged.get(name, ""):
        # An old batch came back with versions that later ones may have replaced.
        lh.log("forgotten", [(f"merge:{name}", lh.merged.pop(name))])
    return _quarantine(lh, raw, name, rejected, keep_quarantine)


# -- presentation layer ------------------------------------------------------------

def record_touched_races(lh: Lakehouse, races: DataFrame, file_date: str) -> None:
    """Note which races a batch of results touched; races noted before stay, also if the batch no longer has them."""
    lh.spark.catalog.refreshTable(lh.table("touched_races"))
    known = lh.spark.table(lh.table("touched_races")).filter(F.col("file_date") == file_date)
    (races.join(known, "race_id", "left_anti").select("race_id", F.lit(file_date).alias("file_date"))
     .write.mode("append").insertInto(lh.table("touched_races")))


@dataclass
class Touched:
    """What one batch of results touched: its races (race_id, race_year), their seasons and stored ranges."""

    races: DataFrame
    seasons: list[int | None]
    ranges: set[int]


def touched(lh: Lakehouse, file_date: str) -> Touched:
    """Read from the record of touched races: one value per season and range reaches the driver."""
    lh.spark.catalog.refreshTable(lh.table("touched_races"))
    noted = lh.spark.table(lh.table("touched_races")).filter(F.col("file_date") == file_date).select("race_id")
    return touched_by(lh, noted)


def touched_by(lh: Lakehouse, race_ids: DataFrame) -> Touched:
    races = lh.read("races").select("race_id", "race_year").join(race_ids, "race_id", "left_semi")
    places = races.select("race_year", lh.bucket(F.col("race_id")).alias(BUCKET)).distinct().collect()
    return Touched(races, list({p.race_year for p in places}), {p[BUCKET] for p in places})


def replace_race_results(lh: Lakehouse, change: Touched) -> None:
    """Widen all current results of the touched races and replace those races.

    Replacing whole races removes a row whose result was sent again for another
    driver or with an unknown link, or was withdrawn.
    """
    if not change.seasons:
        return
    races = change.races.select("race_id")
    rows = pres.widen_results(lh.read("results", change.ranges).join(races, "race_id", "left_semi"), lh)
    others = lh.read("race_results").filter(in_partitions(["race_year"], [(y,) for y in change.seasons])).join(
        races, "race_id", "left_anti")
    replace_partitions(others.unionByName(rows), lh.table("race_results"), "race_year", change.seasons)


def replace_standings(lh: Lakehouse, seasons: list[int | None], which: str) -> None:
    """Recompute the given seasons from all their rows and replace them."""
    if not seasons:
        return
    affected = lh.read("race_results").filter(in_partitions(["race_year"], [(y,) for y in seasons]))
    build = pres.driver_standings if which == "driver_standings" else pres.constructor_standings
    replace_partitions(build(affected), lh.table(which), "race_year", seasons)


def replace_season_scores(lh: Lakehouse, seasons: list[int | None]) -> None:
    """Sum the scored finishes of the given seasons anew, whether rows came, changed or went."""
    if not seasons:
        return
    scored = lh.read("calculated_race_results").filter(in_partitions(["race_year"], [(y,) for y in seasons]))
    replace_partitions(season_scores(scored), lh.table("season_scores"), "race_year", seasons)


def score_rows(lh: Lakehouse, results: DataFrame) -> None:
    """Score the top-ten finishes among ``results`` and merge them column by column."""
    scored = pres.scored_rows(results, lh).drop("file_date")
    rewritten = upsert_columns(scored, lh.table("calculated_race_results"), ["driver_id", "race_id"],
                               ["position", "points", "calculated_points"], ["race_year"], verify_unique=False)
    replace_season_scores(lh, [season for season, in rewritten])


def present_calculated(lh: Lakehouse, file_date: str) -> None:
    """Score the finishes that a batch wrote last."""
    change = touched(lh, file_date)
    if change.ranges:
        score_rows(lh, lh.read("results", change.ranges).filter(F.col("file_date") == file_date))


PRESENT_STEPS: dict[str, Callable[[Lakehouse, str], None]] = {
    "race_results": lambda lh, d: replace_race_results(lh, touched(lh, d)),
    "driver_standings": lambda lh, d: replace_standings(lh, touched(lh, d).seasons, "driver_standings"),
    "constructor_standings": lambda lh, d: replace_standings(lh, touched(lh, d).seasons, "constructor_standings"),
    "calculated_race_results": present_calculated,
}


# -- step runner ------------------------------------------------------------------
#
# A step is (name, batch, action).  Steps of one *wave* write different tables
# and do not read each other's output, so a wave's steps run as concurrent
# Spark jobs on the session; waves run in order.  Loads return their rejected
# rows, and each wave writes them, and its step records, in one write each, so
# no two concurrent jobs ever write the same table.

Step = tuple[str, str, Callable[[], DataFrame | None]]
Wave = list[Step]


def ingest_waves(lh: Lakehouse, landing: Landing, batches: list[str],
                 dimension_batch: str | None = None, facts: tuple[str, ...] = FACTS) -> list[Wave]:
    waves: list[Wave] = []
    if dimension_batch is not None:
        waves.append([(f"ingest:{name}", dimension_batch,
                       lambda n=name: load_dimension(lh, landing, n, dimension_batch, keep_quarantine=False))
                      for name in DIMENSIONS])
    for d in batches:
        waves.append([(f"ingest:{name}", d, lambda n=name, d=d: load_fact(lh, landing, n, d, keep_quarantine=False))
                      for name in facts])
    return waves


def present_waves(lh: Lakehouse, batches: list[str]) -> list[Wave]:
    waves: list[Wave] = []
    for d in batches:
        waves.append([("present:race_results", d, lambda f=PRESENT_STEPS["race_results"], d=d: f(lh, d))])
        waves.append([(f"present:{name}", d, lambda f=PRESENT_STEPS[name], d=d: f(lh, d))
                      for name in ("driver_standings", "constructor_standings", "calculated_race_results")])
    return waves


def run_waves(lh: Lakehouse, waves: list[Wave], parallel: int = 4) -> None:
    """Run waves in order, skipping completed steps and repairing tables an earlier run left half-written."""
    with session_conf(lh.spark):
        lh.repair()
        done = lh.steps("completed")
        for wave in waves:
            todo = [step for step in wave if (step[0], step[1]) not in done]
            if not todo:
                continue
            lh.log("started", [(step[0], step[1]) for step in todo])
            with ThreadPoolExecutor(max_workers=min(parallel, len(todo))) as pool:
                outcomes = list(pool.map(lambda step: step[2](), todo))
            rejected = [out for out in outcomes if out is not None]
            if rejected:
                overwrite_partitions(reduce(DataFrame.unionByName, rejected), lh.table("quarantine"),
                                     ["feed", "file_date"])
            lh.log("completed", [(step[0], step[1]) for step in todo])


# -- reports of what the layers hold -------------------------------------------------

def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_audit(lh: Lakehouse) -> DataFrame:
    """Rows per (processed table, file_date)."""
    return _union([lh.read(n).groupBy("file_date").agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(n).alias("table_name"), "file_date", "row_count") for n in FEEDS])


def presentation_audit(lh: Lakehouse) -> DataFrame:
    """Rows per (presentation table, race_year)."""
    return _union([lh.read(n).groupBy("race_year").agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(n).alias("table_name"), "race_year", "row_count") for n in PRESENTATION])


def layer_counts(lh: Lakehouse) -> DataFrame:
    """Rows per derived table, with its layer."""
    frames = [lh.read(n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit("processed").alias("layer"), F.lit(n).alias("table_name"), "row_count") for n in FEEDS]
    frames += [lh.read(n).agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit("presentation").alias("layer"), F.lit(n).alias("table_name"), "row_count")
               for n in PRESENTATION]
    return _union(frames)


# -- jobs ---------------------------------------------------------------------------

def backfill_waves(lh: Lakehouse, landing: Landing) -> list[Wave]:
    """Dimensions from the first batch, every fact batch in date order, then the presentation steps."""
    batches = landing.fact_batches()
    return (ingest_waves(lh, landing, batches, dimension_batch=landing.first_batch("races"))
            + present_waves(lh, batches))


def backfill_ingest(lh: Lakehouse, landing: Landing) -> DataFrame:
    """Dimensions from the first batch, then every fact batch in date order."""
    run_waves(lh, ingest_waves(lh, landing, landing.fact_batches(), dimension_batch=landing.first_batch("races")))
    return load_audit(lh)


def backfill_presentation(lh: Lakehouse, landing: Landing) -> DataFrame:
    """Apply every batch, in date order, to the four presentation tables (after any missing loads)."""
    run_waves(lh, backfill_waves(lh, landing))
    return presentation_audit(lh)


def backfill(lh: Lakehouse, landing: Landing) -> DataFrame:
    """The whole backfill: processed layer, then presentation layer; restartable."""
    run_waves(lh, backfill_waves(lh, landing))
    return layer_counts(lh)


def resume_backfill(lh: Lakehouse, landing: Landing) -> DataFrame:
    """Finish a stopped backfill: completed steps are skipped, half-written tables loaded again."""
    return backfill(lh, landing)


def rebuild_layers(lh: Lakehouse, landing: Landing) -> DataFrame:
    """Empty both derived layers and reload them from the landing feeds."""
    lh.clear_layers()
    return backfill(lh, landing)


def present_table(lh: Lakehouse, landing: Landing, name: str) -> DataFrame:
    """Load results and update one presentation table, batch by batch; returns the stored table."""
    needed = ["race_results", name] if name in STANDINGS_KEYS else [name]
    dates = landing.batches("results")
    waves = ingest_waves(lh, landing, [], dimension_batch=landing.first_batch("races"))
    for d in dates:
        waves += ingest_waves(lh, landing, [d], facts=("results",))
        waves += [[(f"present:{n}", d, lambda f=PRESENT_STEPS[n], d=d: f(lh, d))] for n in needed]
    run_waves(lh, waves)
    return lh.read(name)


def run_batch(lh: Lakehouse, landing: Landing, file_date: str) -> DataFrame:
    """Ingest one batch's four fact feeds and update the presentation tables.

    Earlier batches must already be loaded (a fresh store is first brought up to
    date).  Reports, per table, what the batch wrote.
    """
    earlier = [d for d in landing.fact_batches() if d < file_date]
    run_waves(lh, ingest_waves(lh, landing, earlier, dimension_batch=landing.first_batch("races"))
              + present_waves(lh, earlier))
    batch = ingest_waves(lh, landing, [file_date]) + present_waves(lh, [file_date])
    # The batch itself always runs, so a replay re-applies it.
    lh.log("forgotten", [(step, d) for wave in batch for step, d, _ in wave] + [("withdraw:facts", file_date)])
    run_waves(lh, batch)
    return batch_report(lh, file_date)


def batch_report(lh: Lakehouse, file_date: str) -> DataFrame:
    """What one batch wrote: rows carrying its date, rows of the seasons it touched,
    and pairs it scored."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    rr = lh.read("race_results")
    seasons = in_partitions(["race_year"], [(y,) for y in touched(lh, file_date).seasons])
    frames = [count(lh.read(n).filter(F.col("file_date") == file_date), n) for n in FACTS]
    frames.append(count(rr.filter(F.col("file_date") == file_date), "race_results"))
    for name in STANDINGS_KEYS:
        frames.append(count(lh.read(name).filter(seasons), name))
    scored = pres.scored_rows(lh.read("results").filter(F.col("file_date") == file_date), lh)
    frames.append(count(scored.select("driver_id", "race_id").distinct(), "calculated_race_results"))
    return _union(frames)


# --- the same results stated in SQL (DuckDB), for the tests -----------------

def _audit_sql() -> str:
    from pitwall.plans.presentation import PRESENTATION_SQL
    final_scored = ("final_scored AS (SELECT DISTINCT r.driver_id, r.race_id, ra.race_year FROM p_results r "
                    "JOIN p_races ra ON r.race_id = ra.race_id JOIN p_circuits c ON ra.circuit_id = c.circuit_id "
                    "JOIN p_drivers d ON r.driver_id = d.driver_id JOIN p_constructors t "
                    "ON r.constructor_id = t.constructor_id WHERE r.position <= 10)")
    return f"WITH {PRESENTATION_SQL}, {final_scored} "


_PROCESSED = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
_PRESENTED = {"race_results": "race_results", "driver_standings": "driver_standings",
              "constructor_standings": "constructor_standings", "calculated_race_results": "final_scored"}

# Rows per (processed table, file_date) after a backfill.
BACKFILL_INGEST_SQL = _audit_sql() + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, file_date, count(*) AS row_count FROM p_{t} GROUP BY file_date" for t in _PROCESSED)

# Rows per (presentation table, race_year) after a backfill.
BACKFILL_PRESENTATION_SQL = _audit_sql() + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, race_year, count(*) AS row_count FROM {src} GROUP BY race_year"
    for t, src in _PRESENTED.items())

# Rows per derived table after a full load (what a rebuild or a resumed backfill leaves).
LAYER_COUNTS_SQL = _audit_sql() + " UNION ALL ".join(
    [f"SELECT 'processed' AS layer, '{t}' AS table_name, count(*) AS row_count FROM p_{t}" for t in _PROCESSED]
    + [f"SELECT 'presentation', '{t}', count(*) FROM {src}" for t, src in _PRESENTED.items()])

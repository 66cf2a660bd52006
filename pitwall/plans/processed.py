"""The processed layer as a pure function of the landing feeds.

Folding batches into a table in date order - replace rows with the same key,
insert the rest, never delete - leaves, for every key, the valid row of the
latest batch that carried it.  :class:`Processed` computes exactly that with
one aggregation per table instead of one rewrite per batch, so analytic jobs
read the current state straight from the landing zone.  The stored pipeline in
:mod:`pitwall.plans.lakehouse` writes the same tables batch by batch.

Dimensions are the cleaned snapshot of one batch: by default the first, as a
backfill loads them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import concat_strings, parse_timestamp
from pitwall.operators import validate
from pitwall.operators.conform import pick_one
from pitwall.sources.landing import Landing
from pitwall.sources.schemas import FEEDS, Feed


def conform(rows: DataFrame, feed: Feed) -> DataFrame:
    """Landing columns -> processed columns (renamed, derived, url/status dropped) + file_date."""
    derived = {
        "race_timestamp": parse_timestamp("date", "time"),
        "full_name": concat_strings(F.col("name.forename"), F.col("name.surname")),
    }
    cols = [(derived[src] if src in derived else F.col(src)).alias(dst) for src, dst in feed.renames.items()]
    return rows.select(*cols, F.col("file_date"))


class Processed:
    """Current processed tables computed from a landing zone."""

    def __init__(self, landing: Landing, dimension_batch: str | None = None):
        self.landing = landing
        self._dimension_batch = dimension_batch

    @cached_property
    def dimension_batch(self) -> str:
        return self._dimension_batch or self.landing.first_batch("races")

    def dimension(self, name: str, file_date: str | None = None) -> DataFrame:
        """One batch's cleaned snapshot, one row per id (default: the first batch)."""
        feed = FEEDS[name]
        raw = self.landing.feed(name, file_date or self.dimension_batch)
        return conform(validate.dimension_rows(raw, feed), feed)

    def dimension_snapshots(self, name: str) -> DataFrame:
        """Every batch's cleaned snapshot, one row per (file_date, id)."""
        feed = FEEDS[name]
        return conform(validate.dimension_rows(self.landing.feed(name), feed), feed)

    def fact_batches(self, name: str) -> DataFrame:
        """The rows each batch loads, after validation (one row per key per batch)."""
        feed = FEEDS[name]
        return conform(validate.fact_rows(self.landing.feed(name), feed), feed)

    def fact(self, name: str) -> DataFrame:
        """The table after folding every batch: the latest loaded row per key."""
        return pick_one(self.fact_batches(name), FEEDS[name].merge_keys, [("file_date", True)])

    def entries(self) -> DataFrame:
        """One result per (race_id, driver_id) of a known race, with its season and round.

        The row with the greatest file_date wins, then the lowest result_id.
        """
        results = pick_one(self.fact("results"), ["race_id", "driver_id"],
                           [("file_date", True), ("result_id", False)])
        races = self.dimension("races").select("race_id", "race_year", "round", "circuit_id")
        return results.join(races, "race_id")


# --- the same tables stated in SQL (DuckDB), for the tests --------------------

def _dimension_sql(feed: Feed, src: str) -> str:
    (key,) = feed.id_cols
    cols = [f.name for f in feed.schema.fields]
    tie = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    return (f"{feed.name}_dim AS (SELECT * FROM (SELECT DISTINCT * FROM {src} "
            f"WHERE {key} IS NOT NULL AND file_date = (SELECT min(file_date) FROM {src})) "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {feed.keep_smallest} ASC NULLS LAST, "
            f"{tie}) = 1)")


def _fact_sql(feed: Feed, src: str) -> str:
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in feed.id_cols)
    conflict = ", ".join(feed.conflict_cols)
    rename = {v: k for k, v in feed.renames.items()}
    merge_src = ", ".join(rename[k] for k in feed.merge_keys)
    lowest = (f"QUALIFY resultId = min(resultId) OVER (PARTITION BY file_date, raceId, driverId)"
              if feed.name == "results" else "")
    return (f"{feed.name}_valid AS (SELECT * FROM (SELECT * FROM (SELECT DISTINCT * FROM {src} "
            f"WHERE {not_null}) {lowest}) QUALIFY count(*) OVER (PARTITION BY file_date, {conflict}) = 1), "
            f"{feed.name}_current AS (SELECT * FROM {feed.name}_valid QUALIFY row_number() OVER "
            f"(PARTITION BY {merge_src} ORDER BY file_date DESC) = 1)")


def _conformed_sql(feed: Feed, source: str, target: str) -> str:
    derived = {
        "race_timestamp": "try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S')",
        "full_name": "name.forename || ' ' || name.surname",
    }
    cols = ", ".join(f"{derived.get(src, src)} AS {dst}" for src, dst in feed.renames.items())
    return f"{target} AS (SELECT {cols}, file_date FROM {source})"


def processed_layer_sql(suffix: str = "") -> str:
    """WITH-clause body defining, for every feed, the processed table:

    p_<dimension> (first-batch snapshot, one row per id), p_<fact> (current
    state after all batches), pb_<fact> (every batch's loaded rows) and
    entries (one current result per (race_id, driver_id) of a known race).
    Landing tables are read as ``<feed><suffix>``.
    """
    dims = ("circuits", "races", "constructors", "drivers")
    facts = ("results", "pit_stops", "lap_times", "qualifying")
    return ",\n".join(
        [_dimension_sql(FEEDS[n], f"{n}{suffix}") for n in dims]
        + [_conformed_sql(FEEDS[n], f"{n}_dim", f"p_{n}") for n in dims]
        + [_fact_sql(FEEDS[n], f"{n}{suffix}") for n in facts]
        + [_conformed_sql(FEEDS[n], f"{n}_current", f"p_{n}") for n in facts]
        + [_conformed_sql(FEEDS[n], f"{n}_valid", f"pb_{n}") for n in facts]
        + ["entries AS (SELECT r.*, ra.race_year, ra.round, ra.circuit_id FROM (SELECT * FROM p_results QUALIFY "
           "row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC, result_id ASC) = 1) r "
           "JOIN p_races ra ON r.race_id = ra.race_id)"])


PROCESSED_LAYER_SQL = processed_layer_sql()

"""Batch validation: which landing rows load and which are set aside.

Rules, applied within each batch (``file_date``):

* a row with a NULL key field is quarantined (``null_key``);
* exact repeated rows count once and are not quarantined;
* dimensions: if one id still has several rows, the row with the smallest
  tie column (NULLs last) is kept and the others are quarantined
  (``repeated_id``);
* facts: a key whose rows still differ is quarantined whole
  (``conflicting_key``, one count per distinct row);
* results additionally keep, per (raceId, driverId), only the rows with the
  lowest resultId before the conflict check; the dropped rows are not
  quarantined.

Results and dimensions first remove exact copies by a distinct, which is
combined on the map side.  The other facts are dealt out once by the first
column of their key (the race), as they are; every later step by race, driver
or lap then finds its rows together and shuffles nothing again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.sources.schemas import Feed

BATCH = "file_date"
QUARANTINE_COLUMNS = ["feed", "file_date", "reason", "record"]


def _not_null(cols: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _columns(raw: DataFrame, feed: Feed) -> list[str]:
    return [f.name for f in feed.schema.fields] + [BATCH]


def dimension_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """One kept row per (file_date, id): the cleaned snapshot of every batch."""
    cols = _columns(raw, feed)
    (key,) = feed.id_cols
    distinct = raw.select(*cols).filter(_not_null(feed.id_cols)).dropDuplicates()
    winner = F.struct(F.col(feed.keep_smallest).isNull().alias("_null_last"),
                      F.col(feed.keep_smallest).alias("_keep"), *[F.col(c) for c in cols])
    best = distinct.groupBy(BATCH, key).agg(F.min(winner).alias("_w"))
    # Grouping keys come straight from the group so filters on them reach the scan.
    return best.select(*[F.col(c) if c in (BATCH, key) else F.col(f"_w.{c}").alias(c) for c in cols])


def results_survivors(raw: DataFrame, feed: Feed) -> DataFrame:
    """Distinct results rows that hold the lowest resultId of their (raceId, driverId).

    Exact copies collapse first (a map-side-combined distinct), so the window
    below only sees the distinct versions of one race and driver.
    """
    cols = _columns(raw, feed)
    distinct = raw.select(*cols).filter(_not_null(feed.id_cols)).dropDuplicates()
    pair = Window.partitionBy(BATCH, "raceId", "driverId")
    lowest = distinct.withColumn("_lowest", F.min("resultId").over(pair))
    return lowest.filter(F.col("resultId") == F.col("_lowest")).drop("_lowest")


def fact_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """The rows of every batch that load: keys non-null and unambiguous within the batch."""
    cols = _columns(raw, feed)
    if feed.name == "results":
        same_id = Window.partitionBy(BATCH, *feed.conflict_cols)
        candidates = results_survivors(raw, feed)
        counted = candidates.withColumn("_n", F.count(F.lit(1)).over(same_id))
        return counted.filter(F.col("_n") == 1).select(*cols)
    # Every row of a key is identical exactly when its smallest and largest
    # rows are equal.  Sorting by key, then batch also serves the steps that follow.
    group = (*feed.conflict_cols, BATCH)
    row = F.struct(*[F.col(c) for c in cols if c not in group])
    grouped = (raw.select(*cols).filter(_not_null(feed.id_cols)).repartition(feed.conflict_cols[0])
               .groupBy(*group).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi")))
    return grouped.filter(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        *[F.col(c) if c in group else F.col(f"_lo.{c}").alias(c) for c in cols])


def _dealt_rows(raw: DataFrame, feed: Feed, range_of_key: Column | None) -> DataFrame:
    """Every fact row with a key that may load, with its ``_range``.

    All but results are shuffled once, by ``range_of_key`` if given, and each range then lies in one task.
    """
    by = (F.col(feed.conflict_cols[0]) if range_of_key is None else range_of_key).alias("_range")
    if feed.name == "results":
        return results_survivors(raw, feed).select("*", by)
    return raw.select(*_columns(raw, feed), by).filter(_not_null(feed.id_cols)).repartition("_range")


def _sharing(feed: Feed) -> Column:
    """The number of rows of one batch that share a key."""
    return F.count(F.lit(1)).over(Window.partitionBy("_range", BATCH, *feed.conflict_cols))


def _judge(dealt: DataFrame, feed: Feed) -> DataFrame:
    distinct = dealt if feed.name == "results" else dealt.dropDuplicates()
    return distinct.withColumn("copies", _sharing(feed)).drop("_range")


def judged_rows(raw: DataFrame, feed: Feed, range_of_key: Column | None = None) -> DataFrame:
    """Every distinct fact row that may load, with the number of rows that share its key (``copies``).

    Rows with one copy load and the others are quarantined, so one pass serves both.
    """
    return _judge(_dealt_rows(raw, feed, range_of_key), feed)


def counted_rows(raw: DataFrame, feed: Feed, range_of_key: Column | None = None) -> DataFrame:
    """Like :func:`judged_rows`, but exact copies are still there and count as well (``rows``).

    Few keys have several rows, so counting first and judging only those is cheaper than removing
    copies among all rows.
    """
    return _dealt_rows(raw, feed, range_of_key).withColumn("rows", _sharing(feed))


def judged_shared_rows(counted: DataFrame, feed: Feed) -> DataFrame:
    """The :func:`judged_rows` of all keys with several :func:`counted_rows`."""
    return _judge(counted.filter(F.col("rows") > 1).drop("rows").repartition("_range"), feed)


def loaded_rows(counted: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows that load: those alone with their key, and one of those that are all the same."""
    alone = counted.filter(F.col("rows") == 1).drop("rows", "_range")
    return alone.unionByName(judged.filter(F.col("copies") == 1).drop("copies"))


def valid_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Rows of every batch that a load of that batch keeps (landing column names)."""
    return dimension_rows(raw, feed) if feed.kind == "dimension" else fact_rows(raw, feed)


def quarantined_rows(raw: DataFrame, feed: Feed, judged: DataFrame | None = None) -> DataFrame:
    """The rows a load sets aside, one per quarantined row, with the reason.

    ``record`` holds the landing row as JSON so every feed fits one table.  ``judged`` are
    the :func:`judged_rows` of a fact feed (or of its shared keys), if the caller has them already.
    """
    cols = _columns(raw, feed)
    record = F.to_json(F.struct(*[F.col(c) for c in cols if c != BATCH]))

    def tag(df: DataFrame, reason: str) -> DataFrame:
        return df.select(F.lit(feed.name).alias("feed"), F.col(BATCH), F.lit(reason).alias("reason"),
                         record.alias("record"))

    null_key = tag(raw.select(*cols).filter(~_not_null(feed.id_cols)).dropDuplicates(), "null_key")
    if feed.kind == "dimension":
        distinct = raw.select(*cols).filter(_not_null(feed.id_cols)).dropDuplicates()
        kept = dimension_rows(raw, feed)
        dropped = distinct.exceptAll(kept)
        return null_key.unionByName(tag(dropped, "repeated_id"))
    judged = judged_rows(raw, feed) if judged is None else judged
    return null_key.unionByName(tag(judged.filter(F.col("copies") > 1), "conflicting_key"))


def quarantine_counts(raw: DataFrame, feed: Feed) -> DataFrame:
    """(feed, file_date, reason, quarantined_rows) for every reason that set rows aside."""
    return (quarantined_rows(raw, feed).groupBy("feed", BATCH, "reason")
            .agg(F.count(F.lit(1)).alias("quarantined_rows")))

"""Keyed tables that keep the rows of each batch in files of their own.

A batch replaces nothing that is stored: it adds its own row versions, in its own
partitions, and readers take each key's row from the latest batch that holds one.  An
upsert therefore costs as much as its batch, a batch applied again replaces just its own
rows, and one taken out again leaves the earlier versions behind.  :meth:`merge` drops
replaced versions now and then.

Partitions are (batch, key range), so the catalog itself records which ranges each batch
touched, and reading some ranges skips the files of all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import session_conf
from pitwall.sinks.tables import cast_to_table

BATCH = "file_date"
MANY_RANGES = 1000      # beyond this, a scan is limited by the smallest and largest range instead of a list


@dataclass(frozen=True)
class VersionedTable:
    """A catalog table partitioned by (``file_date``, ``ranges``), one row per key and batch.

    ``ranges`` is a whole-number column that follows from the key and is never null.
    """

    spark: SparkSession
    name: str
    keys: tuple[str, ...]
    ranges: str

    def partitions(self, batch: str | None = None) -> set[tuple[str, int]]:
        """The (batch, range) pairs that hold rows, from the catalog alone."""
        only = f" PARTITION ({BATCH} = '{batch}')" if batch is not None else ""
        specs = (dict(part.split("=", 1) for part in row[0].split("/"))
                 for row in self.spark.sql(f"SHOW PARTITIONS {self.name}{only}").collect())
        return {(unquote(spec[BATCH]), int(spec[self.ranges])) for spec in specs}

    def in_ranges(self, ranges: Iterable[int]) -> Column:
        """A filter on the partition column, so that other ranges are not read."""
        ranges = sorted(ranges)
        if len(ranges) > MANY_RANGES:
            return F.col(self.ranges).between(ranges[0], ranges[-1])
        return F.col(self.ranges).isin(ranges)

    def put(self, rows: DataFrame, batch: str, spread: bool = False) -> None:
        """Store ``rows``, at most one per key, as all that ``batch`` says.

        ``spread``: each range already lies in one task, so the rows are written without a shuffle.
        """
        before = self.partitions(batch)
        rows = rows.withColumn(BATCH, F.lit(batch))
        with session_conf(self.spark):
            typed = cast_to_table(rows, self.name)
            if not spread:
                typed = typed.hint("rebalance", self.ranges)    # files follow the ranges, and a large one is split
            typed.write.mode("overwrite").insertInto(self.name)
        if before:
            present = {r[0] for r in rows.select(self.ranges).distinct().collect()}
            self.empty_partitions({part for part in before if part[1] not in present})

    def empty_partitions(self, partitions: set[tuple[str, int]]) -> None:
        """Remove the rows of some (batch, range) pairs."""
        data = [f for f in self.spark.table(self.name).schema if f.name not in (BATCH, self.ranges)]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data)
        for batch, part in sorted(partitions):
            spec = f"PARTITION ({BATCH} = '{batch}', {self.ranges} = {part})"
            self.spark.sql(f"INSERT OVERWRITE {self.name} {spec} SELECT {nothing} WHERE false")
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {spec}")

    def withdraw(self, batch: str) -> None:
        """Take a batch out: rows only it brought are gone, rows it replaced are back."""
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                            for f in self.spark.table(self.name).schema if f.name != BATCH)
        # A static overwrite that names only the batch replaces all of its partitions at once.
        with session_conf(self.spark, {"spark.sql.sources.partitionOverwriteMode": "static"}):
            self.spark.sql(f"INSERT OVERWRITE {self.name} PARTITION ({BATCH} = '{batch}', {self.ranges}) "
                           f"SELECT {columns} WHERE false")

    def _newer(self, rows: DataFrame, merged_through: str | None, batches: Sequence[str]) -> tuple[DataFrame, Column]:
        """The keys of rows that may replace others, and when one replaces a row."""
        base = max(merged_through or "", min(batches))
        newer = rows.filter(F.col(BATCH) > base).select(
            *[F.col(k).alias(f"_{k}") for k in self.keys], F.col(self.ranges).alias("_range"),
            F.col(BATCH).alias("_batch"))
        same = [F.col(k) == F.col(f"_{k}") for k in self.keys] + [F.col(self.ranges) == F.col("_range")]
        return newer, reduce(Column.__and__, same) & (F.col("_batch") > F.col(BATCH))

    def current(self, ranges: Iterable[int] | None = None, merged_through: str | None = None) -> DataFrame:
        """Each key's row of the latest batch, in the given ranges or in all.

        Only the keys of batches after ``merged_through`` (or after the first) are looked up,
        so as long as those are small the bulk of the table is scanned without a shuffle.
        """
        self.spark.catalog.refreshTable(self.name)
        rows = self.spark.table(self.name)
        stored = self.partitions()
        if ranges is not None:
            ranges = set(ranges)
            rows = rows.filter(self.in_ranges(ranges))
            stored = {part for part in stored if part[1] in ranges}
        batches = {batch for batch, _ in stored}
        if len(batches) < 2 or max(batches) <= (merged_through or ""):
            return rows
        newer, replaced = self._newer(rows, merged_through, sorted(batches))
        return rows.join(newer, replaced, "left_anti")

    def merge(self, merged_through: str | None = None) -> str | None:
        """Drop every replaced version; returns the latest batch, through which the table is now merged.

        Only partitions that hold replaced rows are rewritten, each from its own rows.
        """
        self.spark.catalog.refreshTable(self.name)
        stored = self.partitions()
        if not stored:
            return merged_through
        batches = sorted({batch for batch, _ in stored})
        if len(batches) > 1:
            rows = self.spark.table(self.name)
            newer, replaced = self._newer(rows, merged_through, batches)
            stale = {tuple(r) for r in rows.join(newer, replaced, "left_semi").select(BATCH, self.ranges)
                     .distinct().collect()}
            for batch in sorted({batch for batch, _ in stale}):
                ranges = {part for b, part in stale if b == batch}
                kept = self.current(merged_through=merged_through).filter(
                    (F.col(BATCH) == batch) & F.col(self.ranges).isin(sorted(ranges)))
                kept = kept.checkpoint()        # the files it comes from are about to be replaced
                with session_conf(self.spark):
                    (cast_to_table(kept, self.name).hint("rebalance", self.ranges)
                     .write.mode("overwrite").insertInto(self.name))
                left = {r[0] for r in kept.select(self.ranges).distinct().collect()}
                self.empty_partitions({(batch, part) for part in ranges - left})
        return batches[-1]

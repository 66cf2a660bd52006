"""Versioned tables: batches keep to their own files, readers see each key's latest row."""

from __future__ import annotations

import uuid

import pytest

from pitwall.sinks.tables import write_declared_schema
from pitwall.sinks.versions import VersionedTable

COLUMNS = "k long, v string, part int"


@pytest.fixture()
def table(spark, scratch):
    db = f"versions_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/{db}'")
    write_declared_schema(spark, f"{db}.t", "k BIGINT, v STRING, file_date STRING, part INT", ["file_date", "part"])
    yield VersionedTable(spark, f"{db}.t", ("k",), "part")
    spark.sql(f"DROP DATABASE {db} CASCADE")


def put(table, batch, rows):
    table.put(table.spark.createDataFrame([(k, v, k // 10) for k, v in rows], COLUMNS), batch)


def seen(table, **how):
    return sorted((r.k, r.v) for r in table.current(**how).collect())


def files(table):
    table.spark.catalog.refreshTable(table.name)
    return set(table.spark.table(table.name).inputFiles())


def test_a_small_batch_leaves_other_files_alone(table):
    put(table, "d1", [(k, "old") for k in range(50)])
    before = files(table)
    put(table, "d2", [(3, "new"), (60, "new")])
    assert before < files(table) and len(files(table) - before) == 2
    assert seen(table) == sorted([(k, "old") for k in range(50) if k != 3] + [(3, "new"), (60, "new")])
    assert table.partitions("d2") == {("d2", 0), ("d2", 6)}


def test_reading_some_ranges_prunes_the_scan(table):
    put(table, "d1", [(k, "old") for k in range(50)])
    put(table, "d2", [(3, "new")])
    assert seen(table, ranges={0}) == [(k, "new" if k == 3 else "old") for k in range(10)]
    plan = table.current({0})._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2 and all("part" in line.split("PartitionFilters: [")[1].split("]")[0] for line in scans)


def test_replaying_and_withdrawing_a_batch(table):
    put(table, "d1", [(1, "a"), (2, "a")])
    put(table, "d2", [(1, "b"), (30, "b")])
    put(table, "d3", [(2, "c")])
    put(table, "d1", [(1, "a2"), (2, "a2"), (40, "a2")])      # an old batch again does not undo later ones
    assert seen(table) == [(1, "b"), (2, "c"), (30, "b"), (40, "a2")]
    put(table, "d2", [(1, "b2")])                             # without the row it had in another range
    assert seen(table) == [(1, "b2"), (2, "c"), (40, "a2")]
    table.withdraw("d2")
    table.withdraw("d2")
    assert seen(table) == [(1, "a2"), (2, "c"), (40, "a2")]
    assert {batch for batch, _ in table.partitions()} == {"d1", "d3"}
    table.withdraw("d1")
    table.withdraw("d3")
    assert seen(table) == [] and not table.partitions()


def test_merging_drops_replaced_rows_only(table, spark):
    assert table.merge() is None
    put(table, "d1", [(1, "a"), (2, "a"), (11, "a"), (21, "a")])
    put(table, "d2", [(1, "b"), (11, "b")])
    put(table, "d3", [(11, "c")])
    want = seen(table)
    assert table.merge() == "d3"
    spark.catalog.refreshTable(table.name)
    assert spark.table(table.name).count() == 4 and seen(table) == seen(table, merged_through="d3") == want
    put(table, "d4", [(2, "d")])
    assert seen(table, merged_through="d3") == [(1, "b"), (2, "d"), (11, "c"), (21, "a")]
    assert table.merge("d3") == "d4" and len(seen(table)) == 4

"""Table writes: partition overwrite, keyed upserts and the column-level merge."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from pitwall.sinks.tables import (DuplicateKeyError, overwrite_partitions, replace_partitions, upsert_columns,
                                  upsert_rows, write_declared_schema)


@pytest.fixture()
def db(spark, scratch):
    name = f"sink_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_overwrite_partitions_leaves_other_partitions(spark, db):
    t = f"{db}.p"
    overwrite_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "k int, part string"), t, ["part"])
    overwrite_partitions(spark.createDataFrame([(3, "a")], "k int, part string"), t, ["part"])
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [(2, "b"), (3, "a")]


def test_replace_partitions_empties_those_without_rows(spark, db):
    t = f"{db}.r"
    overwrite_partitions(spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, 4)], "k int, part int"), t, ["part"])
    replace_partitions(spark.createDataFrame([(5, 1)], "k int, part int"), t, "part", [1, 2, None])
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [(4, 4), (5, 1)]


def test_upsert_rows_replay_is_idempotent_with_null_key(spark, db):
    t = f"{db}.u"
    batch = spark.createDataFrame([(1, None, 10.0, 0), (2, 5, 20.0, 1)], "a int, b int, v double, part int")
    upsert_rows(batch, t, ["a", "b"], ["part"])
    upsert_rows(batch, t, ["a", "b"], ["part"])
    assert spark.table(t).count() == 2
    upsert_rows(spark.createDataFrame([(2, 5, 99.0, 1), (3, 1, 1.0, 1)], "a int, b int, v double, part int"),
                t, ["a", "b"], ["part"])
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [(1, None, 10.0, 0), (2, 5, 99.0, 1),
                                                                  (3, 1, 1.0, 1)]


def test_upsert_rows_rejects_duplicate_keys_and_ignores_empty_batch(spark, db):
    t = f"{db}.d"
    upsert_rows(spark.createDataFrame([(1, 1.0, 0)], "a int, v double, part int"), t, ["a"], ["part"])
    with pytest.raises(DuplicateKeyError):
        upsert_rows(spark.createDataFrame([(1, 2.0, 0), (1, 3.0, 0)], "a int, v double, part int"), t, ["a"],
                    ["part"])
    upsert_rows(spark.createDataFrame([], "a int, v double, part int"), t, ["a"], ["part"])
    assert [tuple(r) for r in spark.table(t).collect()] == [(1, 1.0, 0)]


def test_upsert_columns_updates_only_listed_columns(spark, db):
    t = f"{db}.c"
    write_declared_schema(spark, t, "k int, team string, position int, points int, created_date timestamp, "
                                    "updated_date timestamp, part int", ["part"])
    first = spark.createDataFrame([(1, "Old", 3, 4.5, 0)], "k int, team string, position int, points double, part int")
    upsert_columns(first.withColumn("points", F.col("points").cast("int")), t, ["k"], ["position", "points"],
                   ["part"])
    row = spark.table(t).collect()[0]
    assert row.points == 4 and row.updated_date is None and row.created_date is not None
    second = spark.createDataFrame([(1, "New", 12, 0, 0), (2, "Other", 1, 25, 0)],
                                   "k int, team string, position int, points int, part int")
    upsert_columns(second, t, ["k"], ["position", "points"], ["part"])
    rows = {r.k: r for r in spark.table(t).collect()}
    assert rows[1].position == 12 and rows[1].team == "Old" and rows[1].updated_date is not None
    assert rows[1].created_date == row.created_date
    assert rows[2].updated_date is None and rows[2].team == "Other"


def test_upsert_columns_finds_a_key_stored_under_another_partition(spark, db):
    t = f"{db}.m"
    columns = "k int, points int, part int"
    write_declared_schema(spark, t, "k int, points int, created_date timestamp, updated_date timestamp, part int", ["part"])
    upsert_columns(spark.createDataFrame([(1, 5, 2020), (2, 6, 2020), (3, 7, None)], columns), t, ["k"], ["points"], ["part"])
    rewritten = upsert_columns(spark.createDataFrame([(1, 9, 2021), (3, 8, 2021), (4, 1, 2022)], columns), t, ["k"],
                               ["points"], ["part"])
    assert sorted((r.k, r.points, r.part) for r in spark.table(t).collect()) == [
        (1, 9, 2020), (2, 6, 2020), (3, 8, None), (4, 1, 2022)]
    assert {p for p, in rewritten} == {2020, None, 2021, 2022}

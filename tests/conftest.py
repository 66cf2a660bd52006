"""Shared fixtures: a local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from pitwall.session import build_session

TABLES = ["circuits", "races", "constructors", "drivers", "results", "qualifying", "pit_stops", "lap_times"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "pitwall-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitwall-ckpt-"))
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return sorted((tuple(_norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def sql_rows(landing_dir: str, sql: str, cols: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing_dir}/{t}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in result.fetchall()), key=repr)


def assert_matches_sql(df, landing_dir: str, sql: str, drop: tuple = ()) -> None:
    cols = [c for c in df.columns if c not in drop]
    got, want = rows_of(df, cols), sql_rows(landing_dir, sql, cols)
    assert len(got) == len(want)
    assert got == want

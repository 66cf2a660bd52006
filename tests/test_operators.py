"""Validation rules, ranking, ordering statistics and column functions on hand-made rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from pitwall.functions.columns import (concat_strings, modern_points, parse_timestamp, position_score,
                                       timing_ms)
from pitwall.operators import validate
from pitwall.operators.conform import pick_one
from pitwall.operators.ranking import competition_rank, top_k_with_ties
from pitwall.operators.stats import median, nearest_rank
from pitwall.sources.landing import with_file_date
from pitwall.sources.schemas import FEEDS, RESULTS

RESULT_COLS = [f.name for f in RESULTS.fields]


def results_rows(spark, rows):
    full = [tuple(r.get(c) for c in RESULT_COLS) + (r.get("file_date", "2021-03-21"),) for r in rows]
    return spark.createDataFrame(full, with_file_date(RESULTS))


def test_lowest_result_id_survives_and_conflicts_are_quarantined(spark):
    raw = results_rows(spark, [
        {"resultId": 9, "raceId": 1, "driverId": 1, "grid": 3},
        {"resultId": 7, "raceId": 1, "driverId": 1, "grid": 2},
        {"resultId": 7, "raceId": 1, "driverId": 1, "grid": 2},          # exact repeat
        {"resultId": 5, "raceId": 2, "driverId": 1, "grid": 1},
        {"resultId": 5, "raceId": 2, "driverId": 1, "grid": 4},          # same id, differing row
        {"resultId": None, "raceId": 2, "driverId": 3},                  # null key
    ])
    feed = FEEDS["results"]
    kept = validate.fact_rows(raw, feed).collect()
    assert [(r.resultId, r.grid) for r in kept] == [(7, 2)]
    counts = {r.reason: r.quarantined_rows for r in validate.quarantine_counts(raw, feed).collect()}
    assert counts == {"null_key": 1, "conflicting_key": 2}


def test_laps_of_a_batch_are_judged_in_one_shuffle(spark):
    rows = [(1, 7, 1, 90), (1, 7, 1, 90), (1, 7, 2, 88), (1, 7, 2, 89), (2, 7, 1, None), (None, 7, 1, 80)]
    raw = spark.createDataFrame([(race, d, lap, 1, None, ms, "d1") for race, d, lap, ms in rows],
                                with_file_date(FEEDS["lap_times"].schema))
    judged = validate.judged_rows(raw, FEEDS["lap_times"], F.floor(F.col("raceId") / 200))
    assert sorted((r.raceId, r.lap, r.copies) for r in judged.collect()) == [(1, 1, 1), (1, 2, 2), (1, 2, 2), (2, 1, 1)]
    rejected = validate.quarantined_rows(raw, FEEDS["lap_times"])
    assert sorted(r.reason for r in rejected.collect()) == ["conflicting_key", "conflicting_key", "null_key"]
    plan = spark.createDataFrame(raw.rdd, raw.schema).transform(lambda df: validate.quarantined_rows(df, FEEDS["lap_times"]))
    # One shuffle removes copies of rows without a key, the other judges all rows that have one.
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_only_rows_that_share_a_key_are_compared_whole(spark):
    laps = [(1, 7, 1, 90), (1, 7, 1, 90), (1, 7, 2, 88), (1, 7, 2, 89), (1, 7, 2, 89), (2, 7, 1, None), (None, 7, 1, 80)]
    raw = spark.createDataFrame([(race, d, lap, 1, None, ms, "d1") for race, d, lap, ms in laps],
                                with_file_date(FEEDS["lap_times"].schema))
    counted = validate.counted_rows(raw, FEEDS["lap_times"])
    assert "HashAggregate" not in counted._jdf.queryExecution().executedPlan().toString()
    judged = validate.judged_shared_rows(counted, FEEDS["lap_times"])
    assert sorted((r.lap, r.milliseconds, r.copies) for r in judged.collect()) == [(1, 90, 1), (2, 88, 2), (2, 89, 2)]
    loaded = validate.loaded_rows(counted, judged)
    assert loaded.columns == raw.columns
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, validate.fact_rows(raw, FEEDS["lap_times"]).collect()))


def test_dimension_keeps_smallest_ref_nulls_last(spark):
    rows = [(1, "b", "B"), (1, "a", "A"), (1, None, "N"), (2, None, "X"), (None, "z", "Z"), (1, "a", "A")]
    df = spark.createDataFrame([(i, r, n, None, None, None, None, None, None, "d1") for i, r, n in rows],
                               with_file_date(FEEDS["circuits"].schema))
    kept = {r.circuitId: r.circuitRef for r in validate.dimension_rows(df, FEEDS["circuits"]).collect()}
    assert kept == {1: "a", 2: None}
    counts = {r.reason: r.quarantined_rows for r in validate.quarantine_counts(df, FEEDS["circuits"]).collect()}
    assert counts == {"null_key": 1, "repeated_id": 2}


def test_competition_rank_ties_share_and_skip(spark):
    df = spark.createDataFrame([("x", 50.0, 2), ("y", 50.0, 2), ("z", 50.0, 1), ("w", None, 9)],
                               "name string, points double, wins int")
    ranked = {r.name: r.rank for r in competition_rank(df, [("points", True), ("wins", True)]).collect()}
    assert ranked == {"x": 1, "y": 1, "z": 3, "w": 4}


def test_competition_rank_within_groups_and_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), (2020, 5.0)], "season int, v double")
    got = sorted((r.season, r.v, r.rank) for r in
                 competition_rank(df, [("v", True)], ["season"]).collect() if r.season is None)
    assert got == [(None, 1.0, 2), (None, 2.0, 1)]


def test_top_k_keeps_ties_at_k(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([9, 8, 7, 7, 7, 1])], "id int, v int")
    assert top_k_with_ties(df, [("v", True)], 3).count() == 5


def test_pick_one_greatest_batch_then_lowest_id(spark):
    df = spark.createDataFrame([(1, "d1", 5), (1, "d2", 9), (1, "d2", 7), (2, "d1", 1)],
                               "k int, file_date string, id int")
    got = sorted(tuple(r) for r in pick_one(df, ["k"], [("file_date", True), ("id", False)]).collect())
    assert got == [(1, "d2", 7), (2, "d1", 1)]


def test_nearest_rank_and_median_match_brute_force(spark):
    rng = random.Random(7)
    values = [(g, rng.randint(1, 40)) for g in range(4) for _ in range(rng.randint(1, 25))]
    df = spark.createDataFrame(values, "g int, v int")
    got = {r.g: (r.n, r.p10, r.p50, r.p90) for r in nearest_rank(df, ["g"], "v", {"p10": 10, "p50": 50,
                                                                                "p90": 90}).collect()}
    for g in range(4):
        xs = sorted(v for gg, v in values if gg == g)
        n = len(xs)
        want = tuple(xs[math.ceil(p * n / 100) - 1] for p in (10, 50, 90))
        assert got[g] == (n, *want)
    med = {r.g: r.m for r in df.groupBy("g").agg(median("v").alias("m")).collect()}
    for g in range(4):
        xs = sorted(v for gg, v in values if gg == g)
        n = len(xs)
        assert med[g] == (xs[n // 2] if n % 2 else (xs[n // 2 - 1] + xs[n // 2]) / 2)


def test_column_functions(spark):
    df = spark.createDataFrame([("A", None, "2021-03-21", "\\N", 1, "1:23.456"),
                                ("A", "B", "2021-03-21", "14:00:00", 11, "1:63.456")],
                               "f string, s string, d string, t string, p int, lt string")
    rows = df.select(concat_strings("f", "s").alias("name"), parse_timestamp("d", "t").alias("ts"),
                     position_score("p").alias("score"), modern_points("p").alias("mp"),
                     timing_ms("lt").alias("ms")).collect()
    assert rows[0].name is None and rows[1].name == "A B"
    assert rows[0].ts is None and rows[1].ts is not None
    assert [r.score for r in rows] == [10, 0] and [r.mp for r in rows] == [25, 0]
    assert [r.ms for r in rows] == [83456, None]


def test_top_ten_scoring_drops_eleventh_and_null(spark):
    df = spark.createDataFrame([(1,), (10,), (11,), (None,)], "position int")
    kept = df.filter(F.col("position") <= 10).select(position_score("position").alias("s")).collect()
    assert sorted(r.s for r in kept) == [1, 10]


def test_dimension_tie_rule_compares_the_kept_column_first(spark):
    # Two made-up versions of race 7 in one snapshot: the smaller url wins even
    # though its other columns sort later.
    rows = [(7, 1990, 9, 1, "Z", "d", "t", "a-url", "b1"), (7, 1990, 1, 1, "A", "d", "t", "b-url", "b1")]
    df = spark.createDataFrame(rows, with_file_date(FEEDS["races"].schema))
    kept = validate.dimension_rows(df, FEEDS["races"]).collect()
    assert [(r.round, r.url) for r in kept] == [(9, "a-url")]


def test_ranks_over_everything_equal_sorted_places(spark):
    values = [(float((i * 37) % 101), i % 3 or None) for i in range(900)] + [(None, 1)] * 5
    df = spark.createDataFrame(values, "v double, w int")
    order = [("v", True), ("w", False)]
    worse = lambda r: (r[0] is None, -(r[0] or 0), r[1] is None, r[1] or 0)
    places = sorted(map(worse, values))
    want = sorted((worse(v), places.index(worse(v)) + 1) for v in values)
    ranked = competition_rank(df, order)
    assert sorted((worse((r.v, r.w)), r.rank) for r in ranked.collect()) == want
    assert "SinglePartition" not in "".join(
        line for line in ranked._jdf.queryExecution().executedPlan().toString().splitlines() if "Window" in line)
    for k in (1, 7, 899, 2000):
        got = sorted((worse((r.v, r.w)), r.rank) for r in top_k_with_ties(df, order, k).collect())
        assert got == [row for row in want if row[1] <= k]
    assert competition_rank(df.limit(0), order).count() == top_k_with_ties(df.limit(0), order, 3).count() == 0


def test_top_k_within_groups_is_limited_before_the_shuffle(spark):
    df = spark.createDataFrame([(i % 4 or None, i // 8) for i in range(400)], "g int, v int")
    top = top_k_with_ties(df, [("v", False)], 3, ["g"])
    assert sorted((r.g or 0, r.v, r.rank) for r in top.collect()) == [
        (g, v, 2 * v + 1) for g in range(4) for v in (0, 1) for _ in range(2)]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan.split("Exchange hashpartitioning")[1]

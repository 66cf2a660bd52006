"""Title clinch, undercuts and stop clusters checked against their definitions."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from pitwall.plans import pits, seasons
from pitwall.plans.processed import Processed
from pitwall.sources.landing import Landing, with_file_date
from pitwall.sources.schemas import FEEDS


def test_title_clinch_is_the_first_safe_round(spark, data_dir):
    proc = Processed(Landing(spark, f"{data_dir}/sf0.01"))
    entries = proc.entries().filter(F.col("round").isNotNull()).collect()
    by_season = collections.defaultdict(list)
    for e in entries:
        by_season[e.race_year].append(e)
    want = {}
    for year, rows in by_season.items():
        rounds = sorted({r.round for r in rows})
        totals = collections.Counter()
        for r in rows:
            totals[r.driver_id] += r.points or 0.0
        top = max(totals.values())
        leaders = [d for d, p in totals.items() if p == top]
        if len(leaders) != 1:
            continue
        champ = leaders[0]
        race_max = collections.defaultdict(float)
        for r in rows:
            race_max[(r.round, r.race_id)] = max(race_max[(r.round, r.race_id)], r.points or 0.0)
        for rnd in rounds:
            pts = collections.Counter()
            for r in rows:
                if r.round <= rnd:
                    pts[r.driver_id] += r.points or 0.0
            if champ not in pts:
                continue
            rival = max([p for d, p in pts.items() if d != champ], default=0.0)
            remaining = sum(v for (ro, _), v in race_max.items() if ro > rnd)
            if pts[champ] - rival > remaining:
                want[year] = (champ, rnd)
                break
    got = {r.race_year: (r.driver_id, r.clinch_round) for r in seasons.title_clinch_race(proc).collect()}
    assert got == want


def test_undercuts_follow_the_definition(spark, data_dir):
    proc = Processed(Landing(spark, f"{data_dir}/sf0.01"))
    rows = pits.undercut_success(proc).collect()
    assert rows
    for r in rows:
        assert r.position_before >= 2 and 0 <= r.gap_before_ms <= 3000
        assert r.pit_lap < r.rival_pit_lap <= r.pit_lap + 5
        assert r.success == (r.position_after < r.rival_position_after)


def test_pit_clusters_are_ordered_by_duration(spark, data_dir):
    proc = Processed(Landing(spark, f"{data_dir}/sf0.01"))
    out = pits.pit_duration_clusters(proc).collect()
    totals = {r.cluster: 0 for r in out}
    for r in out:
        totals[r.cluster] += r.stops
    assert set(totals) <= set(pits.CLUSTER_NAMES)
    stops = proc.fact("pit_stops").filter((F.col("milliseconds") > 0)).join(
        proc.dimension("races").select("race_id"), "race_id").count()
    assert sum(totals.values()) == stops
    bounds = {}
    for r in out:
        lo, hi = bounds.get(r.cluster, (r.min_ms, r.max_ms))
        bounds[r.cluster] = (min(lo, r.min_ms), max(hi, r.max_ms))
    present = [c for c in pits.CLUSTER_NAMES if c in bounds]
    assert all(bounds[a][1] < bounds[b][0] for a, b in zip(present, present[1:]))


def test_stops_that_took_equally_long_are_one_weighted_row(spark, tmp_path):
    times = [21_000, 21_000, 21_000, 22_000, 26_000, 26_000, 900_000, None, 0]
    landing = Landing(spark, str(tmp_path))
    for name, rows in {"races": [(1, 2020), (2, 2020)],
                       "pit_stops": [(1 + i % 2, i, 1, ms) for i, ms in enumerate(times)]}.items():
        names = {"races": ["raceId", "year"], "pit_stops": ["raceId", "driverId", "stop", "milliseconds"]}[name]
        schema = with_file_date(FEEDS[name].schema)
        full = [tuple({**dict(zip(names, row)), "file_date": "2021-03-21"}.get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(landing.path(name))
    proc = Processed(landing)
    assert {(r.race_year, r.milliseconds, r.stops) for r in pits.stop_times(proc).collect()} == {
        (2020, 21_000, 3), (2020, 22_000, 1), (2020, 26_000, 2), (2020, 900_000, 1)}
    assert sum(r.stops for r in pits.pit_duration_clusters(proc).collect()) == 7

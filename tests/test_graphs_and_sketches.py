"""Graph, sketch and sampling jobs checked against brute force on the same rows."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from pitwall.operators.sampling import stratified_sample
from pitwall.plans import graphs, sketches
from pitwall.plans.processed import Processed
from pitwall.sources.landing import Landing


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def proc(request, spark, data_dir):
    return Processed(Landing(spark, f"{data_dir}/{request.param}"))


def teammate_graph(proc):
    entries = proc.entries().select("driver_id", "constructor_id", "race_year").collect()
    nodes = {r.driver_id for r in entries}
    groups = collections.defaultdict(set)
    for r in entries:
        if r.constructor_id is not None:
            groups[(r.constructor_id, r.race_year)].add(r.driver_id)
    adj = collections.defaultdict(set)
    for members in groups.values():
        for a in members:
            adj[a] |= members - {a}
    return nodes, adj


def test_components_match_depth_first_search(proc):
    nodes, adj = teammate_graph(proc)
    want = {}
    for n in sorted(nodes):
        if n in want:
            continue
        seen, stack = {n}, [n]
        while stack:
            for y in adj[stack.pop()] - seen:
                seen.add(y)
                stack.append(y)
        want.update({x: (min(seen), len(seen)) for x in seen})
    got = {r.driver_id: (r.component_id, r.component_size) for r in graphs.teammate_components(proc).collect()}
    assert got == want


def test_hops_match_breadth_first_search(proc):
    nodes, adj = teammate_graph(proc)
    want = {}
    if 1 in nodes:
        want, queue = {1: 0}, collections.deque([1])
        while queue:
            x = queue.popleft()
            for y in adj[x]:
                if y not in want:
                    want[y] = want[x] + 1
                    queue.append(y)
    assert {r.driver_id: r.hops for r in graphs.teammate_hops(proc).collect()} == want


def test_approximations_stay_within_their_bounds(proc):
    laps = proc.fact("lap_times").join(proc.dimension("races").filter(F.col("circuit_id").isNotNull())
                                       .select("race_id", "circuit_id"), "race_id").collect()
    drivers, times = collections.defaultdict(set), collections.defaultdict(list)
    for r in laps:
        drivers[r.circuit_id].add(r.driver_id)
        if r.milliseconds is not None:
            times[r.circuit_id].append(r.milliseconds)
    approx = {r.circuit_id: r.approx_drivers for r in sketches.approx_distinct_drivers_per_circuit(proc).collect()}
    assert set(approx) == set(drivers)
    assert all(abs(approx[c] - len(d)) <= math.ceil(0.05 * len(d)) for c, d in drivers.items())
    for r in sketches.approx_lap_time_quantiles(proc).collect():
        xs = sorted(times[r.circuit_id])
        assert r.n == len(xs)
        for p, v in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            assert v in xs
            assert abs(sum(1 for x in xs if x <= v) - math.ceil(p * len(xs))) <= 0.01 * len(xs)


def test_heavy_hitters_report_exactly_the_frequent_drivers(proc):
    counts = collections.Counter(r.driver_id for r in proc.fact("lap_times").select("driver_id").collect())
    n = sum(counts.values())
    got = {r.driver_id: r.approx_laps for r in sketches.heavy_hitter_drivers_by_laps(proc).collect()}
    assert {d for d, f in counts.items() if f >= 0.01 * n} <= set(got)
    assert all(counts[d] >= 0.009 * n and abs(f - counts[d]) <= 0.001 * n for d, f in got.items())


def test_stratified_sample_has_exact_sizes_and_true_rows(proc):
    laps = proc.fact("lap_times").select("race_id", "driver_id", "lap", "position", "time", "milliseconds")
    sample = sketches.stratified_lap_sample(proc, seed=7)
    sizes = {r.race_id: r.c for r in sample.groupBy("race_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    totals = {r.race_id: r.c for r in laps.groupBy("race_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert sizes == {race: math.ceil(m / 100) for race, m in totals.items()}
    assert sample.exceptAll(laps).count() == 0
    assert sample.exceptAll(sketches.stratified_lap_sample(proc, seed=7)).count() == 0


def test_stratified_sample_is_uniform_within_a_stratum(spark):
    # Made-up strata: one of 40 rows, one of 3 rows; draw 25% from each, many seeds.
    df = spark.createDataFrame([(g, i) for g, n in ((1, 40), (2, 3)) for i in range(n)], "g int, i int")
    hits = collections.Counter()
    for seed in range(40):
        rows = stratified_sample(df, ["g"], ["g", "i"], 0.25, seed=seed, buckets=4).collect()
        assert collections.Counter(r.g for r in rows) == {1: 10, 2: 1}
        hits.update(r.i for r in rows if r.g == 1)
    assert len(hits) > 30


def test_pagerank_matches_dense_power_iteration(spark, data_dir):
    import numpy as np
    proc = Processed(Landing(spark, f"{data_dir}/sf0.001"))
    got = {r.driver_id: (r.score, r.score_rank) for r in graphs.driver_beat_pagerank(proc).collect()}
    races = collections.defaultdict(list)
    for r in proc.entries().filter("position is not null").select("race_id", "driver_id", "position").collect():
        races[r.race_id].append((r.driver_id, r.position))
    races = {k: v for k, v in races.items() if len(v) >= 2}
    nodes = sorted({d for v in races.values() for d, _ in v})
    idx = {d: i for i, d in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for members in races.values():
        for a, pa in members:
            for b, pb in members:
                if pb < pa:
                    weights[idx[a], idx[b]] += 1
    out = weights.sum(1)
    walk = np.array([weights[i] / out[i] if out[i] else np.full(len(nodes), 1 / len(nodes))
                     for i in range(len(nodes))])
    rank = np.full(len(nodes), 1 / len(nodes))
    for _ in range(3000):
        rank = 0.15 / len(nodes) + 0.85 * rank @ walk
    assert set(got) == set(nodes)
    assert sum(abs(got[d][0] - rank[idx[d]]) for d in nodes) < 1e-12
    ordered = sorted(got.values(), key=lambda x: -x[0])
    assert ordered[0][1] == 1 and all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))

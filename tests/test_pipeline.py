"""The stored pipeline: batch-by-batch loads equal a full recompute, replays are
idempotent, stopped backfills resume exactly and rebuilds start from scratch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.plans import lakehouse as lhm
from pitwall.plans import presentation as pres
from pitwall.plans.processed import Processed
from pitwall.sources.landing import Landing
from pitwall.sources.schemas import FEEDS
from tests.conftest import assert_matches_sql, rows_of

AUDIT = ("ingestion_date", "created_date", "updated_date")


def contents(df):
    return rows_of(df, [c for c in df.columns if c not in AUDIT])


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    return Landing(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def loaded(spark, landing, tmp_path_factory):
    lh = lhm.Lakehouse(spark, str(tmp_path_factory.mktemp("lake")), name="t_loaded")
    lhm.backfill(lh, landing)
    return lh


def test_backfill_equals_full_recompute(loaded, landing):
    proc = Processed(landing)
    for name in FEEDS:
        want = proc.dimension(name) if FEEDS[name].kind == "dimension" else proc.fact(name)
        assert contents(loaded.read(name)) == contents(want), name
    rr = pres.race_results(proc)
    assert contents(loaded.read("race_results")) == contents(rr)
    assert contents(loaded.read("driver_standings")) == contents(pres.driver_standings(rr))
    assert contents(loaded.read("constructor_standings")) == contents(pres.constructor_standings(rr))


def test_scoring_after_all_batches_keeps_every_final_top_ten_pair(loaded, landing):
    proc = Processed(landing)
    final = pres.scored_rows(proc.fact("results"), proc).select("driver_id", "race_id").distinct()
    stored = loaded.read("calculated_race_results").select("driver_id", "race_id")
    assert rows_of(stored) == rows_of(final)


def test_replaying_a_batch_changes_only_load_instants(loaded, landing):
    before = {n: contents(loaded.read(n)) for n in list(FEEDS) + list(lhm.PRESENTATION)}
    last = landing.batches("results")[-1]
    for name in ("results", "pit_stops", "lap_times", "qualifying"):
        lhm.load_fact(loaded, landing, name, last)
    for fn in lhm.PRESENT_STEPS.values():
        fn(loaded, last)
    after = {n: contents(loaded.read(n)) for n in before}
    assert after == before


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return Landing(spark, f"{data_dir}/sf0.001")


def expected_tables(landing):
    proc = Processed(landing)
    rr = pres.race_results(proc)
    want = {n: (proc.dimension(n) if FEEDS[n].kind == "dimension" else proc.fact(n)) for n in FEEDS}
    want.update(race_results=rr, driver_standings=pres.driver_standings(rr),
                constructor_standings=pres.constructor_standings(rr))
    return want


def test_torn_backfill_resumes_from_another_catalog_to_the_same_tables(spark, small, tmp_path):
    lh = lhm.Lakehouse(spark, str(tmp_path / "lake"), name="t_resume")
    lhm.run_waves(lh, lhm.backfill_waves(lh, small)[:2])
    pending = small.fact_batches()[1]
    lh.log("started", [("ingest:results", pending)])
    lhm.load_fact(lh, small, "results", pending)        # written but never completed,
    results = lh.versions("results")
    results.empty_partitions({min(results.partitions(pending))})        # and a partition is missing
    reopened = lhm.Lakehouse(spark, str(tmp_path / "lake"), name="t_reopened")
    assert len(reopened.steps("completed")) == 8
    lhm.resume_backfill(reopened, small)
    for name, want in expected_tables(small).items():
        assert contents(reopened.read(name)) == contents(want), name


def test_rebuild_gives_first_load_counts(spark, small, tmp_path):
    lh = lhm.Lakehouse(spark, str(tmp_path / "lake"), name="t_rebuild")
    lhm.run_waves(lh, lhm.backfill_waves(lh, small)[:2])
    counts = {(r.layer, r.table_name): r.row_count for r in lhm.rebuild_layers(lh, small).collect()}
    want = {n: df.count() for n, df in expected_tables(small).items()}
    assert {t: c for (_, t), c in counts.items() if t in want} == want
    assert len(counts) == 12


def test_batches_run_one_by_one_equal_a_full_recompute(spark, landing, tmp_path):
    lh = lhm.Lakehouse(spark, str(tmp_path / "lake"), name="t_single")
    for batch in landing.fact_batches():
        lhm.run_batch(lh, landing, batch)
    for name, want in expected_tables(landing).items():
        assert contents(lh.read(name)) == contents(want), name


def test_a_date_that_only_one_feed_has_is_loaded(spark, small, tmp_path):
    root = tmp_path / "landing"
    for name in FEEDS:
        rows = small.feed(name)
        if name == "results":
            rows = rows.filter(F.col("file_date") != small.fact_batches()[-1])
        rows.write.parquet(f"{root}/{name}.parquet")
    lh = lhm.Lakehouse(spark, str(tmp_path / "lake"), name="t_dates")
    lhm.backfill_ingest(lh, Landing(spark, str(root)))
    assert contents(lh.read("lap_times")) == contents(Processed(small).fact("lap_times"))


def test_run_batch_reports_and_is_idempotent(spark, small, tmp_path):
    landing = small
    lh = lhm.Lakehouse(spark, str(tmp_path / "lake"), name="t_batch")
    last = landing.batches("results")[-1]
    first = {r.table_name: r.row_count for r in lhm.run_batch(lh, landing, last).collect()}
    again = {r.table_name: r.row_count for r in lhm.run_batch(lh, landing, last).collect()}
    assert first == again
    assert first["results"] == lh.read("results").filter(F.col("file_date") == last).count()
    assert set(first) == {"results", "pit_stops", "lap_times", "qualifying", "race_results", "driver_standings",
                          "constructor_standings", "calculated_race_results"}


def test_audits_match_sql(loaded, data_dir):
    landing_dir = f"{data_dir}/odd"
    assert_matches_sql(lhm.load_audit(loaded), landing_dir, lhm.BACKFILL_INGEST_SQL)
    assert_matches_sql(lhm.presentation_audit(loaded), landing_dir, lhm.BACKFILL_PRESENTATION_SQL)
    assert_matches_sql(lhm.layer_counts(loaded), landing_dir, lhm.LAYER_COUNTS_SQL)

"""Corrections to the stored layers end where a full recompute of what remains would."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.plans import lakehouse as lhm
from pitwall.plans import presentation as pres
from pitwall.plans import reports, upkeep
from pitwall.plans.processed import Processed
from pitwall.sources.landing import Landing
from pitwall.sources.schemas import DIMENSIONS, FACTS, FEEDS
from tests.conftest import rows_of
from tests.test_pipeline import contents

FAULTY = "2021-03-28"


def tables_from(landing, proc=None):
    """Every stored table as one recompute over the landing feeds gives it."""
    proc = proc or Processed(landing)
    rr = pres.race_results(proc)
    scored = pres.scored_pairs(pres.scored_rows(proc.fact("results"), proc))
    return {**{name: proc.fact(name) for name in FACTS}, "race_results": rr,
            "driver_standings": pres.driver_standings(rr), "constructor_standings": pres.constructor_standings(rr),
            "calculated_race_results": scored, "season_scores": reports.season_scores(scored)}


def assert_holds(lh, want, names=None):
    for name in names or want:
        assert contents(lh.read(name)) == contents(want[name]), name


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    return Landing(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def store(spark, landing, tmp_path_factory):
    lh = lhm.Lakehouse(spark, str(tmp_path_factory.mktemp("lake")), name="t_upkeep")
    lhm.backfill(lh, landing)
    return lh


@pytest.fixture(scope="module")
def without_batch(spark, landing, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    for name in FEEDS:
        rows = landing.feed(name)
        (rows.filter(F.col("file_date") != FAULTY) if name in FACTS else rows).write.parquet(f"{root}/{name}.parquet")
    return Landing(spark, root)


def test_withdrawn_batch_leaves_what_a_load_without_it_gives(store, landing, without_batch):
    want, before = tables_from(without_batch), rows_of(store.read("driver_standings"))
    changes = upkeep.withdraw_batch(store, landing, FAULTY).collect()
    assert_holds(store, want)
    after = rows_of(store.read("driver_standings"))
    differing = {row[:3] for row in set(before) ^ set(after)}
    assert differing == {(c.race_year, c.driver_name, c.driver_nationality) for c in changes} and changes
    stamps = rows_of(store.read("race_results"))
    assert upkeep.withdraw_batch(store, landing, FAULTY).count() == 0
    assert rows_of(store.read("race_results")) == stamps


def test_a_withdrawn_batch_can_be_loaded_again_and_withdrawn_after_a_merge(store, landing, without_batch):
    lhm.run_batch(store, landing, FAULTY)
    full = tables_from(landing)
    assert_holds(store, full, [*FACTS, "race_results", "driver_standings"])
    upkeep.merge_versions(store)
    assert_holds(store, full, FACTS)
    upkeep.withdraw_batch(store, landing, FAULTY)
    assert_holds(store, tables_from(without_batch))
    lhm.run_batch(store, landing, FAULTY)


def test_newer_dimensions_bring_dropped_results_back(store, landing):
    newest = {name: landing.batches(name)[-1] for name in DIMENSIONS}
    assert len(set(newest.values())) == 1
    want = tables_from(landing, Processed(landing, dimension_batch=newest["races"]))
    before = {(r.race_id, r.driver_id): r for r in store.read("race_results").drop("ingestion_date").collect()}
    changes = {(c.race_id, c.driver_id): c.change for c in upkeep.refresh_dimensions(store, landing).collect()}
    assert_holds(store, want, ["race_results", "driver_standings", "constructor_standings"])
    after = {(r.race_id, r.driver_id): r for r in store.read("race_results").drop("ingestion_date").collect()}
    kinds = {key: "added" if key not in before else "removed" if key not in after else "changed"
             for key in before.keys() | after.keys() if before.get(key) != after.get(key)}
    assert changes == kinds and "added" in kinds.values()
    pairs = ["driver_id", "race_id"]
    assert set(rows_of(want["calculated_race_results"], pairs)) <= set(rows_of(store.read("calculated_race_results"), pairs))
    assert upkeep.refresh_dimensions(store, landing).count() == 0


def test_another_catalog_reads_the_same_tables(store, spark):
    reopened = lhm.Lakehouse(spark, store.root, name="t_upkeep_reopened")
    for name in (*FEEDS, *lhm.PRESENTATION):
        assert rows_of(reopened.read(name)) == rows_of(store.read(name)), name


def test_stored_leaderboards_equal_reports_on_the_stored_rows(store):
    scores = reports.season_scores(store.read("calculated_race_results"))
    assert rows_of(store.read("season_scores")) == rows_of(scores)
    report, _ = upkeep.LEADERBOARDS["top_driver_trend"]
    assert rows_of(report(store)) == rows_of(reports.top_driver_trend(scores))

"""Plan checks: filters reach the scan, projections are pruned and no job runs
row-at-a-time Python."""

from __future__ import annotations

from pitwall import jobs
from pitwall.plans.processed import Processed
from pitwall.sources.landing import Landing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_filter_and_columns_reach_the_parquet_scan(spark, data_dir):
    landing = Landing(spark, f"{data_dir}/sf0.001")
    plan = plan_of(landing.feed("results", "2021-03-28").select("resultId", "points"))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-28)]" in plan
    assert "ReadSchema: struct<resultId:bigint,points:double,file_date:string>" in plan


def test_key_filter_passes_validation_and_dedup_to_the_scan(spark, data_dir):
    proc = Processed(Landing(spark, f"{data_dir}/sf0.001"))
    plan = plan_of(proc.fact("lap_times").filter("race_id = 5"))
    assert "EqualTo(raceId,5)" in plan


def test_report_jobs_use_no_python_udfs(spark, data_dir):
    landing_dir = f"{data_dir}/sf0.001"
    for name in ["driver_standings", "all_time_driver_ranking", "top_team_trend", "championship_progression",
                 "lap_chart", "gap_to_leader", "tyre_degradation", "longest_streaks", "quarantine_report"]:
        plan = plan_of(getattr(jobs, name)(spark, landing_dir))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_lap_rows_are_shuffled_once(spark, data_dir):
    landing_dir = f"{data_dir}/sf0.001"
    for name in ["overtakes_per_race", "gap_to_leader", "lap_time_stats"]:
        assert plan_of(getattr(jobs, name)(spark, landing_dir)).count("Exchange ") == 1, name
    assert plan_of(Processed(Landing(spark, landing_dir)).fact("lap_times")).count("Exchange ") == 1


def test_sample_and_undercuts_read_the_laps_few_times(spark, data_dir):
    landing_dir = f"{data_dir}/sf0.001"
    for name, most in [("stratified_lap_sample", 3), ("undercut_success", 2)]:
        plan = plan_of(getattr(jobs, name)(spark, landing_dir))
        assert sum("FileScan" in line and "lap_times.parquet" in line for line in plan.splitlines()) <= most, name

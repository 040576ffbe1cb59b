"""Physical plan shape: pushdown, pruning, one shuffle per cleaning job, partial aggregates."""

from __future__ import annotations

import re
import tempfile

from compare import data_dir

from pitwall.operators.specs import SPECS, clean_table
from pitwall.plans import estimates, laps, pits, race_logs, refined, safety, steps
from pitwall.plans.cleaning import cleaned
from pitwall.sources import files
from pitwall.sources.files import parquet_sink, read_source, trusted_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _trusted_lake(spark) -> str:
    lake = tempfile.mkdtemp(prefix="pitwall-test-plan-")
    for t in refined.WIDE_SOURCES:
        parquet_sink(cleaned(spark, data_dir("sf0.001"), t), trusted_path(lake, t))
    return lake


def test_wide_table_pushes_year_filter_into_races_scan(spark):
    lake = _trusted_lake(spark)
    tables = [spark.read.parquet(trusted_path(lake, t)) for t in refined.WIDE_SOURCES]
    plan = _plan(refined.wide_table(*tables))
    assert "GreaterThan(races_year,2017)" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_cleaning_is_one_projection_and_one_shuffle(spark):
    raw = read_source(spark, data_dir("sf0.001"), "lap_times")
    plan = _plan(clean_table(raw, SPECS["lap_times"]))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,lap:string,position:string,time:string>" in plan


def test_analyses_aggregate_partially_before_the_shuffle(spark):
    wide = refined.wide_table_from_source(spark, data_dir("sf0.001"))
    for df in (safety.driver_collision_risk(wide), safety.circuit_accident_risk(wide)):
        plan = _plan(df)
        assert "partial_count" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_per_season_limits_before_the_shuffle(spark):
    src = data_dir("sf0.001")
    df = pits.fastest_pit_stops(cleaned(spark, src, "pit_stops"), cleaned(spark, src, "races"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_quantiles_and_counts_use_mergeable_sketches(spark):
    src = data_dir("sf0.001")
    q = laps.approx_lap_time_quantiles(cleaned(spark, src, "lap_times"), cleaned(spark, src, "races"))
    assert "partial_percentile_approx" in _plan(q)
    d = estimates.approx_distinct_drivers_per_season(cleaned(spark, src, "results"), cleaned(spark, src, "races"))
    assert "partial_hll_sketch_agg" in _plan(d)


def test_lap_analyses_shuffle_the_laps_once(spark):
    for query in (laps.gap_to_leader_from_source, laps.lap_time_outliers_from_source):
        assert _plan(query(spark, data_dir("sf0.001"))).count("Exchange hashpartitioning") == 1


def _dealt_by_rows(query, spark, monkeypatch) -> bool:
    """Whether the laps go to as many partitions as their rows fill, not to a number set by their size on disk."""
    monkeypatch.setattr(files, "TASK_ROWS", 100)
    source = data_dir("sf0.001")
    partitions = -(-read_source(spark, source, "lap_times").count() // 100)
    return bool(re.search(rf"hashpartitioning\([^)]*, {partitions}\), REPARTITION_BY_NUM", _plan(query(spark, source))))


def test_outlier_tasks_hold_a_bounded_number_of_laps(spark, monkeypatch):
    assert _dealt_by_rows(laps.lap_time_outliers_from_source, spark, monkeypatch)


def test_gap_to_leader_tasks_hold_a_bounded_number_of_laps(spark, monkeypatch):
    assert _dealt_by_rows(laps.gap_to_leader_from_source, spark, monkeypatch)


def test_gap_to_leader_sorts_the_laps_once_by_car_and_once_by_lap(spark):
    plan = _plan(laps.gap_to_leader_from_source(spark, data_dir("sf0.001")))
    assert plan.count("Sort [") == 2 and "HashAggregate" not in plan


def test_large_tables_are_dealt_without_sorting_whole_file_splits():
    assert files.partitions_for(1_200_000, cores=12) == 12
    assert files.partitions_for(120_000_000) == files.partitions_for(720_000_000) == files.UNSORTED_PARTITIONS
    # A task's rows stay bounded however large the table is.
    assert files.partitions_for(10**11) * files.MOST_TASK_ROWS >= 10**11


def test_race_time_check_tasks_hold_a_bounded_number_of_laps(spark, monkeypatch):
    assert _dealt_by_rows(laps.race_time_check_from_source, spark, monkeypatch)


def test_lap_consistency_tasks_hold_a_bounded_number_of_laps(spark):
    plan = _plan(laps.driver_lap_consistency_from_source(spark, data_dir("sf0.001")))
    # The laps are dealt by car before anything is gathered from them.
    assert re.search(r"hashpartitioning\(raceId#\d+, driverId#\d+, \d+\), REPARTITION_BY_NUM", plan)


def test_distinct_laps_are_dealt_before_they_are_compared(spark, monkeypatch):
    assert _dealt_by_rows(steps.distinct_lap_rows, spark, monkeypatch)


def test_car_logs_deal_the_laps_once(spark):
    plan = _plan(race_logs.race_car_logs_from_source(spark, data_dir("sf0.001")))
    assert len(re.findall("REPARTITION_BY_NUM", plan)) == 1 and "hashpartitioning(lapt_raceId" not in plan


def test_race_time_check_sends_results_only_to_their_laps(spark):
    plan = _plan(laps.race_time_check_from_source(spark, data_dir("sf0.001")))
    # Laps and results are shuffled once each, and neither goes to every task.
    assert "BroadcastExchange" not in plan and plan.count("Exchange hashpartitioning") == 2

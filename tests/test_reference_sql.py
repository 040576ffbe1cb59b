"""Library queries against their reference SQL in DuckDB, on the small and the odd tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, data_dir, duck_views

from pitwall.plans import (
    championship,
    cleaning,
    clustering,
    drivers,
    laps,
    maintained,
    people,
    pits,
    quality,
    refined,
    safety,
)
from pitwall.streaming import jobs as streams

CASES = {
    "wide_table": (refined.wide_table_from_source, refined.WIDE_TABLE_SQL),
    "results_enriched": (refined.results_enriched_from_source, refined.RESULTS_ENRICHED_SQL),
    "wide_table_preview": (refined.wide_table_preview, refined.WIDE_TABLE_PREVIEW_SQL),
    "driver_collision_risk": (safety.driver_collision_risk_from_source, safety.DRIVER_COLLISION_RISK_SQL),
    "driver_car_problems": (safety.driver_car_problems_from_source, safety.DRIVER_CAR_PROBLEMS_SQL),
    "circuit_accident_risk": (safety.circuit_accident_risk_from_source, safety.CIRCUIT_ACCIDENT_RISK_SQL),
    "status_by_season_pivot": (safety.status_by_season_pivot_from_source, safety.STATUS_BY_SEASON_PIVOT_SQL),
    "crash_rollup_circuit_season": (
        safety.crash_rollup_circuit_season_from_source, safety.CRASH_ROLLUP_CIRCUIT_SEASON_SQL),
    "driver_crash_rate_shrunk": (safety.driver_crash_rate_shrunk_from_source, safety.DRIVER_CRASH_RATE_SHRUNK_SQL),
    "driver_standings_recomputed": (
        championship.driver_standings_recomputed_from_source, championship.DRIVER_STANDINGS_RECOMPUTED_SQL),
    "standings_reconciliation": (
        championship.standings_reconciliation_from_source, championship.STANDINGS_RECONCILIATION_SQL),
    "season_champions": (championship.season_champions_from_source, championship.SEASON_CHAMPIONS_SQL),
    "constructor_season_points": (
        championship.constructor_season_points_from_source, championship.CONSTRUCTOR_SEASON_POINTS_SQL),
    "driver_career_summary": (drivers.driver_career_summary_from_source, drivers.DRIVER_CAREER_SUMMARY_SQL),
    "qualifying_best_times": (drivers.qualifying_best_times_from_source, drivers.QUALIFYING_BEST_TIMES_SQL),
    "entries_without_result": (drivers.entries_without_result_from_source, drivers.ENTRIES_WITHOUT_RESULT_SQL),
    "gap_to_leader": (laps.gap_to_leader_from_source, laps.GAP_TO_LEADER_SQL),
    "race_time_check": (laps.race_time_check_from_source, laps.RACE_TIME_CHECK_SQL),
    "lap_time_mismatches": (laps.lap_time_mismatches_from_source, laps.LAP_TIME_MISMATCHES_SQL),
    "lap_time_outliers": (laps.lap_time_outliers_from_source, laps.LAP_TIME_OUTLIERS_SQL),
    "circuit_lap_record": (laps.circuit_lap_record_from_source, laps.CIRCUIT_LAP_RECORD_SQL),
    "fastest_pit_stops": (pits.fastest_pit_stops_from_source, pits.FASTEST_PIT_STOPS_SQL),
    "pit_stop_position_change": (pits.pit_stop_position_change_from_source, pits.PIT_STOP_POSITION_CHANGE_SQL),
    "pit_lane_crowding": (pits.pit_lane_crowding_from_source, pits.PIT_LANE_CROWDING_SQL),
    "driver_row_history": (people.driver_row_history_from_source, people.DRIVER_ROW_HISTORY_SQL),
    "maintained_crash_counts": (
        maintained.maintained_crash_counts_from_source, maintained.MAINTAINED_CRASH_COUNTS_SQL),
    "clustered_lap_table": (clustering.clustered_lap_table_from_source, clustering.CLUSTERED_LAP_TABLE_SQL),
    "referential_integrity_report": (
        quality.referential_integrity_report_from_source, quality.REFERENTIAL_INTEGRITY_REPORT_SQL),
    "duplicate_key_report": (quality.duplicate_key_report_from_source, quality.DUPLICATE_KEY_REPORT_SQL),
    "clean_results": (cleaning.clean_results, cleaning.CLEAN_RESULTS_SQL),
    "clean_races": (cleaning.clean_races, cleaning.CLEAN_RACES_SQL),
    "live_race_positions": (streams.live_race_positions, streams.LIVE_RACE_POSITIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    query, sql = CASES[name]
    src = data_dir(folder)
    con = duck_views(src)
    want = con.execute(sql).fetchall()
    columns = [d[0] for d in con.description]
    assert_same_rows(query(spark, src), want, columns)

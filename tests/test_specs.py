"""Cleaning specs: exact trusted schemas, kept quirks, and name-based column lookup."""

from __future__ import annotations

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from pitwall.operators import columns as ops
from pitwall.operators.specs import SOURCE_TABLES, SPECS, clean_table
from pitwall.sources.files import read_source

TRUSTED_SCHEMAS = {
    "circuits": "cir_circuitId int, cir_name string, cir_location string, cir_country string",
    "constructor_results": "constRes_constructorResultsId int, constRes_raceId int, constRes_constructorId int, "
    "constRes_points float, constRes_status string",
    "constructor_standings": "consSt_constructorStandingsId int, consSt_raceId int, consSt_constructorId int, "
    "consSt_points float, consSt_position int, constSt_wins int",
    "constructors": "const_constructorId int, const_name string, const_nationality string",
    "driver_standings": "drivSt_driverStandingsId int, drivSt_raceId int, drivSt_driverId int, drivSt_points float, "
    "drivSt_position int, drivSt_wins int",
    "drivers": "driv_driverId int, driv_forename string, driv_surname string, driv_nationality string",
    "lap_times": "lapt_raceId int, lapt_driverId int, lapt_lap int, lapt_position int, lapt_time string",
    "pit_stops": "pits_raceId int, pits_driverId int, pits_stop int, pits_lap int, pits_time string, "
    "pits_duration string",
    "qualifying": "quali_qualify int, quali_raceId int, quali_driverId int, queali_constructorId int, "
    "quali_position int, quali_q1 string, quali_q2 string, quali_q3 string",
    "status": "statusId int, status string",
    "races": "races_raceId int, races_year int, races_round int, races_circuitId int, races_name string, "
    "races_date string, races_time string",
    "results": "res_resultId int, res_raceId int, res_driverId int, res_constructorId int, res_grid int, "
    "res_positionOrder int, res_points float, res_laps int, res_time string, res_milliseconds int, "
    "res_fastestLap int, res_rank int, res_fastestLapTime string, res_fastestLapSpeed string, res_statusId int",
    "sprint_results": "resultId string, raceId string, driverId int, constructorId int, grid int, position int, "
    "points float, laps int, time string, milliseconds int, fastestLap int, fastestLapTime string, statusId int, "
    "resultsId int",
    "seasons": "seasons_year int",
}


def _raw(spark, table, rows):
    columns = SPECS[table].raw_columns
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


@pytest.mark.parametrize("table", sorted(TRUSTED_SCHEMAS))
def test_trusted_schema_is_exact(spark, table):
    out = clean_table(_raw(spark, table, []), SPECS[table])
    assert out.schema.simpleString() == spark.createDataFrame([], TRUSTED_SCHEMAS[table]).schema.simpleString()


@pytest.mark.parametrize("table", SOURCE_TABLES)
def test_source_and_text_copy_clean_alike(spark, table):
    src = read_source(spark, data_dir("odd"), table)
    text = src.select(*[F.col(c).cast("string") for c in src.columns])
    a = clean_table(src, SPECS[table])
    b = clean_table(text, SPECS[table])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_distinct_runs_after_drop_and_cast(spark):
    # Made-up circuit rows for the test.
    rows = [
        {"circuitId": "1", "name": "A", "location": "L", "country": "C", "url": "u1"},
        {"circuitId": " 1 ", "name": "A", "location": "L", "country": "C", "url": "u2"},
        {"circuitId": "1", "name": " A", "location": "L", "country": "C", "url": "u3"},
    ]
    out = clean_table(_raw(spark, "circuits", rows), SPECS["circuits"]).collect()
    assert sorted((r[0], r[1]) for r in out) == [(1, " A"), (1, "A")]


def test_drivers_and_status_keep_repeats(spark):
    driver = {"driverId": "3", "forename": "Ann", "surname": "Lee", "nationality": "X"}
    assert clean_table(_raw(spark, "drivers", [driver, driver]), SPECS["drivers"]).count() == 2
    status = {"statusId": "1", "status": "Finished"}
    assert clean_table(_raw(spark, "status", [status, status]), SPECS["status"]).count() == 2


def test_results_fill_and_sprint_quirks(spark):
    # A made-up result row with damaged numbers, for the test.
    result = {
        "resultId": "10", "raceId": "5", "driverId": "1", "constructorId": "2", "grid": " 7 ", "positionOrder": "7.0",
        "points": "2.5", "laps": "n/a", "time": "\\N", "milliseconds": "\\N", "fastestLap": None, "rank": "3",
        "fastestLapTime": "\\N", "fastestLapSpeed": "\\N", "statusId": "1", "number": "44", "position": "\\N",
        "positionText": "R",
    }
    row = clean_table(_raw(spark, "results", [result]), SPECS["results"]).first()
    assert (row.res_grid, row.res_positionOrder, row.res_points, row.res_laps) == (7, 7, 2.5, None)
    assert (row.res_time, row.res_fastestLapTime, row.res_fastestLapSpeed) == ("-1", "-1", "\\N")
    sprint = {"resultId": "9", "raceId": " 5", "driverId": "1", "constructorId": "2", "time": "\\N", "statusId": "1"}
    srow = clean_table(_raw(spark, "sprint_results", [sprint]), SPECS["sprint_results"]).first()
    assert (srow.resultId, srow.raceId, srow.resultsId, srow.time) == ("9", " 5", 5, "\\N")


def test_columns_are_found_by_name_and_missing_ones_fail(spark):
    rows = [{"statusId": "4", "status": "Engine"}]
    reordered = _raw(spark, "status", rows).select("status", "statusId")
    assert clean_table(reordered, SPECS["status"]).first() == (4, "Engine")
    with pytest.raises(ValueError):
        clean_table(reordered.drop("status"), SPECS["status"])


def test_generic_column_operators(spark):
    df = spark.createDataFrame([(1, "a", None)], "a int, b string, c int")
    assert ops.drop_columns(df, ["b", "absent"]).columns == ["a", "c"]
    assert ops.rename_positional(df, ["x", "y", "z"]).columns == ["x", "y", "z"]
    with pytest.raises(ValueError):
        ops.rename_positional(df, ["x"])
    assert ops.rename_column(df, "a", "k").columns == ["k", "b", "c"]
    assert ops.derive_columns(df, {"a": F.col("a") + 1, "d": F.lit(2)}).first() == (2, "a", None, 2)
    assert ops.filter_threshold(df, "c", 0).count() == 0
    twice = df.unionByName(df)
    assert ops.distinct_rows(twice).count() == 1
    assert ops.distinct_rows(ops.distinct_rows(twice)).collect() == ops.distinct_rows(twice).collect()

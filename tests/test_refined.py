"""The wide table and the three safety analyses on a small hand-built case."""

from __future__ import annotations

import pytest

from pitwall.operators.specs import SPECS, clean_table
from pitwall.plans import refined, safety


def _raw(spark, table, rows):
    columns = SPECS[table].raw_columns
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up tables for the test.  Races as (id, year, circuit): 2017 is cut off, 99 has no circuit, 4 has no year.
    races = [("1", "2017", "10"), ("2", "2018", "10"), ("3", "2019", "99"), ("4", None, "10")]
    races = _raw(spark, "races", [{"raceId": r, "year": y, "circuitId": c, "name": "GP", "date": "2020-01-01"}
                                  for r, y, c in races])
    drivers = _raw(spark, "drivers", [{"driverId": d, "forename": f"F{d}", "surname": f"S{d}"} for d in ("1", "2")])
    status = _raw(spark, "status", [{"statusId": i, "status": s} for i, s in
                                    (("0", "Finished"), ("3", "Collision"), ("4", "Engine"))])
    circuits = _raw(spark, "circuits", [{"circuitId": "10", "name": "Ring", "country": "DE"}])
    results = [("1", "1", "1", "3"), ("2", "2", "1", "3"), ("3", "2", "2", "4"), ("4", "3", "1", "0"),
               ("5", "2", "77", "3"), ("6", "3", "2", None), ("7", "88", "1", "0"), ("8", "4", "1", "0")]
    results = _raw(spark, "results", [{"resultId": a, "raceId": b, "driverId": c, "statusId": d} for a, b, c, d in results])
    return {
        "results": clean_table(results, SPECS["results"]),
        "races": clean_table(races, SPECS["races"]),
        "drivers": clean_table(drivers, SPECS["drivers"]),
        "status": clean_table(status, SPECS["status"]),
        "circuits": clean_table(circuits, SPECS["circuits"]),
        "drivers_raw": drivers,
    }


def _wide(t, drivers=None):
    return refined.wide_table(t["results"], t["races"], drivers or t["drivers"], t["status"], t["circuits"])


def test_wide_table_rows_and_nulls(tables):
    wide = _wide(tables)
    assert len(wide.columns) == 32
    rows = {r.res_resultId: r for r in wide.collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6]
    assert rows[4].cir_circuitId is None and rows[4].races_circuitId == 99
    assert rows[5].driv_driverId is None and rows[5].res_driverId == 77
    assert rows[6].statusId is None and rows[6].status is None


def test_repeated_driver_rows_multiply_wide_rows(spark, tables):
    doubled = clean_table(tables["drivers_raw"].unionByName(tables["drivers_raw"].where("driverId = '1'")), SPECS["drivers"])
    assert _wide(tables, doubled).count() == 7


def test_enriched_keeps_every_result(tables):
    t = tables
    enriched = refined.results_enriched(t["results"], t["races"], t["drivers"], t["status"], t["circuits"])
    assert enriched.count() == 8


def test_safety_analyses(tables):
    wide = _wide(tables)
    risk = {r.res_driverId: (r.entries, r.crashes, r.crash_rate) for r in safety.driver_collision_risk(wide).collect()}
    assert risk == {77: (1, 1, 1.0), 1: (2, 1, 0.5), 2: (2, 0, 0.0)}
    problems = [(r.res_driverId, r.status, r.failures) for r in safety.driver_car_problems(wide).collect()]
    assert problems == [(2, "Engine", 1)]
    circuits = {r.races_circuitId: (r.races, r.entries, r.crashes, r.crash_rate)
                for r in safety.circuit_accident_risk(wide).collect()}
    assert circuits[10] == (1, 3, 2, pytest.approx(2 / 3))
    assert circuits[99] == (1, 2, 0, 0.0)
    top = safety.driver_collision_risk(wide, top_n=1).collect()
    assert [r.res_driverId for r in top] == [77]


def test_preview_is_bounded_and_ordered(tables):
    wide = _wide(tables)
    from pitwall.operators.columns import preview_rows

    got = [r.res_resultId for r in preview_rows(wide, n=3).collect()]
    assert got == [2, 3, 4]

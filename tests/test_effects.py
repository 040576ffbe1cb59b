"""Crash effects: the conditions that only the best fit meets."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from compare import data_dir

from pitwall.plans.cleaning import cleaned
from pitwall.plans.effects import crash_effects

RESULTS = "res_raceId int, res_driverId int, res_statusId int"
RACES = "races_raceId int, races_circuitId int"
STATUS = "statusId int, status string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crashes_beyond_the_expected_equal_the_effect(spark, folder):
    results, races, status = (cleaned(spark, data_dir(folder), t) for t in ("results", "races", "status"))
    found = {(r.term, r.id): r for r in crash_effects(results, races, status).collect()}
    base = found["base", None]
    races.createOrReplaceTempView("effect_races")
    results.createOrReplaceTempView("effect_results")
    status.createOrReplaceTempView("effect_status")
    rows = spark.sql(
        """select res_driverId, races_circuitId, coalesce(status in ('Accident', 'Collision'), false)
        from effect_results join effect_races on res_raceId = races_raceId join effect_status on res_statusId = statusId
        where res_driverId is not null and races_circuitId is not null"""
    ).collect()
    entries, crashes, expected = defaultdict(int), defaultdict(int), defaultdict(float)
    for driver, circuit, crashed in rows:
        odds = base.odds * found["driver", driver].odds * found["circuit", circuit].odds
        for term in (("base", None), ("driver", driver), ("circuit", circuit)):
            entries[term] += 1
            crashes[term] += crashed
            expected[term] += odds / (1 + odds)
    assert {k: (r.entries, r.crashes) for k, r in found.items()} == {k: (n, crashes[k]) for k, n in entries.items()}
    for term, row in found.items():
        effect = 0 if term == ("base", None) else math.log(row.odds)
        assert crashes[term] - expected[term] == pytest.approx(effect, abs=1e-5)


def test_a_dangerous_circuit_is_not_held_against_its_drivers(spark):
    # Made-up races: cars crash at circuit 1 and not at circuit 2.  Driver 1 races
    # only at circuit 1, driver 2 only at circuit 2, the others at both.
    races = spark.createDataFrame([(1, 1), (2, 2)], RACES)
    status = spark.createDataFrame([(1, "Finished"), (3, "Accident")], STATUS)
    rows = [(1, 1, 3), (1, 1, 1), (2, 2, 1), (2, 2, 1)]
    rows += [(race, driver, 3 if race == 1 and driver % 2 else 1) for race in (1, 2) for driver in range(3, 43)]
    found = {(r.term, r.id): r.odds for r in crash_effects(spark.createDataFrame(rows, RESULTS), races, status).collect()}
    assert found["circuit", 1] > 3 * found["circuit", 2]
    assert 0.8 < found["driver", 1] < 1.25


def test_one_outcome_alone_has_no_fit(spark):
    races, status = spark.createDataFrame([(1, 1)], RACES), spark.createDataFrame([(1, "Finished")], STATUS)
    results = spark.createDataFrame([(1, 1, 1), (1, 2, 1)], RESULTS)
    for some in (results, results.limit(0)):
        with pytest.raises(ValueError, match="both outcomes"):
            crash_effects(some, races, status)

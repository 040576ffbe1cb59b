"""Phases of steady pace against an exhaustive search."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from pitwall.plans import phases

LAPS = "lapt_raceId int, lapt_driverId int, lapt_lap int, lapt_position int, lapt_time string"


def median(paces):
    return sorted(paces)[(len(paces) - 1) // 2]


def searched(paces, cost):
    """The best of all cuttings: cheapest, then fewest phases, then the longest first ones."""
    found = []
    for count in range(len(paces)):
        for inner in combinations(range(1, len(paces)), count):
            cuts = [0, *inner, len(paces)]
            parts = [paces[a:b] for a, b in zip(cuts, cuts[1:])]
            spread = sum(abs(p - median(part)) for part in parts for p in part)
            found.append((cost * len(parts) + spread, len(parts), [-c for c in cuts], cuts))
    return min(found)[-1]


@pytest.mark.parametrize("seed", range(30))
def test_cuts_are_those_of_an_exhaustive_search(seed):
    made = random.Random(seed)
    paces = [made.choice([0, 1, 2, 5, 9]) for _ in range(made.randrange(1, 11))]
    assert phases.cheapest_cuts(paces, 4) == searched(paces, 4)


def test_a_slow_field_is_a_phase_of_its_own(spark):
    seconds = lambda lap: 120 if 5 <= lap <= 8 else 90
    rows = [(1, car, lap, car, f"{seconds(lap) // 60}:{seconds(lap) % 60:02d}.{100 * car}") for car in range(1, 4) for lap in range(1, 16)]
    rows += [(1, 9, 3, 9, "9:59.999"), (1, 9, 4, 9, "n/a"), (2, 1, None, 1, "1:30.000"), rows[0]]
    laps = spark.createDataFrame(rows, LAPS)
    got = [tuple(r)[:5] for r in phases.race_pace_phases({"race": laps, "sprint": laps.limit(0)}).orderBy("first_lap").collect()]
    assert got == [("race", 1, 1, 4, 90_200), ("race", 1, 5, 8, 120_200), ("race", 1, 9, 15, 90_200)]

"""Championship tables on a season small enough to work out by hand."""

from __future__ import annotations

import re

import pytest

from pitwall.plans import championship

RESULTS = (
    "res_raceId int, res_driverId int, res_constructorId int, res_positionOrder int, res_points float, res_statusId int"
)

#: Made-up season: race 12 was run before race 11.  Driver 3 was put first in
#: race 12 but disqualified.  Race 21 is in the next season, and race 99 in none.
ROWS = [
    (12, 1, 7, 2, 18.0, 1), (12, 2, 7, 3, 15.0, 11), (12, 3, 8, 1, 0.0, 2),
    (11, 1, 7, 2, 18.0, 1), (11, 2, 7, 1, 25.0, 1), (11, 3, 8, 3, None, 1),
    (21, 3, 8, 1, 25.0, 1), (21, 1, 7, 2, 25.0, 1),
    (99, 1, 7, 1, 25.0, 1),
]


@pytest.fixture(scope="module")
def season(spark):
    races = spark.createDataFrame(
        [(11, 2020, "2020-05-01"), (12, 2020, "2020-04-01"), (21, 2021, "2021-04-01"), (99, None, "2022-04-01")],
        "races_raceId int, races_year int, races_date string",
    )
    status = spark.createDataFrame([(1, "Finished"), (2, "Disqualified"), (11, "+1 Lap")], "statusId int, status string")
    return spark.createDataFrame(ROWS, RESULTS), races, status


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_season_points_wins_and_ranks(season):
    columns = ("season", "driverId", "entries", "points", "wins", "season_rank")
    assert _rows(championship.driver_season_points(*season), *columns) == [
        (2020, 1, 2, 36.0, 0, 2), (2020, 2, 2, 40.0, 1, 1), (2020, 3, 2, 0.0, 0, 3),
        (2021, 1, 1, 25.0, 0, 1), (2021, 3, 1, 25.0, 1, 1),
    ]
    columns = ("season", "constructorId", "entries", "points", "wins", "season_rank")
    assert _rows(championship.constructor_season_points(*season), *columns) == [
        (2020, 7, 4, 76.0, 1, 1), (2020, 8, 2, 0.0, 0, 2), (2021, 7, 1, 25.0, 0, 1), (2021, 8, 1, 25.0, 1, 1),
    ]


def test_champions_share_a_title_on_equal_points(season):
    champions = championship.season_champions(championship.driver_season_points(*season))
    assert _rows(champions, "season", "driverId", "points") == [(2020, 2, 40.0), (2021, 1, 25.0), (2021, 3, 25.0)]


def test_a_disqualified_car_wins_nothing(season):
    winners = championship.race_winners(*season)
    assert _rows(winners, "raceId", "season", "driverId", "constructorId") == [(11, 2020, 2, 7), (21, 2021, 3, 8)]


def test_standings_follow_the_calendar_and_start_anew_each_season(season):
    columns = ("raceId", "driverId", "points", "wins", "position")
    assert _rows(championship.driver_standings_recomputed(*season), *columns) == [
        (11, 1, 36.0, 0, 2), (11, 2, 40.0, 1, 1), (11, 3, 0.0, 0, 3),
        (12, 1, 18.0, 0, 1), (12, 2, 15.0, 0, 2), (12, 3, 0.0, 0, 3),
        (21, 1, 25.0, 0, 2), (21, 3, 25.0, 1, 1),
    ]
    columns = ("raceId", "constructorId", "points", "wins", "position")
    assert _rows(championship.constructor_standings_recomputed(*season), *columns) == [
        (11, 7, 76.0, 1, 1), (11, 8, 0.0, 0, 2), (12, 7, 33.0, 0, 1), (12, 8, 0.0, 0, 2),
        (21, 7, 25.0, 0, 2), (21, 8, 25.0, 1, 1),
    ]


def test_reconciliation_names_every_kind_of_disagreement(spark, season):
    # Made-up published table: race 12 is right for driver 1, has other points for
    # driver 2 and nothing for driver 3; race 11 has two versions for driver 1, other
    # wins for driver 2, no points for driver 3, and a driver who never raced.
    published = spark.createDataFrame(
        [
            (12, 1, 18.0, 0), (12, 2, 10.0, 0),
            (11, 1, 36.0, 0), (11, 1, 35.0, 0), (11, 2, 40.0, 2), (11, 3, None, 0), (11, 9, 1.0, 0),
            (21, 1, 25.0, 0), (21, 3, 25.0, 1), (21, 3, 25.0, 1),
        ],
        "drivSt_raceId int, drivSt_driverId int, drivSt_points float, drivSt_wins int",
    )
    found = championship.standings_reconciliation(published, championship.driver_standings_recomputed(*season))
    rows = {(r.raceId, r.driverId): tuple(r)[2:] for r in found.collect()}
    assert rows == {
        (12, 2): ("points", 10.0, 15.0),
        (12, 3): ("missing_published", None, 0.0),
        (11, 1): ("ambiguous", None, 36.0),
        (11, 2): ("wins", 40.0, 40.0),
        (11, 3): ("points", None, 0.0),
        (11, 9): ("missing_recomputed", 1.0, None),
    }


def shuffled_joins(table):
    """Whether the calendar and the ranks, which grow with the results, are joined without a broadcast."""
    plan = table._jdf.queryExecution().executedPlan().toString()
    return bool(re.search(r"SortMergeJoin \[\S*res_raceId", plan) and re.search(r"SortMergeJoin \[\S*season", plan))


def test_driver_season_points_broadcast_no_growing_table(season):
    assert shuffled_joins(championship.driver_season_points(*season))


def test_constructor_season_points_broadcast_no_growing_table(season):
    assert shuffled_joins(championship.constructor_season_points(*season))

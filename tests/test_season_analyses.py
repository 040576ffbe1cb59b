"""Incidents, survival, ratings, race logs, star schema and column profile.

Each is compared with reference SQL or a plain Python reading of the rule.
"""

from __future__ import annotations

from collections import defaultdict

import pytest
from compare import assert_same_rows, data_dir, duck_views

from pitwall.plans import incidents, profile, race_logs, ratings, star
from pitwall.plans.cleaning import cleaned
from pitwall.session import new_run_folder

CASES = {
    "crash_incidents": (incidents.crash_incidents_from_source, incidents.CRASH_INCIDENTS_SQL),
    "car_failure_survival": (incidents.car_failure_survival_from_source, incidents.CAR_FAILURE_SURVIVAL_SQL),
    "driver_vs_best_teammate": (ratings.driver_vs_best_teammate_from_source, ratings.DRIVER_VS_BEST_TEAMMATE_SQL),
    "star_schema": (star.star_schema_from_source, star.RESULT_FACTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    query, sql = CASES[name]
    done = duck_views(data_dir(folder)).execute(sql)
    columns = [d[0] for d in done.description]
    assert_same_rows(query(spark, data_dir(folder)), done.fetchall(), columns)


def _season_ratings(results, races) -> dict:
    """The rating rule, walked season by season in plain Python."""
    years = {r.races_raceId: r.races_year for r in races if r.races_year is not None}
    fields = defaultdict(lambda: defaultdict(dict))
    for r in results:
        if None not in (r.res_driverId, r.res_positionOrder) and r.res_raceId in years:
            field = fields[years[r.res_raceId]][r.res_raceId]
            field[r.res_driverId] = min(r.res_positionOrder, field.get(r.res_driverId, r.res_positionOrder))
    now, out = {}, {}
    for season in sorted(fields):
        scores = defaultdict(list)
        for field in fields[season].values():
            for driver, place in field.items():
                others = [d for d in field if d != driver]
                if not others:
                    scores[driver].append(0.0)
                    continue
                beaten = sum((field[d] > place) + (field[d] == place) / 2 for d in others) / len(others)
                mean = sum(now.get(d, 1500.0) for d in others) / len(others)
                scores[driver].append(beaten - 1 / (1 + 10 ** ((mean - now.get(driver, 1500.0)) / 400)))
        for driver, s in scores.items():
            out[driver, season] = (now.get(driver, 1500.0) + 400 * sum(s) / len(s), len(s))
        now |= {driver: out[driver, season][0] for driver in scores}
    return out


def test_season_ratings_match_a_plain_walk(spark):
    tables = [cleaned(spark, data_dir("odd"), t) for t in ("results", "races")]
    years = [y for (y,) in tables[1].select("races_year").distinct().dropna().orderBy("races_year").limit(6).collect()]
    tables[1] = tables[1].where(tables[1].races_year.isin(years))
    want = _season_ratings(*(t.collect() for t in tables))
    got = ratings.driver_season_ratings(*tables, new_run_folder(spark, "ratings")).collect()
    assert {(r.driverId, r.season): r.races for r in got} == {k: n for k, (_, n) in want.items()}
    assert all(r.rating == pytest.approx(want[r.driverId, r.season][0]) for r in got)


def test_race_logs_join_results_laps_and_stops(spark):
    # Made-up cars: 1 has everything, 2 only a stop without a number, 3 only a result.
    results = spark.createDataFrame(
        [(9, 1, 4, 2, 7), (9, 1, 3, 5, 8), (9, 3, None, None, 99)],
        "res_raceId int, res_driverId int, res_grid int, res_positionOrder int, res_statusId int",
    )
    status = spark.createDataFrame([(7, "Finished"), (8, "Engine")], "statusId int, status string")
    laps = spark.createDataFrame(
        [(9, 1, 2, 5, "1:30.000"), (9, 1, 1, 6, "1:40.500"), (9, 1, 1, 6, "1:40.500"), (9, 1, None, 1, "1:00.000")],
        "lapt_raceId int, lapt_driverId int, lapt_lap int, lapt_position int, lapt_time string",
    )
    stops = spark.createDataFrame(
        [(9, 1, 1, 2, "20.000"), (9, 1, 1, 2, "21.000"), (9, 1, 2, 2, "5.500"), (9, 2, None, 3, "9.000"), (9, 1, 3, 4, None)],
        "pits_raceId int, pits_driverId int, pits_stop int, pits_lap int, pits_duration string",
    )
    got = {r.driverId: r for r in race_logs.race_car_logs(results, status, laps, stops).collect()}
    assert (got[1].grid, got[1].finish, got[1].statuses) == (3, 2, ["Engine", "Finished"])
    assert [tuple(lap) for lap in got[1].laps] == [
        (1, 6, 100500, None), (2, 5, 90000, 25500), (4, None, None, None)
    ]
    assert (got[2].grid, got[2].statuses, [tuple(lap) for lap in got[2].laps]) == (None, [], [(3, None, None, None)])
    assert (got[3].finish, got[3].statuses, got[3].laps) == (None, [], [])


def test_profile_counts_markers_and_lost_values(spark):
    # Made-up raw rows with damaged numbers.
    raw = spark.createDataFrame(
        [(1, "2009", "a"), (2, "\\N", " a"), (3, "about 1990", "a"), (3, None, "A")], "statusId bigint, year string, url string"
    )
    empty = spark.createDataFrame([], "statusId bigint, status string")
    got = {tuple(r[:2]): tuple(r[2:]) for r in profile.raw_column_profile({"seasons": raw, "status": empty}).collect()}
    assert got == {
        ("seasons", "statusId"): (4, 0, 0, 3, None),
        ("seasons", "year"): (4, 1, 1, 3, 1),
        ("seasons", "url"): (4, 0, 0, 3, None),
        ("status", "statusId"): (0, 0, 0, 0, 0),
        ("status", "status"): (0, 0, 0, 0, None),
    }


def test_star_schema_rejects_a_repeated_member(spark):
    names = ["results", *(table for table, _ in star.DIMENSIONS.values())]
    tables = {t: cleaned(spark, data_dir("sf0.001"), t) for t in names}
    members = {n: star.dimension(tables[t], c) for n, (t, c) in star.DIMENSIONS.items()}
    facts = star.result_facts(tables["results"], members)
    star.require_single_members(facts, members)
    with pytest.raises(ValueError, match="status"):
        star.require_single_members(facts, members | {"status": members["status"].union(members["status"])})

"""Lap and pit-stop analyses on hand-built laps, checked against direct Python."""

from __future__ import annotations

import statistics

import pytest

from pitwall.plans import laps, pits


def _laps(spark, rows):
    return spark.createDataFrame(
        rows, "lapt_raceId int, lapt_driverId int, lapt_lap int, lapt_position int, lapt_time string"
    )


def _t(ms: int) -> str:
    return f"{ms // 60000}:{(ms // 1000) % 60:02d}.{ms % 1000:03d}"


@pytest.fixture(scope="module")
def lap_rows():
    # Made-up laps for the test: one slow lap, one untimed lap and one repeat.
    a = [90000, 91000, 90500, 90800, 150000, 90700, 90600]
    b = [92000, 92500, None, 91000]
    rows = [(1, 1, i + 1, 1 if i % 2 == 0 else 2, _t(ms)) for i, ms in enumerate(a)]
    rows += [(1, 2, i + 1, 2 if i % 2 == 0 else 1, _t(ms) if ms else "\\N") for i, ms in enumerate(b)]
    rows += [(1, 1, 1, 1, _t(90000) + " ")]  # a repeat with a trailing space in the time text
    return rows


def test_gap_to_leader_stops_at_missing_lap(spark, lap_rows):
    got = {(r.driverId, r.lap): (r.cum_ms, r.gap_ms) for r in laps.gap_to_leader(_laps(spark, lap_rows)).collect()}
    assert got[(1, 1)] == (90000, 0) and got[(2, 1)] == (92000, 2000)
    assert got[(2, 2)] == (184500, 184500 - 181000)
    assert (2, 3) not in got and (2, 4) not in got
    assert got[(1, 7)] == (sum([90000, 91000, 90500, 90800, 150000, 90700, 90600]), 0)


def test_gap_to_leader_takes_the_smallest_time_of_a_repeated_lap(spark):
    # Made-up laps for the test: lap 1 comes untimed, slow and fast, lap 2 twice alike.
    rows = [(1, 1, 1, 1, time) for time in (None, _t(95000), _t(90000))] + [(1, 1, 2, 1, _t(91000))] * 2
    got = [tuple(r) for r in laps.gap_to_leader(_laps(spark, rows)).orderBy("lap").collect()]
    assert got == [(1, 1, 1, 90000, 0), (1, 1, 2, 181000, 0)]


def test_outliers_use_lower_median_and_mad(spark, lap_rows):
    got = [(r.driverId, r.lap, r.lap_ms, r.med_ms) for r in laps.lap_time_outliers(_laps(spark, lap_rows)).collect()]
    a = sorted([90000, 91000, 90500, 90800, 150000, 90700, 90600])
    med = a[(len(a) + 1) // 2 - 1]
    devs = sorted(abs(x - med) for x in a)
    mad = devs[(len(devs) + 1) // 2 - 1]
    assert got == [(1, 5, 150000, med)] and 150000 > med + 5 * mad


def test_position_changes_and_laps_led(spark, lap_rows):
    df = _laps(spark, lap_rows)
    got = {r.driverId: (r.gained, r.lost) for r in laps.lap_position_changes(df).collect()}
    assert got == {1: (3, 3), 2: (2, 1)}
    led = {r.driverId: r.laps_led for r in laps.laps_led(df).collect()}
    assert led == {1: 4, 2: 2}


def test_consistency_leaves_out_first_and_pit_laps(spark, lap_rows):
    stops = spark.createDataFrame(
        [(1, 1, 1, 5, "14:00:00", "22.500")], "pits_raceId int, pits_driverId int, pits_stop int, pits_lap int, "
        "pits_time string, pits_duration string"
    )
    got = laps.driver_lap_consistency(_laps(spark, lap_rows), stops).collect()
    used = [91000, 90500, 90800, 90700, 90600]
    assert len(got) == 1 and got[0].laps == 5
    assert got[0].mean_ms == pytest.approx(statistics.mean(used))
    assert got[0].stddev_ms == pytest.approx(statistics.stdev(used))


def test_pit_analyses(spark, lap_rows):
    stops = spark.createDataFrame(
        [(1, 1, 1, 3, "14:00:00", "22.500"), (1, 1, 2, 6, "14:30:00", "1:02.250"), (1, 1, 2, 6, "14:30:00", "n/a"),
         (1, 2, 1, 2, "14:10:00", "\\N")],
        "pits_raceId int, pits_driverId int, pits_stop int, pits_lap int, pits_time string, pits_duration string",
    )
    summary = {r.driverId: (r.stops, r.total_ms, r.fastest_ms, r.first_lap) for r in pits.pit_stop_summary(stops).collect()}
    assert summary == {1: (2, 22500 + 62250, 22500, 3), 2: (1, None, None, 2)}
    change = {(r.driverId, r.stop): (r.before, r.after, r.places_lost)
              for r in pits.pit_stop_position_change(stops, _laps(spark, lap_rows)).collect()}
    assert change == {(1, 1): (2, 2, 0), (1, 2): (1, 1, 0), (2, 1): (2, 2, 0)}


def test_fastest_stops_keep_ten_per_season(spark):
    rows = [(r, d, 1, 10, "14:00:00", f"{20 + (r * 7 + d) % 13}.{(r * 31 + d) % 1000:03d}")
            for r in range(1, 4) for d in range(1, 6)]
    stops = spark.createDataFrame(rows, "pits_raceId int, pits_driverId int, pits_stop int, pits_lap int, "
                                  "pits_time string, pits_duration string")
    races = spark.createDataFrame([(1, 2020), (2, 2020), (3, 2021), (3, 2022)], "races_raceId int, races_year int")
    got = pits.fastest_pit_stops(stops, races).collect()
    by_season = {}
    for r in got:
        by_season.setdefault(r.season, []).append((r.rank, r.duration_ms, r.raceId, r.driverId))
    assert sorted(by_season) == [2020, 2021]
    assert [x[0] for x in sorted(by_season[2020])] == list(range(1, 11))
    durations = [x[1] for x in sorted(by_season[2020])]
    assert durations == sorted(durations)
    assert len(by_season[2021]) == 5


def test_approx_quantiles_rank_error_within_one_percent(spark):
    from collections import defaultdict

    from compare import data_dir
    from pyspark.sql import functions as F

    from pitwall.functions.timing import lap_ms
    from pitwall.plans.cleaning import cleaned

    src = data_dir("sf0.01")
    lap_rows, races = cleaned(spark, src, "lap_times"), cleaned(spark, src, "races")
    got = {r.circuitId: r for r in laps.approx_lap_time_quantiles(lap_rows, races).collect()}
    joined = (
        lap_rows.select("lapt_raceId", lap_ms("lapt_time").alias("ms"))
        .where("ms IS NOT NULL")
        .join(races.where("races_circuitId IS NOT NULL"), F.col("lapt_raceId") == F.col("races_raceId"))
        .select("races_circuitId", "ms")
        .collect()
    )
    values = defaultdict(list)
    for circuit, ms in joined:
        values[circuit].append(ms)
    assert set(got) == set(values)
    for circuit, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[circuit].laps == n
        for q, v in ((0.5, got[circuit].p50_ms), (0.9, got[circuit].p90_ms)):
            below = sum(1 for x in vs if x < v)
            upto = sum(1 for x in vs if x <= v)
            assert below <= q * n + 0.01 * n and upto >= q * n - 0.01 * n


def test_race_time_check_compares_each_result_with_its_own_laps(spark, tmp_path):
    # Made-up laps and results for the test: one lap of driver 3 is missing, and one result comes twice.
    driven = {1: {1: 90000, 2: 91000, 3: 92000}, 2: {1: 90000, 2: 90000}, 3: {1: 90000, 3: 90000}}
    rows = [(7, d, str(lap), "1", _t(ms), str(ms)) for d, by_lap in driven.items() for lap, ms in by_lap.items()]
    names = "raceId long, driverId long, lap string, position string, time string, milliseconds string"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/lap_times.parquet")
    published = [(1, 1, 3, 273010), (1, 1, 3, 273010), (2, 2, 2, 180001), (3, 3, 3, 500000), (4, 1, 2, 100), (5, 1, 4, 1)]
    texts = ["number", "grid", "position", "positionText", "positionOrder", "points", "time", "fastestLap", "rank",
             "fastestLapTime", "fastestLapSpeed"]
    results = spark.createDataFrame(
        [(i, 7, d, 1, 1, str(n), str(ms), *["1"] * len(texts)) for i, d, n, ms in published],
        "resultId long, raceId long, driverId long, constructorId long, statusId long, laps string, "
        "milliseconds string, " + ", ".join(f"{c} string" for c in texts),
    )
    results.write.parquet(f"{tmp_path}/results.parquet")
    got = sorted(tuple(r) for r in laps.race_time_check_from_source(spark, str(tmp_path)).collect())
    assert got == [(1, 7, 1, 273010, 273000, 10), (4, 7, 1, 100, 181000, -180900)]

"""Maintained counts, failure patterns and forecasts against recounts."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from pitwall.plans import forecast, maintained, sequences
from pitwall.plans.cleaning import cleaned
from pitwall.sources.files import read_source


@pytest.fixture
def batches(spark):
    log = read_source(spark, data_dir("sf0.001"), "result_changes").where("batch <= 4")
    return [(n, log.where(F.col("batch") == n)) for n in range(1, 5)]


def kept_counts(spark, root):
    tables = (read_source(spark, data_dir("sf0.001"), t) for t in ("races", "status"))
    return maintained.CrashCounts(str(root), *tables, buckets=4)


def test_counts_survive_a_stop_and_repeated_batches(spark, batches, tmp_path, monkeypatch):
    want = kept_counts(spark, tmp_path / "straight")
    for batch in batches:
        want.apply(*batch)

    counts = kept_counts(spark, tmp_path / "stopped")
    counts.apply(*batches[0])
    with monkeypatch.context() as stop:
        # The job ends after the results of the second batch are written.
        real = maintained.VersionedTables.write
        stop.setattr(maintained.VersionedTables, "write", lambda self, rows, kind, *more: real(self, rows, kind, *more) if kind == "results" else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            counts.apply(*batches[1])
    counts = kept_counts(spark, tmp_path / "stopped")
    for batch in batches[1], batches[0], batches[2], batches[3], batches[3]:
        counts.apply(*batch)
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(counts.current().where("entries > 0")) == rows(want.current().where("entries > 0"))
    assert rows(counts.history()) == rows(want.history())


def test_patterns_are_those_of_all_subsequences(spark):
    made = random.Random(3)
    careers = {d: [made.choice(["Engine", "Brakes", "Fuel system"]) for _ in range(made.randrange(7))] for d in range(12)}
    status = spark.createDataFrame([(1, "Engine"), (2, "Brakes"), (3, "Fuel system"), (4, "Finished")], "statusId int, status string")
    ids = {r.status: r.statusId for r in status.collect()}
    races = spark.createDataFrame([(r, f"2020-01-{r + 1:02d}") for r in range(9)], "races_raceId int, races_date string")
    rows = [(d, race, ids[f]) for d, career in careers.items() for race, f in enumerate(career)]
    rows += [(d, 8, 4) for d in careers] + [(0, 99, 1), (None, 0, 1)] + rows[:5]
    results = spark.createDataFrame(rows, "res_driverId int, res_raceId int, res_statusId int")
    having = {}
    for driver, career in careers.items():
        for length in range(1, len(career) + 1):
            for pattern in set(combinations(career, length)):
                having.setdefault(pattern, set()).add(driver)
    want = {
        (" > ".join(p), len(d), round(len(d) / len(having[p[:-1]]), 9)) for p, d in having.items() if len(p) > 1 and len(d) >= 2
    }
    got = sequences.failure_sequences(results, races, status).collect()
    assert {(r.pattern, r.drivers, round(r.follow_share, 9)) for r in got} == want and len(got) == len(want)
    assert sequences.failure_sequences(results.limit(0), races, status).isEmpty()


def test_forecast_knows_only_earlier_days_and_beats_the_overall_rate(spark):
    source = data_dir("sf0.1")
    results, races, status = (cleaned(spark, source, t) for t in ("results", "races", "status"))
    rows = forecast.entry_crash_forecast(results, races, status).collect()
    assert len(rows) >= 5000 and all(0 < r.risk < 1 for r in rows)

    # Without what happened from some day on, the risks up to that day stay.
    day = races.where("races_year = 2020").agg(F.max("races_date")).first()[0]
    later = races.where(F.col("races_date") >= day).select("races_raceId")
    blank = results.join(later, results.res_raceId == later.races_raceId, "left_semi").withColumn("res_statusId", F.lit(None).cast("int"))
    before = results.join(later, results.res_raceId == later.races_raceId, "left_anti")
    again = {(r.raceId, r.driverId): r.risk for r in forecast.entry_crash_forecast(before.unionByName(blank), races, status).collect()}
    dates = {r.races_raceId: r.races_date for r in races.collect()}
    early = [r for r in rows if dates[r.raceId] <= day]
    assert early and all(math.isclose(again[r.raceId, r.driverId], r.risk, rel_tol=1e-12) for r in early)

    days = {}
    for r in forecast.entry_crash_forecast(results, races, status, after=0).collect():
        n, c = days.get(dates[r.raceId], (0, 0))
        days[dates[r.raceId]] = n + 1, c + r.crashed
    overall, n, c = {}, 0, 0
    for date in sorted(days):
        overall[date] = (c + 1) / (n + 2)
        n, c = n + days[date][0], c + days[date][1]
    loss = lambda risk: -sum(math.log(risk(r) if r.crashed else 1 - risk(r)) for r in rows) / len(rows)
    assert loss(lambda r: r.risk) < 0.97 * loss(lambda r: overall[dates[r.raceId]])

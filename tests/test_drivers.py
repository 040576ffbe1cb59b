"""Driver name conflicts against a direct Python reading of the same rule."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

from compare import data_dir

from pitwall.plans.cleaning import cleaned
from pitwall.plans.drivers import driver_name_conflicts


def _norm(v):
    return None if v is None else " ".join(unicodedata.normalize("NFC", v).split()).casefold()


def test_name_conflicts_match_python(spark):
    for folder in ("sf0.01", "odd"):
        drivers = cleaned(spark, data_dir(folder), "drivers")
        versions, counts = defaultdict(set), defaultdict(int)
        for r in drivers.collect():
            versions[r.driv_driverId].add((_norm(r.driv_forename), _norm(r.driv_surname), _norm(r.driv_nationality)))
            counts[r.driv_driverId] += 1
        want = {k: (len(v), counts[k]) for k, v in versions.items() if len(v) >= 2}
        got = {r.driverId: (r.versions, r.rows) for r in driver_name_conflicts(drivers).collect()}
        assert got == want


def test_case_and_spacing_alone_are_no_conflict(spark):
    # Made-up driver rows for the test.
    rows = [(1, "Ana", "Lee", "X"), (1, "  ANA ", "lee", "x"), (2, "Bo", "Kim", "Y"), (2, "Bo", "Kim", "Z")]
    df = spark.createDataFrame(rows, "driv_driverId int, driv_forename string, driv_surname string, driv_nationality string")
    got = {r.driverId: (r.versions, r.rows) for r in driver_name_conflicts(df).collect()}
    assert got == {2: (2, 2)}

"""Quality reports on hand-built raw rows."""

from __future__ import annotations

import tempfile

import pytest
from compare import data_dir

from pitwall.operators.specs import SOURCE_TABLES, SPECS
from pitwall.plans import quality
from pitwall.sources.files import read_source


def test_schema_validation_reports_missing_extra_and_unreadable(spark):
    tables = {t: read_source(spark, data_dir("sf0.001"), t) for t in SOURCE_TABLES}
    tables["circuits"] = tables["circuits"].drop("lat").withColumnRenamed("name", " NAME ").withColumn("extra1", tables["circuits"]["url"])
    tables["drivers"] = None
    report = {r.table_name: r for r in quality.raw_schema_validation(spark, tables).collect()}
    assert report["circuits"].missing == ["lat"] and report["circuits"].extra == ["extra1"]
    assert not report["circuits"].ok
    assert report["drivers"].missing == sorted(SPECS["drivers"].raw_columns) and not report["drivers"].ok
    assert report["status"].ok and report["status"].missing == [] and report["status"].extra == []
    with pytest.raises(ValueError):
        quality.require_valid_schemas(quality.raw_schema_validation(spark, tables))


def _raw(spark, columns, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


def test_quarantine_lists_every_reason(spark):
    cols = SPECS["results"].raw_columns
    # Made-up raw results for the test, with orphan ids and damaged numbers.
    rows = [
        {"resultId": "1", "raceId": "1", "driverId": "1", "statusId": "1", "grid": "3", "points": "\\N"},
        {"resultId": "2", "raceId": "9", "driverId": "1", "statusId": "1", "grid": "n/a"},
        {"resultId": "2", "raceId": "9", "driverId": "1", "statusId": "1", "grid": "n/a"},
        {"resultId": "3", "raceId": "1", "driverId": "7", "statusId": "5", "points": "1e2"},
        {"resultId": "4", "raceId": "1", "driverId": "1", "statusId": "1", "laps": "abc"},
    ]
    results = _raw(spark, cols, rows)
    races = _raw(spark, ["raceId"], [{"raceId": "1"}, {"raceId": "1"}])
    drivers = _raw(spark, ["driverId"], [{"driverId": "1"}])
    status = _raw(spark, ["statusId"], [{"statusId": "1"}])
    lake = tempfile.mkdtemp(prefix="pitwall-test-q-")
    report = quality.quarantine_bad_results(results, races, drivers, status, lake)
    got = sorted(map(tuple, report.collect()))
    assert got == [(2, "bad_number", 2), (2, "orphan_race", 2), (3, "orphan_driver", 1), (3, "orphan_status", 1),
                   (4, "bad_number", 1)]
    loaded = spark.read.parquet(f"{lake}/trusted/results_df")
    assert [r.res_resultId for r in loaded.collect()] == [1]
    assert spark.read.parquet(f"{lake}/quarantine/results").count() == 4


def test_referential_report_lists_all_relations(spark):
    tables = {t: read_source(spark, data_dir("odd"), t) for t in SOURCE_TABLES}
    report = quality.referential_integrity_report(spark, tables).collect()
    assert len(report) == 20
    assert all(r.orphan_rows >= r.orphan_ids >= 0 for r in report)


def test_duplicate_key_report_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "statusId int")
    trusted = {t: None for t in quality.NATURAL_KEYS}
    for t in trusted:
        key = quality.NATURAL_KEYS[t]
        trusted[t] = df.select(*[df["statusId"].alias(k) for k in key])
    row = [r for r in quality.duplicate_key_report(trusted).collect() if r.table_name == "status"][0]
    assert (row.rows, row.keys, row.duplicated_keys, row.extra_rows) == (5, 3, 2, 2)


def test_schema_validation_matches_reference_sql(spark):
    from compare import assert_same_rows, duck_views

    src = data_dir("odd")
    con = duck_views(src)
    con.execute(
        f"CREATE OR REPLACE VIEW circuits AS SELECT * EXCLUDE (lat), url AS extra1 FROM read_parquet('{src}/circuits.parquet')"
    )
    want = con.execute(quality.RAW_SCHEMA_VALIDATION_SQL).fetchall()
    tables = {t: read_source(spark, src, t) for t in SOURCE_TABLES}
    tables["circuits"] = tables["circuits"].drop("lat").withColumn("extra1", tables["circuits"]["url"])
    assert_same_rows(quality.raw_schema_validation(spark, tables), want)

"""Zone jobs: lossless CSV, manifest copies, trusted rebuilds, warehouse replacement."""

from __future__ import annotations

import tempfile

import pytest
from compare import data_dir

from pitwall.operators.specs import SOURCE_TABLES, SPECS, clean_table
from pitwall.plans import zones
from pitwall.sources.files import csv_scan, csv_sink, read_source, rows_per_csv_file
from pitwall.sources.jdbc import FolderDatabase, ParquetTable, jdbc_sink

# Made-up values for the test, chosen to break naive CSV handling.
TRICKY = [
    (1, "\\N"), (2, "  lead"), (3, "trail  "), (4, "a,b"), (5, 'q"uote'), (6, "line\nbreak"), (7, "ünï"),
    (8, ""), (9, None), (10, "back\\"), (11, '\\"x'), (12, "cr\r\nlf"), (13, '"'), (14, "  "),
]


def _lake() -> str:
    return tempfile.mkdtemp(prefix="pitwall-test-lake-")


def test_csv_round_trip_is_lossless(spark):
    df = spark.createDataFrame(TRICKY, "id bigint, v string").repartition(3)
    path = f"{_lake()}/t.csv"
    assert csv_sink(df, path) == len(TRICKY)
    back = sorted((int(a), b) for a, b in csv_scan(spark, path).collect())
    assert back == sorted(TRICKY)
    assert csv_sink(df, path) == len(TRICKY)
    assert csv_scan(spark, path).count() == len(TRICKY)


def test_manifest_copies_each_name_once_and_fails_on_unknown(spark):
    lake = _lake()
    db = FolderDatabase(data_dir("sf0.001"))
    counts = dict(zones.manifest_ingest(spark, db, lake, ["Status", "status ", "circuits"]).collect())
    assert counts == {"status": read_source(spark, data_dir("sf0.001"), "status").count(),
                      "circuits": read_source(spark, data_dir("sf0.001"), "circuits").count()}
    with pytest.raises(ValueError):
        zones.manifest_ingest(spark, db, _lake(), ["status", "no_such_table"])


def test_raw_to_trusted_is_idempotent_and_matches_cleaning(spark):
    lake = _lake()
    src = data_dir("odd")
    zones.manifest_ingest(spark, FolderDatabase(src), lake)
    first = dict(zones.raw_to_trusted(spark, lake).collect())
    second = dict(zones.raw_to_trusted(spark, lake).collect())
    assert first == second
    for table in SOURCE_TABLES:
        assert first[table] == clean_table(read_source(spark, src, table), SPECS[table]).count()
        written = spark.read.parquet(f"{lake}/trusted/{table}_df")
        assert written.columns == SPECS[table].output_columns


def test_raw_to_trusted_stops_on_missing_columns(spark):
    lake = _lake()
    zones.manifest_ingest(spark, FolderDatabase(data_dir("sf0.001")), lake, ["status"])
    broken = read_source(spark, data_dir("sf0.001"), "circuits").drop("name")
    csv_sink(broken, f"{lake}/raw/dbo.circuits.csv")
    with pytest.raises(ValueError):
        zones.raw_to_trusted(spark, lake)


def test_end_to_end_rerun_gives_same_counts(spark):
    lake = _lake()
    db = FolderDatabase(data_dir("sf0.001"))
    warehouse = ParquetTable(f"{lake}/warehouse/wide")
    first = sorted(map(tuple, zones.elt_end_to_end(spark, db, lake, warehouse).collect()))
    second = sorted(map(tuple, zones.elt_end_to_end(spark, db, lake, warehouse).collect()))
    assert first == second
    refined = [r for r in first if r[0] == "refined"]
    assert refined and refined[0][2] == warehouse.read(spark).count()


def test_extract_ignores_bounds_for_files_and_keeps_all_rows(spark):
    db = FolderDatabase(data_dir("odd"))
    back = zones.jdbc_extract_to_csv(spark, db, "results", _lake(), "resultId", 5, 10, 3)
    assert back.count() == read_source(spark, data_dir("odd"), "results").count()
    assert all(dict(back.dtypes)[c] == "string" for c in back.columns)


def test_jdbc_url_with_password_is_refused(spark):
    df = spark.createDataFrame([(1,)], "a int")
    # A made-up connection string, used only to check that it is refused.
    with pytest.raises(ValueError):
        jdbc_sink(df, "jdbc:example://host/db;user=u;password=secret", "t", {})


def test_csv_files_are_bounded_and_share_small_tables_among_the_cores():
    bounded = rows_per_csv_file(6)
    assert rows_per_csv_file(6, 10**12, 8) == bounded
    assert rows_per_csv_file(6, 1_200_000, 8) == 150_000
    assert rows_per_csv_file(6, 10, 8) == 50_000

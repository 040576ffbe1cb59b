"""Tables stored as folders of part files, as Spark writes them."""

from __future__ import annotations

import os

import duckdb
import pytest
from compare import assert_same_rows, data_dir, duck_views
from pyspark.sql import functions as F

from pitwall.functions.timing import lap_ms
from pitwall.plans import estimates, loads, quality, steps
from pitwall.streaming import jobs

TABLES = ("results", "races", "drivers", "status", "circuits", "lap_times")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for table in TABLES:
        source = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        source.repartition(3).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.streaming_lap_ingest, jobs.STREAMING_LAP_INGEST_SQL),
        (jobs.live_race_positions, jobs.LIVE_RACE_POSITIONS_SQL),
        (jobs.streaming_circuit_crash_counts, jobs.STREAMING_CIRCUIT_CRASH_COUNTS_SQL),
    ],
)
def test_streams_read_every_part_file(spark, folder, job, sql):
    want = duck_views(data_dir("sf0.001")).execute(sql).fetchall()
    assert want
    assert_same_rows(job(spark, folder), want)


def test_sample_does_not_depend_on_where_the_data_lies(spark, folder):
    here = estimates.stratified_results_sample(spark, folder, fraction=0.2)
    there = estimates.stratified_results_sample(spark, data_dir("sf0.001"), fraction=0.2)
    assert here.count() > 0
    assert here.exceptAll(there).isEmpty() and there.exceptAll(here).isEmpty()


def test_delivered_batches_split_the_table_in_order(spark, folder):
    raw = spark.read.parquet(f"{folder}/results.parquet")
    batches = loads.delivered_batches(raw)
    places = [[r[0] for r in b.select("delivered").collect()] for b in batches]
    assert sorted(sum(places, [])) == list(range(raw.count()))
    assert max(places[0]) < min(places[1]) and max(places[1]) < min(places[2])


def test_partitioned_writes_do_not_multiply_files_by_tasks(spark, folder, tmp_path):
    rows = spark.range(2000, numPartitions=16).withColumn("season", F.col("id") % 5)
    loads.write_season_partitioned(rows, str(tmp_path / "seasons"))
    files = [f for _, _, names in os.walk(tmp_path / "seasons") for f in names if f.endswith(".parquet")]
    assert len(files) == 5


def test_a_rewritten_season_without_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "seasons")
    columns = [f"cast(null as int) as {c}" for c in loads.RESULT_COLUMNS]
    rows = spark.range(6).selectExpr("cast(id % 2 as int) as season", *columns)
    loads.write_season_partitioned(rows, path)
    loads.write_season_partitioned(rows.where("season = 0"), path, seasons=[1])
    assert {r["season"] for r in loads.read_season_partitioned(spark, path).collect()} == {0}


def test_a_damaged_file_is_reported_as_missing_columns(spark, tmp_path):
    # Made-up bytes that are no Parquet file.
    (tmp_path / "races.parquet").write_bytes(b"PAR1 damaged")
    report = quality.raw_schema_validation_from_source(spark, str(tmp_path))
    races = report.where("table_name = 'races'").first()
    assert not races["ok"] and "raceId" in races["missing"]


def test_a_time_with_too_many_digits_is_null(spark):
    # Made-up damaged lap times.
    times = spark.createDataFrame([("9" * 18 + ":10.000",), ("1:10.000",)], "t string")
    assert [r[0] for r in times.select(lap_ms("t")).collect()] == [None, 70000]


def test_crashes_by_circuit_and_season_in_sql(spark, tmp_path):
    con = duckdb.connect()
    made = {
        "races": "SELECT * REPLACE (1::bigint AS raceId, '2020' AS year, 7::bigint AS circuitId) FROM t LIMIT 1",
        "status": "SELECT * FROM t",
        "results": "SELECT * REPLACE (1::bigint AS raceId, row_number() OVER ()::bigint AS resultId, "
        "(SELECT min(statusId) FROM s WHERE status = CASE WHEN resultId % 2 = 0 THEN 'Collision' ELSE 'Finished' END) "
        "AS statusId) FROM t WHERE resultId < 400",
    }
    con.execute(f"CREATE VIEW s AS SELECT * FROM '{data_dir('sf0.001')}/status.parquet'")
    for table, query in made.items():
        con.execute(f"CREATE OR REPLACE VIEW t AS SELECT * FROM '{data_dir('sf0.001')}/{table}.parquet'")
        con.execute(f"COPY ({query}) TO '{tmp_path}/{table}.parquet'")
    crashes, entries = con.execute(
        f"SELECT count(*) FILTER (WHERE statusId IN (SELECT statusId FROM s WHERE status = 'Collision')), count(*) "
        f"FROM '{tmp_path}/results.parquet'"
    ).fetchone()
    got = steps.crashes_by_circuit_season(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [(7, 2020, entries, crashes)] and 0 < crashes < entries

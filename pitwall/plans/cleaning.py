"""Cleaning jobs: raw or source table -> trusted Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.specs import SPECS, TableSpec, clean_table, cleaning_sql, spec_projection
from pitwall.session import new_run_folder
from pitwall.sources.files import dealt, parquet_scan, parquet_sink, read_source, trusted_path


def cleaned(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A source table cleaned by its spec, planned lazily with the query that uses it."""
    return clean_table(read_source(spark, source_dir, table), SPECS[table])


def write_trusted(spark: SparkSession, raw: DataFrame, spec: TableSpec, lake_root: str) -> DataFrame:
    """Clean ``raw`` by ``spec``, replace ``trusted/<table>_df`` and read it back."""
    path = trusted_path(lake_root, spec.table)
    parquet_sink(clean_table(raw, spec), path)
    return parquet_scan(spark, path)


def clean_source_table(spark: SparkSession, source_dir: str, table: str, lake_root: str | None = None) -> DataFrame:
    """Clean one source table into a trusted table of a lake (a fresh one by default)."""
    lake_root = lake_root or new_run_folder(spark, "lake")
    return write_trusted(spark, read_source(spark, source_dir, table), SPECS[table], lake_root)


def clean_circuits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Circuits: drop reference and geo columns, cast the id, prefix names, dedupe."""
    return clean_source_table(spark, source_dir, "circuits")


def clean_constructors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constructors: drop reference columns, cast the id, prefix names, dedupe."""
    return clean_source_table(spark, source_dir, "constructors")


def clean_constructor_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published team standings: cast ids, points, position and wins; dedupe."""
    return clean_source_table(spark, source_dir, "constructor_standings")


def clean_driver_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published driver standings: cast ids, points, position and wins; dedupe."""
    return clean_source_table(spark, source_dir, "driver_standings")


def clean_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers: drop personal and reference columns, keep repeated rows."""
    return clean_source_table(spark, source_dir, "drivers")


def clean_lap_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lap times, the largest table: cast ids and positions, keep time text, dedupe within each lap."""
    raw, spec = read_source(spark, source_dir, "lap_times"), SPECS["lap_times"]
    path = trusted_path(new_run_folder(spark, "lake"), spec.table)
    laps = dealt(raw.select(*spec_projection(raw, spec)), "lapt_raceId", "lapt_driverId", "lapt_lap")
    parquet_sink(laps.distinct(), path)
    return parquet_scan(spark, path)


def clean_pit_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pit stops: cast ids, stop and lap, keep time and duration text, dedupe."""
    return clean_source_table(spark, source_dir, "pit_stops")


def clean_qualifying(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qualifying sessions: cast ids and position, keep session times as text, dedupe."""
    return clean_source_table(spark, source_dir, "qualifying")


def clean_races(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race calendar: drop session columns, cast ids, year and round, dedupe."""
    return clean_source_table(spark, source_dir, "races")


def clean_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race results: drop, cast, fill the missing-time marker, prefix names, dedupe."""
    return clean_source_table(spark, source_dir, "results")


def clean_sprint_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sprint results: drop, cast, append resultsId from raceId, dedupe."""
    return clean_source_table(spark, source_dir, "sprint_results")


def clean_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finishing statuses: cast the id only."""
    return clean_source_table(spark, source_dir, "status")


# Reference SQL (DuckDB dialect) over the source tables, one per cleaning job.
CLEAN_CIRCUITS_SQL = cleaning_sql(SPECS["circuits"])
CLEAN_CONSTRUCTORS_SQL = cleaning_sql(SPECS["constructors"])
CLEAN_CONSTRUCTOR_STANDINGS_SQL = cleaning_sql(SPECS["constructor_standings"])
CLEAN_DRIVER_STANDINGS_SQL = cleaning_sql(SPECS["driver_standings"])
CLEAN_DRIVERS_SQL = cleaning_sql(SPECS["drivers"])
CLEAN_LAP_TIMES_SQL = cleaning_sql(SPECS["lap_times"])
CLEAN_PIT_STOPS_SQL = cleaning_sql(SPECS["pit_stops"])
CLEAN_QUALIFYING_SQL = cleaning_sql(SPECS["qualifying"])
CLEAN_RACES_SQL = cleaning_sql(SPECS["races"])
CLEAN_RESULTS_SQL = cleaning_sql(SPECS["results"])
CLEAN_SPRINT_RESULTS_SQL = cleaning_sql(SPECS["sprint_results"])
CLEAN_STATUS_SQL = cleaning_sql(SPECS["status"])


def cleaned_sql(table: str) -> str:
    """Reference SQL of one cleaned source table, for use as a subquery."""
    return f"({cleaning_sql(SPECS[table])})"

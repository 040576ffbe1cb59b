"""Zone-to-zone jobs: source database -> raw CSV -> trusted Parquet -> warehouse.

Every job is a full refresh that replaces its outputs and never writes where
it reads, so recovery from a failure at any point is a rerun.  Independent
tables move as concurrent Spark jobs (a small thread pool submitting to one
session), so small dimension tables do not wait behind the lap table.  Row
counts are observed during the writes themselves.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.specs import SOURCE_TABLES, SPECS, clean_table
from pitwall.plans.quality import raw_schema_validation, require_valid_schemas
from pitwall.plans.cleaning import cleaned_sql
from pitwall.plans.refined import WIDE_SOURCES, WIDE_TABLE_SQL, wide_table
from pitwall.session import new_run_folder
from pitwall.sources.files import csv_scan, csv_sink, parquet_scan, parquet_sink, raw_path, trusted_path
from pitwall.sources.jdbc import FolderDatabase, ParquetTable

COUNTS_SCHEMA = "table_name string, row_count bigint"

#: Lists the tables of a database by the standard catalogue, without its own system tables.
TABLE_LIST = (
    "SELECT table_name FROM information_schema.tables WHERE table_type = 'BASE TABLE' "
    "AND lower(table_schema) NOT IN ('information_schema', 'pg_catalog', 'sys', 'mysql', 'performance_schema')"
)

#: Integer column by whose ranges a large table is read over several connections.
RANGE_COLUMNS = {
    "results": "resultId",
    "qualifying": "qualifyId",
    "lap_times": "raceId",
    "pit_stops": "raceId",
    "driver_standings": "driverStandingsId",
    "constructor_standings": "constructorStandingsId",
}


def _parallel(fn, items: list, workers: int) -> list:
    if workers <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def _names(manifest: DataFrame | Iterable[str] | None) -> dict[str, str]:
    """Each listed table in lower case, with the spelling by which the database knows it.

    Only names reach the driver.
    """
    if manifest is None:
        raw = list(SOURCE_TABLES)
    elif isinstance(manifest, DataFrame):
        raw = [r[0] for r in manifest.select(F.trim(F.col(manifest.columns[0]))).distinct().collect()]
    else:
        raw = [n.strip() for n in manifest]
    names: dict[str, str] = {}
    for name in raw:
        if name:
            names.setdefault(name.lower(), name)
    return names


def jdbc_extract_to_csv(
    spark: SparkSession,
    database,
    table: str,
    lake_root: str,
    id_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Copy one source table to ``raw/dbo.<table>.csv`` and return the copy read back as text.

    With a JDBC database the table is read in ``num_partitions`` parallel id
    ranges; rows outside the bounds fall in the first or last range, so every
    row is copied exactly once.
    """
    source = database.read(spark, table, id_column, lower, upper, num_partitions)
    path = raw_path(lake_root, table)
    csv_sink(source, path)
    return csv_scan(spark, path)


def manifest_ingest(
    spark: SparkSession,
    database,
    lake_root: str,
    manifest: DataFrame | Iterable[str] | None = None,
    workers: int = 4,
) -> DataFrame:
    """Copy every listed table in full to the raw zone; one (table_name, row_count) row each.

    All names are checked before anything is written: a listed name with no
    source table fails the job instead of producing an empty file.
    """
    names = _names(manifest)
    sources = {}
    for name, spelling in names.items():
        try:
            sources[name] = database.read(spark, spelling, RANGE_COLUMNS.get(name))
        except (AnalysisException, Py4JJavaError) as err:
            raise ValueError(f"listed table {name!r} has no source table") from err

    def copy(name: str) -> tuple[str, int]:
        return name, csv_sink(sources[name], raw_path(lake_root, name))

    return spark.createDataFrame(_parallel(copy, list(names), workers), COUNTS_SCHEMA)


def _raw_tables(spark: SparkSession, lake_root: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    found = {}
    for name in tables:
        try:
            found[name] = csv_scan(spark, raw_path(lake_root, name))
        except AnalysisException:
            continue
    return found


def raw_to_trusted(
    spark: SparkSession, lake_root: str, workers: int = 4, tables: Iterable[str] = tuple(SPECS)
) -> DataFrame:
    """Rebuild each of ``tables`` that has a raw file; one (table_name, row_count) row each.

    Headers are validated first and the load stops if a raw table lacks a
    column its job needs.  Tables without a raw file are skipped.
    """
    raw = _raw_tables(spark, lake_root, tables)
    present = {name: df for name, df in raw.items() if name in SOURCE_TABLES}
    report = raw_schema_validation(spark, present).where(F.col("table_name").isin(list(present)))
    require_valid_schemas(report)

    def load(name: str) -> tuple[str, int]:
        return name, parquet_sink(clean_table(raw[name], SPECS[name]), trusted_path(lake_root, name))

    return spark.createDataFrame(_parallel(load, sorted(raw), workers), COUNTS_SCHEMA)


def trusted_to_refined(spark: SparkSession, lake_root: str, warehouse, after_year: int = 2017) -> DataFrame:
    """Build the wide table from the trusted zone, replace the warehouse table, and read it back."""
    trusted = [parquet_scan(spark, trusted_path(lake_root, t)) for t in WIDE_SOURCES]
    warehouse.replace(wide_table(*trusted, after_year=after_year))
    return warehouse.read(spark)


def elt_end_to_end(spark: SparkSession, database, lake_root: str, warehouse, after_year: int = 2017) -> DataFrame:
    """Full refresh: source -> raw CSV -> trusted Parquet -> warehouse wide table.

    Returns one (stage, table_name, row_count) row per table and stage.
    """
    raw_counts = manifest_ingest(spark, database, lake_root).collect()
    trusted_counts = raw_to_trusted(spark, lake_root).collect()
    refined = trusted_to_refined(spark, lake_root, warehouse, after_year)
    rows = [("raw", r["table_name"], r["row_count"]) for r in raw_counts]
    rows += [("trusted", r["table_name"], r["row_count"]) for r in trusted_counts]
    rows.append(("refined", "wide_table", refined.count()))
    return spark.createDataFrame(rows, "stage string, table_name string, row_count bigint")


def database_refresh(
    spark: SparkSession, database, lake_root: str, warehouse, table_list: str = TABLE_LIST, after_year: int = 2017
) -> DataFrame:
    """Full refresh of what the database itself lists, found by the query ``table_list``.

    Returns table_name, listed, raw_rows and trusted_rows of every listed table
    and of every table that has a cleaning job; a listed table without one is
    only copied.  Nothing is written if the wide table lacks one of its inputs.
    """
    listed = _names(database.lookup(spark, table_list))
    if missing := [t for t in WIDE_SOURCES if t not in listed]:
        raise ValueError(f"the database does not list {', '.join(missing)}")
    raw = dict(manifest_ingest(spark, database, lake_root, listed.values()).collect())
    trusted = dict(raw_to_trusted(spark, lake_root, tables=[t for t in listed if t in SPECS]).collect())
    trusted_to_refined(spark, lake_root, warehouse, after_year)
    return spark.createDataFrame(
        [(t, t in raw, raw.get(t), trusted.get(t)) for t in sorted({*raw, *SPECS})],
        "table_name string, listed boolean, raw_rows bigint, trusted_rows bigint",
    )


# Registered entry points over a source folder; outputs go to a fresh lake
# under the session's checkpoint folder.

def manifest_ingest_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the twelve source tables to a raw zone."""
    return manifest_ingest(spark, FolderDatabase(source_dir), new_run_folder(spark, "lake"))


def database_refresh_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the twelve source tables, with the rows copied and cleaned of each."""
    lake = new_run_folder(spark, "lake")
    return database_refresh(spark, FolderDatabase(source_dir, SOURCE_TABLES), lake, ParquetTable(f"{lake}/warehouse"))


def jdbc_extract_to_csv_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the results table to a raw zone, split by resultId."""
    return jdbc_extract_to_csv(
        spark, FolderDatabase(source_dir), "results", new_run_folder(spark, "lake"), "resultId", 1, 1000000, 8
    )


def raw_to_trusted_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the source tables to raw CSV, then rebuild the trusted zone from it."""
    lake = new_run_folder(spark, "lake")
    manifest_ingest(spark, FolderDatabase(source_dir), lake)
    return raw_to_trusted(spark, lake)


def trusted_to_refined_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the five wide-table sources into a trusted zone, then publish the wide table."""
    lake = new_run_folder(spark, "lake")
    source = FolderDatabase(source_dir)

    def load(name: str) -> int:
        return parquet_sink(clean_table(source.read(spark, name), SPECS[name]), trusted_path(lake, name))

    _parallel(load, list(WIDE_SOURCES), 5)
    return trusted_to_refined(spark, lake, ParquetTable(f"{lake}/warehouse/wide_table"))


def elt_end_to_end_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole refresh from the source folder into a fresh lake and warehouse."""
    lake = new_run_folder(spark, "lake")
    return elt_end_to_end(spark, FolderDatabase(source_dir), lake, ParquetTable(f"{lake}/warehouse/wide_table"))


# Reference SQL (DuckDB dialect) over the source tables.
MANIFEST_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES
)
RAW_TO_TRUSTED_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {cleaned_sql(t)} c" for t in SOURCE_TABLES
)
ELT_END_TO_END_SQL = (
    " UNION ALL ".join(f"SELECT 'raw' AS stage, '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES)
    + " UNION ALL "
    + " UNION ALL ".join(f"SELECT 'trusted', '{t}', count(*) FROM {cleaned_sql(t)} c" for t in SOURCE_TABLES)
    + f" UNION ALL SELECT 'refined', 'wide_table', count(*) FROM ({WIDE_TABLE_SQL}) w"
)
_RESULT_RAW_COLUMNS = (
    "resultId", "raceId", "driverId", "constructorId", "number", "grid", "position", "positionText",
    "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap", "rank", "fastestLapTime",
    "fastestLapSpeed", "statusId",
)
JDBC_EXTRACT_TO_CSV_SQL = "SELECT " + ", ".join(
    f'CAST("{c}" AS VARCHAR) AS "{c}"' for c in _RESULT_RAW_COLUMNS
) + " FROM results"
TRUSTED_TO_REFINED_SQL = WIDE_TABLE_SQL

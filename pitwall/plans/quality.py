"""Data-quality checks on the raw and cleaned tables.

* ``raw_schema_validation`` compares each raw table's header with the columns
  its cleaning job needs, before anything runs.
* ``quarantine_bad_results`` splits raw results into loadable rows and
  quarantined rows with every reason they fail.
* ``referential_integrity_report`` counts child rows whose foreign id matches
  no parent, for every relation of the source database.
* ``duplicate_key_report`` finds natural keys held by several cleaned rows.

Id comparisons use the id's numeric value, so a CSV copy (ids as text) and the
source table (ids as numbers) give the same report.
"""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StringType, StructField, StructType

from pitwall.functions.casts import FLOAT_TEXT, INT_TEXT, MISSING_MARKER, to_float, to_int
from pitwall.operators.specs import SOURCE_TABLES, SPECS, clean_table
from pitwall.plans.cleaning import cleaned, cleaned_sql
from pitwall.session import new_run_folder
from pitwall.sources.files import parquet_sink, read_source


def id_value(df: DataFrame, column: str) -> Column:
    """An id column as a bigint, from numbers or decimal text."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, NumericType):
        return F.col(column).cast("bigint")
    return F.regexp_extract(F.col(column).cast("string"), INT_TEXT, 1).try_cast("bigint")


# -- raw schema validation -------------------------------------------------

SCHEMA_REPORT = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("missing", ArrayType(StringType(), False), False),
        StructField("extra", ArrayType(StringType(), False), False),
        StructField("ok", BooleanType(), False),
    ]
)


def expected_raw_columns(table: str) -> list[str]:
    """The raw columns a cleaning job keeps or drops."""
    return SPECS[table].raw_columns


def raw_schema_validation(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """One row per table: expected columns missing, unexpected columns present, and ok.

    Only headers are inspected, so this reads no data.  ``None`` stands for a
    table that could not be read.
    """
    rows = []
    for name in SOURCE_TABLES:
        expected = expected_raw_columns(name)
        df = tables.get(name)
        present = [] if df is None else list(df.columns)
        have = {c.strip().lower() for c in present}
        want = {c.strip().lower() for c in expected}
        missing = sorted(c for c in expected if c.strip().lower() not in have)
        extra = sorted(c for c in present if c.strip().lower() not in want)
        if df is None:
            missing = sorted(expected)
        rows.append((name, missing, extra, not missing))
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def require_valid_schemas(report: DataFrame) -> None:
    """Stop the load when any raw table lacks a column its job needs."""
    bad = [r["table_name"] for r in report.where(~F.col("ok")).select("table_name").collect()]
    if bad:
        raise ValueError(f"raw tables with missing columns: {', '.join(sorted(bad))}")


def _read_or_none(spark: SparkSession, source_dir: str, table: str) -> DataFrame | None:
    try:
        return read_source(spark, source_dir, table)
    except (PySparkException, Py4JJavaError):  # missing, or there but damaged
        return None


def raw_schema_validation_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header check of the twelve source tables."""
    return raw_schema_validation(spark, {t: _read_or_none(spark, source_dir, t) for t in SOURCE_TABLES})


# -- quarantine ------------------------------------------------------------

NUMBER_COLUMNS = ("grid", "positionOrder", "laps", "milliseconds", "fastestLap", "rank")


def _bad_number(df: DataFrame, column: str, cast) -> Column:
    dtype = df.schema[column].dataType
    c = F.col(column)
    present = c.isNotNull() & (c.cast("string") != F.lit(MISSING_MARKER))
    return present & cast(column, dtype).isNull()


def flag_results(results: DataFrame, races: DataFrame, drivers: DataFrame, status: DataFrame) -> DataFrame:
    """Raw results with ``reasons``: every check the row fails (empty when it is fit to load).

    Parent ids are reduced to distinct values before the lookups, so a
    repeated parent never repeats a result row.
    """
    def ids(df: DataFrame, column: str, flag: str) -> DataFrame:
        return df.select(id_value(df, column).alias(flag + "_id")).distinct().withColumn(flag, F.lit(True))

    keyed = results.withColumns(
        {
            "_race": id_value(results, "raceId"),
            "_driver": id_value(results, "driverId"),
            "_status": id_value(results, "statusId"),
        }
    )
    bad_number = F.lit(False)
    for column in NUMBER_COLUMNS:
        bad_number = bad_number | _bad_number(results, column, to_int)
    bad_number = bad_number | _bad_number(results, "points", to_float)
    joined = (
        keyed.join(ids(races, "raceId", "race_ok"), F.col("_race") == F.col("race_ok_id"), "left")
        .join(ids(drivers, "driverId", "driver_ok"), F.col("_driver") == F.col("driver_ok_id"), "left")
        .join(ids(status, "statusId", "status_ok"), F.col("_status") == F.col("status_ok_id"), "left")
    )
    reasons = F.filter(
        F.array(
            F.when(F.col("race_ok").isNull(), F.lit("orphan_race")),
            F.when(F.col("driver_ok").isNull(), F.lit("orphan_driver")),
            F.when(F.col("status_ok").isNull(), F.lit("orphan_status")),
            F.when(bad_number, F.lit("bad_number")),
        ),
        lambda r: r.isNotNull(),
    )
    return joined.select(*results.columns, reasons.alias("reasons"))


def quarantine_report(flagged: DataFrame) -> DataFrame:
    """One row per (resultId, reason) with the raw rows of that id failing that check."""
    return (
        flagged.select(id_value(flagged, "resultId").alias("resultId"), F.explode("reasons").alias("reason"))
        .groupBy("resultId", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def quarantine_bad_results(
    results: DataFrame, races: DataFrame, drivers: DataFrame, status: DataFrame, lake_root: str
) -> DataFrame:
    """Write quarantined raw rows with their reasons, load the rest into trusted results.

    Returns the per-(resultId, reason) report.  The flagged rows are written
    once and both outputs read from that copy, so the checks run once.
    """
    flagged_path = f"{lake_root.rstrip('/')}/staging/results_flagged"
    parquet_sink(flag_results(results, races, drivers, status), flagged_path)
    flagged = results.sparkSession.read.parquet(flagged_path)
    parquet_sink(flagged.where(F.size("reasons") > 0), f"{lake_root.rstrip('/')}/quarantine/results")
    good = flagged.where(F.size("reasons") == 0).drop("reasons")
    parquet_sink(clean_table(good, SPECS["results"]), f"{lake_root.rstrip('/')}/trusted/results_df")
    return quarantine_report(flagged)


def quarantine_bad_results_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine report over the source tables, written to a fresh lake."""
    return quarantine_bad_results(
        *(read_source(spark, source_dir, t) for t in ("results", "races", "drivers", "status")),
        lake_root=new_run_folder(spark, "lake"),
    )


# -- referential integrity ---------------------------------------------------

# Child table, child column, parent table; the parent column has the child's name.
RELATIONS = (
    [(t, "raceId", "races") for t in (
        "results", "sprint_results", "qualifying", "lap_times", "pit_stops", "driver_standings", "constructor_standings")]
    + [(t, "driverId", "drivers") for t in (
        "results", "sprint_results", "qualifying", "lap_times", "pit_stops", "driver_standings")]
    + [(t, "constructorId", "constructors") for t in (
        "results", "sprint_results", "qualifying", "constructor_standings")]
    + [(t, "statusId", "status") for t in ("results", "sprint_results")]
    + [("races", "circuitId", "circuits")]
)

_PARENT_KEY = {"races": "raceId", "drivers": "driverId", "constructors": "constructorId", "status": "statusId"}


def _parent_column(parent: str, child_column: str) -> str:
    return _PARENT_KEY.get(parent, child_column)


def referential_integrity_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan rows and orphan ids for every relation, zeros included.

    Child ids of all relations sharing a parent are tagged and unioned, so
    each parent is read and joined once (an anti-join against its distinct
    ids), after its tagged child ids were counted.
    """
    per_parent: dict[tuple[str, str], list[DataFrame]] = {}
    for child, column, parent in RELATIONS:
        df = tables[child]
        ids = df.select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), id_value(df, column).alias("id")
        ).where(F.col("id").isNotNull())
        per_parent.setdefault((parent, _parent_column(parent, column)), []).append(ids)
    orphans = None
    for (parent, parent_column), parts in per_parent.items():
        pdf = tables[parent]
        parent_ids = pdf.select(id_value(pdf, parent_column).alias("pid")).distinct()
        children = parts[0]
        for part in parts[1:]:
            children = children.unionByName(part)
        # Counting first leaves one row of a hot id to join.
        counted = children.groupBy("child_table", "child_column", "id").agg(F.count(F.lit(1)).alias("n"))
        found = counted.join(parent_ids, F.col("id") == F.col("pid"), "left_anti").withColumn(
            "parent_table", F.lit(parent)
        )
        orphans = found if orphans is None else orphans.unionByName(found)
    counts = orphans.groupBy("child_table", "child_column", "parent_table").agg(
        F.sum("n").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_ids")
    )
    relations = spark.createDataFrame(RELATIONS, "child_table string, child_column string, parent_table string")
    return relations.join(counts, ["child_table", "child_column", "parent_table"], "left").select(
        "child_table", "child_column", "parent_table",
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_ids", F.lit(0)).cast("bigint").alias("orphan_ids"),
    )


def referential_integrity_report_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan counts over the twelve source tables."""
    return referential_integrity_report(spark, {t: read_source(spark, source_dir, t) for t in SOURCE_TABLES})


# -- duplicate keys ----------------------------------------------------------

NATURAL_KEYS = {
    "results": ("res_resultId",),
    "sprint_results": ("resultId",),
    "races": ("races_raceId",),
    "drivers": ("driv_driverId",),
    "circuits": ("cir_circuitId",),
    "constructors": ("const_constructorId",),
    "status": ("statusId",),
    "qualifying": ("quali_qualify",),
    "lap_times": ("lapt_raceId", "lapt_driverId", "lapt_lap"),
    "pit_stops": ("pits_raceId", "pits_driverId", "pits_stop"),
    "driver_standings": ("drivSt_driverStandingsId",),
    "constructor_standings": ("consSt_constructorStandingsId",),
}


def duplicate_key_report(trusted: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct keys, keys held by two or more rows, and surplus rows per cleaned table."""
    out = None
    for table, key in NATURAL_KEYS.items():
        per_key = trusted[table].groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        summary = per_key.agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("keys"), F.count_if(F.col("n") >= 2).alias("dup")
        ).select(
            F.lit(table).alias("table_name"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.col("keys").cast("bigint").alias("keys"),
            F.col("dup").cast("bigint").alias("duplicated_keys"),
            (F.coalesce("rows", F.lit(0)) - F.col("keys")).cast("bigint").alias("extra_rows"),
        )
        out = summary if out is None else out.unionByName(summary)
    return out


def duplicate_key_report_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate natural keys in the twelve cleaned tables."""
    return duplicate_key_report({t: cleaned(spark, source_dir, t) for t in NATURAL_KEYS})


# Reference SQL (DuckDB dialect) over the source tables.

def _id_sql(column: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(CAST({column} AS VARCHAR), '{INT_TEXT}', 1), '') AS BIGINT)"


def _bad_sql(column: str, rx: str, typ: str) -> str:
    text = f'CAST("{column}" AS VARCHAR)'
    return (
        f"({text} IS NOT NULL AND {text} <> '\\N' AND "
        f"TRY_CAST(NULLIF(regexp_extract({text}, '{rx}', 1), '') AS {typ}) IS NULL)"
    )


QUARANTINE_BAD_RESULTS_SQL = (
    "WITH f AS (SELECT " + _id_sql("r.resultId") + " AS resultId, "
    "[x FOR x IN ["
    f"CASE WHEN NOT EXISTS (SELECT 1 FROM races p WHERE {_id_sql('p.raceId')} = {_id_sql('r.raceId')}) "
    "THEN 'orphan_race' END, "
    f"CASE WHEN NOT EXISTS (SELECT 1 FROM drivers p WHERE {_id_sql('p.driverId')} = {_id_sql('r.driverId')}) "
    "THEN 'orphan_driver' END, "
    f"CASE WHEN NOT EXISTS (SELECT 1 FROM status p WHERE {_id_sql('p.statusId')} = {_id_sql('r.statusId')}) "
    "THEN 'orphan_status' END, "
    "CASE WHEN " + " OR ".join([_bad_sql(c, INT_TEXT, "INTEGER") for c in NUMBER_COLUMNS] + [
        _bad_sql("points", FLOAT_TEXT, "FLOAT")]) + " THEN 'bad_number' END"
    "] IF x IS NOT NULL] AS reasons FROM results r) "
    "SELECT resultId, reason, count(*) AS rows FROM (SELECT resultId, unnest(reasons) AS reason FROM f) u "
    "GROUP BY resultId, reason"
)


def _referential_sql() -> str:
    parts = []
    for child, column, parent in RELATIONS:
        pcol = _parent_column(parent, column)
        cid = _id_sql(f'c."{column}"')
        pid = _id_sql(f'p."{pcol}"')
        parts.append(
            f"SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, "
            f"count(*) FILTER (WHERE {cid} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p "
            f"WHERE {pid} = {cid})) AS orphan_rows, "
            f"count(DISTINCT {cid}) FILTER (WHERE {cid} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p "
            f"WHERE {pid} = {cid})) AS orphan_ids FROM {child} c"
        )
    return " UNION ALL ".join(parts)


REFERENTIAL_INTEGRITY_REPORT_SQL = _referential_sql()


def _duplicate_sql() -> str:
    parts = []
    for table, key in NATURAL_KEYS.items():
        cols = ", ".join(f'"{k}"' for k in key)
        parts.append(
            f"SELECT '{table}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS keys, "
            "count(*) FILTER (WHERE n >= 2) AS duplicated_keys, "
            "CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS extra_rows "
            f"FROM (SELECT {cols}, count(*) AS n FROM {cleaned_sql(table)} t GROUP BY {cols}) g"
        )
    return " UNION ALL ".join(parts)


DUPLICATE_KEY_REPORT_SQL = _duplicate_sql()


def _schema_validation_sql() -> str:
    expected = ", ".join(
        f"('{t}', [{', '.join(repr(c) for c in expected_raw_columns(t))}]::VARCHAR[])" for t in SOURCE_TABLES
    )
    names = ", ".join(f"'{t}'" for t in SOURCE_TABLES)
    norm = "lower(trim({}))"
    return (
        f"WITH expected(table_name, cols) AS (VALUES {expected}), "
        "present AS (SELECT table_name, list(column_name) AS cols FROM information_schema.columns "
        f"WHERE table_name IN ({names}) GROUP BY table_name), "
        "j AS (SELECT e.table_name, e.cols AS want, coalesce(p.cols, []::VARCHAR[]) AS have "
        "FROM expected e LEFT JOIN present p ON p.table_name = e.table_name), "
        "r AS (SELECT table_name, "
        f"list_sort(list_filter(want, lambda x: NOT list_contains(list_transform(have, lambda y: {norm.format('y')}), "
        f"{norm.format('x')}))) AS missing, "
        f"list_sort(list_filter(have, lambda y: NOT list_contains(list_transform(want, lambda x: {norm.format('x')}), "
        f"{norm.format('y')}))) AS extra FROM j) "
        "SELECT table_name, missing, extra, len(missing) = 0 AS ok FROM r"
    )


RAW_SCHEMA_VALIDATION_SQL = _schema_validation_sql()

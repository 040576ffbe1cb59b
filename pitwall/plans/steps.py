"""Single building blocks applied to the source tables.

Each job runs one operator of the library on a real table, so the operator
can be checked and timed on its own at any scale: scans and sinks, column
reshaping, casts, the missing-marker fill, lookups and deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.functions.casts import FLOAT_TEXT, INT_TEXT, fill_marker, to_float, to_int
from pitwall.operators import columns as ops
from pitwall.operators.joins import left_join_chain, left_join_lookup
from pitwall.operators.specs import RESULTS, SPECS
from pitwall.plans.cleaning import cleaned, cleaned_sql
from pitwall.session import new_run_folder
from pitwall.sources.files import csv_scan, csv_sink, dealt, parquet_scan, parquet_sink, read_source, sql_over_views

# Asked in SQL over session views of the trusted tables.
CRASHES_BY_CIRCUIT_SEASON = """
WITH crash_states AS (SELECT DISTINCT statusId FROM status WHERE status IN ('Accident', 'Collision'))
SELECT ra.races_circuitId AS circuit_id, ra.races_year AS season,
       count(*) AS entries, count(c.statusId) AS crashes
FROM races ra JOIN results re ON re.res_raceId = ra.races_raceId
LEFT JOIN crash_states c ON c.statusId = re.res_statusId
GROUP BY ra.races_circuitId, ra.races_year
"""

RESULT_INT_COLUMNS = [f.raw for f in RESULTS.fields if f.kind == "int"]


def results_as_csv_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the results table to CSV and scan it back: every column as text."""
    path = f"{new_run_folder(spark, 'csv')}/results.csv"
    csv_sink(read_source(spark, source_dir, "results"), path)
    return csv_scan(spark, path)


def cleaned_results_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned results as Parquet (replacing any old copy) and read them back."""
    path = f"{new_run_folder(spark, 'parquet')}/results_df"
    parquet_sink(cleaned(spark, source_dir, "results"), path)
    parquet_sink(cleaned(spark, source_dir, "results"), path)
    return parquet_scan(spark, path)


def source_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The results source table with its stored schema."""
    return parquet_scan(spark, f"{source_dir.rstrip('/')}/results.parquet")


def crashes_by_circuit_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries and crashes per circuit and season, in SQL over views of three cleaned tables."""
    views = {t: cleaned(spark, source_dir, t) for t in ("results", "races", "status")}
    return sql_over_views(spark, views, CRASHES_BY_CIRCUIT_SEASON)


def results_kept_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results without the columns the cleaning job drops."""
    return ops.drop_columns(read_source(spark, source_dir, "results"), list(SPECS["results"].drops))


def circuits_renamed_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Circuits without their dropped columns, renamed by position."""
    kept = ops.drop_columns(read_source(spark, source_dir, "circuits"), list(SPECS["circuits"].drops))
    return ops.rename_positional(kept, SPECS["circuits"].output_columns)


def seasons_renamed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The year column of the races table renamed to the seasons name."""
    return ops.rename_column(read_source(spark, source_dir, "races").select("raceId", "year"), "year", "seasons_year")


def sprint_results_with_results_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sprint results with resultsId appended from raceId, as the sprint cleaning job does."""
    sprints = read_source(spark, source_dir, "sprint_results")
    return ops.derive_columns(sprints, {"resultsId": to_int("raceId", sprints.schema["raceId"].dataType)})


def races_after_2017(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned races of seasons after 2017."""
    return ops.filter_threshold(cleaned(spark, source_dir, "races"), "races_year", 2017)


def results_int_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results with their integer columns cast under the tolerant integer rule."""
    results = read_source(spark, source_dir, "results")
    types = dict((f.name, f.dataType) for f in results.schema.fields)
    return ops.derive_columns(results, {c: to_int(c, types[c]) for c in RESULT_INT_COLUMNS})


def results_float_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results with points cast under the tolerant float rule."""
    results = read_source(spark, source_dir, "results")
    return ops.derive_columns(results, {"points": to_float("points", results.schema["points"].dataType)})


def results_times_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results with the missing marker in the two time columns replaced by -1."""
    results = read_source(spark, source_dir, "results")
    return ops.derive_columns(results, {c: fill_marker(c) for c in ("time", "fastestLapTime")})


def results_with_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned results with their driver's columns (NULL when the driver is missing)."""
    return left_join_lookup(
        cleaned(spark, source_dir, "results"), cleaned(spark, source_dir, "drivers"), "res_driverId", "driv_driverId"
    )


def results_with_race_and_circuit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned results with their race and, through the race, their circuit."""
    return left_join_chain(
        cleaned(spark, source_dir, "results"),
        [
            (cleaned(spark, source_dir, "races"), "res_raceId", "races_raceId"),
            (cleaned(spark, source_dir, "circuits"), "races_circuitId", "cir_circuitId"),
        ],
    )


def distinct_lap_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw lap rows with exact repeats collapsed, compared within their lap."""
    return ops.distinct_rows(dealt(read_source(spark, source_dir, "lap_times"), "raceId", "driverId", "lap"))


# Reference SQL (DuckDB dialect) over the source tables.
_RESULT_COLUMNS = (
    "resultId", "raceId", "driverId", "constructorId", "number", "grid", "position", "positionText",
    "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap", "rank", "fastestLapTime",
    "fastestLapSpeed", "statusId",
)


def _int_sql(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(CAST(\"{c}\" AS VARCHAR), '{INT_TEXT}', 1), '') AS INTEGER)"


def _results_select(replace: dict[str, str]) -> str:
    items = ", ".join(replace.get(c, f'"{c}"') + (f' AS "{c}"' if c in replace else "") for c in _RESULT_COLUMNS)
    return f"SELECT {items} FROM results"


RESULTS_AS_CSV_TEXT_SQL = "SELECT " + ", ".join(f'CAST("{c}" AS VARCHAR) AS "{c}"' for c in _RESULT_COLUMNS) + " FROM results"
CLEANED_RESULTS_ROUND_TRIP_SQL = cleaned_sql("results")[1:-1]
SOURCE_RESULTS_SQL = "SELECT * FROM results"
RESULTS_KEPT_COLUMNS_SQL = "SELECT " + ", ".join(
    f'"{c}"' for c in _RESULT_COLUMNS if c not in ("number", "position", "positionText")
) + " FROM results"
CIRCUITS_RENAMED_BY_POSITION_SQL = (
    "SELECT circuitId AS cir_circuitId, name AS cir_name, location AS cir_location, country AS cir_country FROM circuits"
)
SEASONS_RENAMED_SQL = "SELECT raceId, year AS seasons_year FROM races"
SPRINT_RESULTS_WITH_RESULTS_ID_SQL = "SELECT *, " + _int_sql("raceId") + " AS resultsId FROM sprint_results"
RACES_AFTER_2017_SQL = f"SELECT * FROM {cleaned_sql('races')} r WHERE races_year > 2017"
RESULTS_INT_COLUMNS_SQL = _results_select({c: _int_sql(c) for c in RESULT_INT_COLUMNS})
RESULTS_FLOAT_POINTS_SQL = _results_select(
    {"points": f"TRY_CAST(NULLIF(regexp_extract(points, '{FLOAT_TEXT}', 1), '') AS FLOAT)"}
)
RESULTS_TIMES_FILLED_SQL = _results_select(
    {c: f"CASE WHEN \"{c}\" = '\\N' THEN '-1' ELSE \"{c}\" END" for c in ("time", "fastestLapTime")}
)
RESULTS_WITH_DRIVER_SQL = (
    f"SELECT r.*, d.* FROM {cleaned_sql('results')} r LEFT JOIN {cleaned_sql('drivers')} d "
    "ON d.driv_driverId = r.res_driverId"
)
RESULTS_WITH_RACE_AND_CIRCUIT_SQL = (
    f"SELECT r.*, ra.*, c.* FROM {cleaned_sql('results')} r LEFT JOIN {cleaned_sql('races')} ra "
    f"ON ra.races_raceId = r.res_raceId LEFT JOIN {cleaned_sql('circuits')} c ON c.cir_circuitId = ra.races_circuitId"
)
DISTINCT_LAP_ROWS_SQL = "SELECT DISTINCT * FROM lap_times"
CRASHES_BY_CIRCUIT_SEASON_SQL = (
    "SELECT ra.races_circuitId AS circuit_id, ra.races_year AS season, count(*) AS entries, "
    "count(*) FILTER (WHERE re.res_statusId IN (SELECT s.statusId "
    f"FROM {cleaned_sql('status')} s WHERE s.status IN ('Accident', 'Collision'))) AS crashes "
    f"FROM {cleaned_sql('races')} ra JOIN {cleaned_sql('results')} re ON re.res_raceId = ra.races_raceId GROUP BY 1, 2"
)

"""The refined wide results table and its preview.

Each result row is joined to its race, driver, finishing status and (through
the race) circuit.  All four joins are left joins, so a result with a missing
driver, status or circuit keeps its row with NULLs there; repeated dimension
keys repeat the result row.  The season filter of the flagship view then drops
results whose race is missing or not after the cut-off, which lets Spark turn
the races join into an inner join and push ``races_year > after_year`` into
the races scan.  A semi-join of results to the races of those seasons is
pushed below the deduplication of results, so only the results of the
selected seasons are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.columns import preview_rows
from pitwall.operators.joins import left_join_chain
from pitwall.plans.cleaning import cleaned, cleaned_sql

WIDE_SOURCES = ("results", "races", "drivers", "status", "circuits")


def results_enriched(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    status: DataFrame,
    circuits: DataFrame,
) -> DataFrame:
    """Every result with its race, driver, status and circuit columns, all seasons."""
    joined = left_join_chain(
        results,
        [
            (races, "res_raceId", "races_raceId"),
            (drivers, "res_driverId", "driv_driverId"),
            (status, "res_statusId", "statusId"),
            (circuits, "races_circuitId", "cir_circuitId"),
        ],
    )
    columns = results.columns + races.columns + drivers.columns + status.columns + circuits.columns
    return joined.select(*columns)


def wide_table(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    status: DataFrame,
    circuits: DataFrame,
    after_year: int = 2017,
) -> DataFrame:
    """Results of seasons after ``after_year`` with their race, driver, status and circuit."""
    in_seasons = races.where(F.col("races_year") > F.lit(after_year)).select(F.col("races_raceId").alias("_race"))
    kept = results.join(in_seasons, F.col("res_raceId") == F.col("_race"), "left_semi")
    enriched = results_enriched(kept, races, drivers, status, circuits)
    return enriched.where(F.col("races_year") > F.lit(after_year))


def _trusted(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return [cleaned(spark, source_dir, t) for t in WIDE_SOURCES]


def wide_table_from_source(spark: SparkSession, source_dir: str, after_year: int = 2017) -> DataFrame:
    """The flagship wide table, cleaning the five source tables on the way."""
    return wide_table(*_trusted(spark, source_dir), after_year=after_year)


def results_enriched_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide view over all seasons, cleaning the five source tables on the way."""
    return results_enriched(*_trusted(spark, source_dir))


def wide_table_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` wide-table rows ordered by all columns, NULLs first."""
    return preview_rows(wide_table_from_source(spark, source_dir), n=n)


def _enriched_sql() -> str:
    return (
        f"SELECT res.*, rac.*, drv.*, sts.*, cir.* FROM {cleaned_sql('results')} res "
        f"LEFT JOIN {cleaned_sql('races')} rac ON rac.races_raceId = res.res_raceId "
        f"LEFT JOIN {cleaned_sql('drivers')} drv ON drv.driv_driverId = res.res_driverId "
        f"LEFT JOIN {cleaned_sql('status')} sts ON sts.statusId = res.res_statusId "
        f"LEFT JOIN {cleaned_sql('circuits')} cir ON cir.cir_circuitId = rac.races_circuitId"
    )


# Reference SQL (DuckDB dialect) over the source tables.
RESULTS_ENRICHED_SQL = _enriched_sql()
WIDE_TABLE_SQL = f"SELECT * FROM ({RESULTS_ENRICHED_SQL}) e WHERE races_year > 2017"
WIDE_TABLE_PREVIEW_SQL = (
    f"SELECT * FROM ({WIDE_TABLE_SQL}) w ORDER BY "
    + ", ".join(f"{i} ASC NULLS FIRST" for i in range(1, 33))
    + " LIMIT 20"
)

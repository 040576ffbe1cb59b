"""Registered streaming jobs over a source folder: each reads the table's file as a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.cleaning import CLEAN_LAP_TIMES_SQL, cleaned, cleaned_sql
from pitwall.session import new_run_folder
from pitwall.sources.files import read_source
from pitwall.streaming.feeds import (
    CIRCUIT_CRASHES,
    POSITIONS,
    circuit_crash_counts,
    lap_ingest,
    published,
    race_positions,
)


def _feed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    schema = read_source(spark, source_dir, table).schema
    # A pattern matches the table whether it is one file or a folder of part files.
    return spark.readStream.schema(schema).parquet(f"{source_dir.rstrip('/')}/{table}.parque[t]")


def streaming_lap_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the lap table into a fresh trusted lap table; return the table."""
    run = new_run_folder(spark, "laps-stream")
    lap_ingest(_feed(spark, source_dir, "lap_times"), f"{run}/lap_times_df", f"{run}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/lap_times_df")


def live_race_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the lap table into running positions; return the final table."""
    run = new_run_folder(spark, "positions-stream")
    race_positions(_feed(spark, source_dir, "lap_times"), f"{run}/positions", f"{run}/_checkpoint").awaitTermination()
    return published(spark, f"{run}/positions", POSITIONS)


def streaming_circuit_crash_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the results table into running crash counts per circuit; return the final table."""
    run = new_run_folder(spark, "crashes-stream")
    circuit_crash_counts(
        _feed(spark, source_dir, "results"),
        cleaned(spark, source_dir, "races"),
        cleaned(spark, source_dir, "status"),
        cleaned(spark, source_dir, "circuits"),
        f"{run}/circuit_crashes",
        f"{run}/_checkpoint",
    ).awaitTermination()
    return published(spark, f"{run}/circuit_crashes", CIRCUIT_CRASHES)


# Reference SQL (DuckDB dialect) over the source tables: the final state of each stream.
STREAMING_LAP_INGEST_SQL = CLEAN_LAP_TIMES_SQL
LIVE_RACE_POSITIONS_SQL = (
    f"WITH l AS ({CLEAN_LAP_TIMES_SQL}), m AS (SELECT lapt_raceId, lapt_driverId, max(lapt_lap) AS last_lap "
    "FROM l WHERE lapt_lap IS NOT NULL GROUP BY 1, 2) "
    "SELECT m.lapt_raceId AS raceId, m.lapt_driverId AS driverId, m.last_lap, "
    "(SELECT min(lapt_position) FROM l WHERE l.lapt_raceId = m.lapt_raceId AND l.lapt_driverId = m.lapt_driverId "
    "AND l.lapt_lap = m.last_lap) AS position FROM m"
)
STREAMING_CIRCUIT_CRASH_COUNTS_SQL = (
    "SELECT ra.races_circuitId, c.cir_name, count(*) AS entries, "
    "count(*) FILTER (WHERE s.status IN ('Accident', 'Collision')) AS crashes "
    f"FROM {cleaned_sql('results')} r JOIN {cleaned_sql('races')} ra ON ra.races_raceId = r.res_raceId "
    f"LEFT JOIN {cleaned_sql('status')} s ON s.statusId = r.res_statusId "
    f"LEFT JOIN {cleaned_sql('circuits')} c ON c.cir_circuitId = ra.races_circuitId "
    "GROUP BY ra.races_circuitId, c.cir_name"
)

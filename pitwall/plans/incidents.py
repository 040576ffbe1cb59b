"""Crash incidents and how far cars run before they fail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.cleaning import cleaned, cleaned_sql
from pitwall.plans.safety import CRASH_STATUSES, MECHANICAL_STATUSES, is_in


def crash_incidents(
    results: DataFrame, races: DataFrame, status: DataFrame, crash_statuses: Sequence[str] = CRASH_STATUSES
) -> DataFrame:
    """Cars that crashed out of the same race on the same lap, one row per incident.

    The crash lap is the one after the car's last completed lap.  An incident
    holds each driver once, so its list is bounded by the field of the race.
    """
    crashed = results.where(
        F.col("res_raceId").isNotNull() & F.col("res_driverId").isNotNull() & F.col("res_laps").isNotNull()
    ).join(
        status.where(is_in("status", crash_statuses)), F.col("res_statusId") == F.col("statusId"), "left_semi"
    )
    incidents = crashed.groupBy(
        F.col("res_raceId").alias("raceId"), (F.col("res_laps") + 1).alias("crash_lap")
    ).agg(F.array_sort(F.collect_set("res_driverId")).alias("drivers"))
    calendar = races.groupBy(F.col("races_raceId").alias("raceId")).agg(
        F.min("races_year").alias("season"), F.min("races_circuitId").alias("circuitId")
    )
    return incidents.join(calendar, "raceId", "left").select(
        "raceId", "crash_lap", "season", "circuitId", F.size("drivers").cast("bigint").alias("cars"), "drivers"
    )


def car_failure_survival(
    results: DataFrame, status: DataFrame, mechanical_statuses: Sequence[str] = MECHANICAL_STATUSES
) -> DataFrame:
    """Share of each team's cars still running after every lap on which one failed.

    A product-limit estimate: a car that finished or crashed counts as running
    up to its last lap.  Entries are first counted per team and lap, so the
    running figures read a row per lap, not per entry.
    """
    outcomes = status.groupBy("statusId").agg(F.bool_or(is_in("status", mechanical_statuses)).alias("failed"))
    per_lap = (
        results.where(F.col("res_laps").isNotNull())
        .join(outcomes, F.col("res_statusId") == F.col("statusId"))
        .groupBy(F.col("res_constructorId").alias("constructorId"), F.col("res_laps").alias("laps"))
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if("failed").alias("failures"))
    )
    team = Window.partitionBy("constructorId").orderBy("laps")
    onward = team.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = team.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_lap.withColumn("at_risk", F.sum("entries").over(onward))
        .withColumn("survival", F.product(1 - F.col("failures") / F.col("at_risk")).over(so_far))
        .where(F.col("failures") > 0)
        .select("constructorId", "laps", "at_risk", "failures", "survival")
    )


# Registered entry points over a source folder.

def crash_incidents_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every crash incident with the cars involved."""
    return crash_incidents(*(cleaned(spark, source_dir, t) for t in ("results", "races", "status")))


def car_failure_survival_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survival of each team's cars by laps completed."""
    return car_failure_survival(cleaned(spark, source_dir, "results"), cleaned(spark, source_dir, "status"))


# Reference SQL (DuckDB dialect) over the source tables.
CRASH_INCIDENTS_SQL = (
    "SELECT r.res_raceId AS raceId, r.res_laps + 1 AS crash_lap, any_value(ra.races_year) AS season, "
    "any_value(ra.races_circuitId) AS circuitId, count(DISTINCT r.res_driverId) AS cars, "
    "list_sort(list(DISTINCT r.res_driverId)) AS drivers "
    f"FROM {cleaned_sql('results')} r LEFT JOIN {cleaned_sql('races')} ra ON ra.races_raceId = r.res_raceId "
    f"WHERE r.res_statusId IN (SELECT statusId FROM {cleaned_sql('status')} s WHERE status IN ('Accident', 'Collision')) "
    "AND r.res_raceId IS NOT NULL AND r.res_driverId IS NOT NULL AND r.res_laps IS NOT NULL GROUP BY 1, 2"
)

CAR_FAILURE_SURVIVAL_SQL = (
    "WITH e AS (SELECT r.res_constructorId AS c, r.res_laps AS laps, "
    f"r.res_statusId IN (SELECT statusId FROM {cleaned_sql('status')} s WHERE status IN ('Engine', 'Gearbox', 'Brakes')) AS failed "
    f"FROM {cleaned_sql('results')} r WHERE r.res_laps IS NOT NULL "
    f"AND r.res_statusId IN (SELECT statusId FROM {cleaned_sql('status')} s)), "
    "f AS (SELECT c, laps, count(*) AS failures FROM e WHERE failed GROUP BY 1, 2), "
    "k AS (SELECT f.*, (SELECT count(*) FROM e WHERE e.c = f.c AND e.laps >= f.laps) AS at_risk FROM f) "
    "SELECT c AS constructorId, laps, at_risk, failures, "
    "(SELECT product(1 - q.failures / q.at_risk) FROM k q WHERE q.c = k.c AND q.laps <= k.laps) AS survival FROM k"
)

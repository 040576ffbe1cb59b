"""Safety analyses: crash and car-failure shares by driver, circuit, team and season.

All of them are grouped aggregates over the wide results view.  Counts use
conditional aggregates (``count_if``) so each analysis is one hash aggregate
with a map-side partial step: a circuit or driver holding a large share of
all rows is pre-aggregated on every task before the shuffle, so no task ever
receives a hot group's raw rows.  A NULL status counts as an entry but never
as a crash or failure.  Grouping is on the result's own key (``res_driverId``,
``races_circuitId``) plus the looked-up names, so unmatched ids stay apart
instead of merging into one NULL group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.cleaning import cleaned, cleaned_sql
from pitwall.plans.refined import (
    RESULTS_ENRICHED_SQL,
    WIDE_TABLE_SQL,
    results_enriched_from_source,
    wide_table_from_source,
)

# Finishing statuses that mean the car crashed.
CRASH_STATUSES = ("Accident", "Collision")

# Finishing statuses that mean the car failed mechanically.
MECHANICAL_STATUSES = ("Engine", "Gearbox", "Brakes")


def is_in(column: str, values: Sequence[str]) -> Column:
    return F.col(column).isin(list(values))


def is_classified(status: Column | None = None) -> Column:
    """A classified finish: ``Finished`` or a lapped finish such as ``+1 Lap``."""
    s = F.col("status") if status is None else status
    return (s == F.lit("Finished")) | s.startswith("+")


def _rate(num: str, den: str) -> Column:
    return (F.col(num).cast("double") / F.col(den).cast("double"))


def _top(df: DataFrame, groups: Sequence[str], top_n: int | None) -> DataFrame:
    if top_n is None:
        return df
    order = [F.col("crash_rate").desc(), F.col("crashes").desc()]
    order += [F.col(g).asc_nulls_first() for g in groups]
    return df.orderBy(*order).limit(top_n)


def driver_collision_risk(
    wide: DataFrame, crash_statuses: Sequence[str] = CRASH_STATUSES, top_n: int | None = None
) -> DataFrame:
    """Entries, crashes and crash share per driver; optionally the top ``top_n`` by share."""
    groups = ["res_driverId", "driv_forename", "driv_surname"]
    out = (
        wide.groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if(is_in("status", crash_statuses)).alias("crashes"))
        .withColumn("crash_rate", _rate("crashes", "entries"))
    )
    return _top(out, groups, top_n)


def driver_car_problems(
    wide: DataFrame, mechanical_statuses: Sequence[str] = MECHANICAL_STATUSES, driver_id: int | None = None
) -> DataFrame:
    """Failures per driver and mechanical status; optionally for one driver."""
    rows = wide.where(is_in("status", mechanical_statuses))
    if driver_id is not None:
        rows = rows.where(F.col("res_driverId") == F.lit(driver_id))
    return rows.groupBy("res_driverId", "driv_forename", "driv_surname", "status").agg(
        F.count(F.lit(1)).alias("failures")
    )


def circuit_accident_risk(
    wide: DataFrame, crash_statuses: Sequence[str] = CRASH_STATUSES, top_n: int | None = None
) -> DataFrame:
    """Races, entries, crashes and crash share per circuit; optionally the top ``top_n``."""
    groups = ["races_circuitId", "cir_name", "cir_country"]
    out = (
        wide.groupBy(*groups)
        .agg(
            F.count_distinct("races_raceId").alias("races"),
            F.count(F.lit(1)).alias("entries"),
            F.count_if(is_in("status", crash_statuses)).alias("crashes"),
        )
        .withColumn("crash_rate", _rate("crashes", "entries"))
    )
    return _top(out, groups, top_n)


def crash_rate_by_season(enriched: DataFrame, crash_statuses: Sequence[str] = CRASH_STATUSES) -> DataFrame:
    """Races, entries, crashes and crash share per season."""
    return (
        enriched.where(F.col("races_year").isNotNull())
        .groupBy("races_year")
        .agg(
            F.count_distinct("races_raceId").alias("races"),
            F.count(F.lit(1)).alias("entries"),
            F.count_if(is_in("status", crash_statuses)).alias("crashes"),
        )
        .withColumn("crash_rate", _rate("crashes", "entries"))
    )


def circuit_crash_rate_by_season(
    enriched: DataFrame, crash_statuses: Sequence[str] = CRASH_STATUSES
) -> DataFrame:
    """Crash share per circuit and season, to follow a circuit's safety over time."""
    return (
        enriched.where(F.col("races_circuitId").isNotNull() & F.col("races_year").isNotNull())
        .groupBy("races_circuitId", "races_year")
        .agg(
            F.min("cir_name").alias("cir_name"),
            F.count_distinct("races_raceId").alias("races"),
            F.count(F.lit(1)).alias("entries"),
            F.count_if(is_in("status", crash_statuses)).alias("crashes"),
        )
        .withColumn("crash_rate", _rate("crashes", "entries"))
    )


def constructor_reliability(
    enriched: DataFrame, constructors: DataFrame, mechanical_statuses: Sequence[str] = MECHANICAL_STATUSES
) -> DataFrame:
    """Mechanical-failure share of each team's entries, all seasons."""
    joined = enriched.join(
        constructors.select("const_constructorId", "const_name"),
        F.col("res_constructorId") == F.col("const_constructorId"),
        "left",
    )
    return (
        joined.groupBy("res_constructorId", "const_name")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if(is_in("status", mechanical_statuses)).alias("failures"))
        .withColumn("failure_rate", _rate("failures", "entries"))
    )


OUTCOMES = ("finished", "crashes", "mechanical", "other", "unknown")


def outcome(
    crash_statuses: Sequence[str] = CRASH_STATUSES, mechanical_statuses: Sequence[str] = MECHANICAL_STATUSES
) -> Column:
    """One outcome class per entry; the classes never overlap."""
    return (
        F.when(F.col("status").isNull(), F.lit("unknown"))
        .when(is_classified(), F.lit("finished"))
        .when(is_in("status", crash_statuses), F.lit("crashes"))
        .when(is_in("status", mechanical_statuses), F.lit("mechanical"))
        .otherwise(F.lit("other"))
    )


def status_by_season_pivot(
    enriched: DataFrame,
    crash_statuses: Sequence[str] = CRASH_STATUSES,
    mechanical_statuses: Sequence[str] = MECHANICAL_STATUSES,
) -> DataFrame:
    """Outcome mix per season, one column per outcome class."""
    pivoted = (
        enriched.where(F.col("races_year").isNotNull())
        .withColumn("outcome", outcome(crash_statuses, mechanical_statuses))
        .groupBy("races_year")
        .pivot("outcome", list(OUTCOMES))
        .agg(F.count(F.lit(1)))
    )
    counts = [F.coalesce(F.col(o), F.lit(0)).cast("bigint").alias(o) for o in OUTCOMES]
    total = sum((F.coalesce(F.col(o), F.lit(0)) for o in OUTCOMES), F.lit(0)).cast("bigint")
    return pivoted.select("races_year", total.alias("entries"), *counts)


def crash_lap_histogram(enriched: DataFrame, crash_statuses: Sequence[str] = CRASH_STATUSES) -> DataFrame:
    """Per circuit, how many crashed cars stopped on each lap (laps completed + 1)."""
    return (
        enriched.where(
            is_in("status", crash_statuses) & F.col("res_laps").isNotNull() & F.col("races_circuitId").isNotNull()
        )
        .groupBy("races_circuitId", (F.col("res_laps").cast("bigint") + 1).cast("int").alias("crash_lap"))
        .agg(F.count(F.lit(1)).alias("crashes"))
    )


def grid_position_crash_rate(enriched: DataFrame, crash_statuses: Sequence[str] = CRASH_STATUSES) -> DataFrame:
    """Crash share by starting grid slot (0 is a pit-lane start)."""
    return (
        enriched.where(F.col("res_grid").isNotNull())
        .groupBy("res_grid")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if(is_in("status", crash_statuses)).alias("crashes"))
        .withColumn("crash_rate", _rate("crashes", "entries"))
    )


def crash_rollup_circuit_season(enriched: DataFrame, crash_statuses: Sequence[str] = CRASH_STATUSES) -> DataFrame:
    """Crash counts per circuit and season, with circuit subtotals and a grand total."""
    rolled = (
        enriched.where(F.col("races_circuitId").isNotNull() & F.col("races_year").isNotNull())
        .rollup("races_circuitId", "races_year")
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("entries"),
            F.count_if(is_in("status", crash_statuses)).alias("crashes"),
        )
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("circuit_season"))
        .when(F.col("gid") == 1, F.lit("circuit"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "races_circuitId", "races_year", "entries", "crashes")


def driver_crash_rate_shrunk(
    enriched: DataFrame, crash_statuses: Sequence[str] = CRASH_STATUSES, weight: float = 20.0
) -> DataFrame:
    """Crash rate per driver shrunk toward the overall rate by ``weight`` pseudo-entries.

    The overall rate is one global aggregate, a scalar subquery of the same plan.
    """
    per_driver = enriched.groupBy(F.col("res_driverId").alias("driverId")).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(is_in("status", crash_statuses)).alias("crashes")
    )
    overall = F.coalesce(per_driver.agg(F.try_divide(F.sum("crashes"), F.sum("entries"))).scalar(), F.lit(0.0))
    return per_driver.select(
        "driverId",
        "entries",
        "crashes",
        _rate("crashes", "entries").alias("raw_rate"),
        ((F.col("crashes") + F.lit(weight) * overall) / (F.col("entries") + F.lit(weight))).alias("shrunk_rate"),
    )


# Registered entry points over a source folder.

def driver_collision_risk_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash share per driver since 2018."""
    return driver_collision_risk(wide_table_from_source(spark, source_dir))


def driver_car_problems_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mechanical failures per driver and status since 2018."""
    return driver_car_problems(wide_table_from_source(spark, source_dir))


def circuit_accident_risk_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash share per circuit since 2018."""
    return circuit_accident_risk(wide_table_from_source(spark, source_dir))


def crash_rate_by_season_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash share per season, all seasons."""
    return crash_rate_by_season(results_enriched_from_source(spark, source_dir))


def circuit_crash_rate_by_season_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash share per circuit and season."""
    return circuit_crash_rate_by_season(results_enriched_from_source(spark, source_dir))


def constructor_reliability_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mechanical-failure share per team."""
    return constructor_reliability(
        results_enriched_from_source(spark, source_dir), cleaned(spark, source_dir, "constructors")
    )


def status_by_season_pivot_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome mix per season."""
    return status_by_season_pivot(results_enriched_from_source(spark, source_dir))


def crash_lap_histogram_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash laps per circuit."""
    return crash_lap_histogram(results_enriched_from_source(spark, source_dir))


def grid_position_crash_rate_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash share per grid slot."""
    return grid_position_crash_rate(results_enriched_from_source(spark, source_dir))


def crash_rollup_circuit_season_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash counts per circuit and season with subtotals."""
    return crash_rollup_circuit_season(results_enriched_from_source(spark, source_dir))


def driver_crash_rate_shrunk_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shrunk crash rate per driver."""
    return driver_crash_rate_shrunk(results_enriched_from_source(spark, source_dir))


# Reference SQL (DuckDB dialect) over the source tables.
_CRASH = "status IN ('Accident', 'Collision')"
_MECH = "status IN ('Engine', 'Gearbox', 'Brakes')"
_WIDE = f"({WIDE_TABLE_SQL})"
_ENRICHED = f"({RESULTS_ENRICHED_SQL})"

DRIVER_COLLISION_RISK_SQL = (
    "SELECT res_driverId, driv_forename, driv_surname, count(*) AS entries, "
    f"count(*) FILTER (WHERE {_CRASH}) AS crashes, "
    f"CAST(count(*) FILTER (WHERE {_CRASH}) AS DOUBLE) / count(*) AS crash_rate "
    f"FROM {_WIDE} w GROUP BY res_driverId, driv_forename, driv_surname"
)

DRIVER_CAR_PROBLEMS_SQL = (
    "SELECT res_driverId, driv_forename, driv_surname, status, count(*) AS failures "
    f"FROM {_WIDE} w WHERE {_MECH} GROUP BY res_driverId, driv_forename, driv_surname, status"
)

CIRCUIT_ACCIDENT_RISK_SQL = (
    "SELECT races_circuitId, cir_name, cir_country, count(DISTINCT races_raceId) AS races, "
    f"count(*) AS entries, count(*) FILTER (WHERE {_CRASH}) AS crashes, "
    f"CAST(count(*) FILTER (WHERE {_CRASH}) AS DOUBLE) / count(*) AS crash_rate "
    f"FROM {_WIDE} w GROUP BY races_circuitId, cir_name, cir_country"
)

CRASH_RATE_BY_SEASON_SQL = (
    "SELECT races_year, count(DISTINCT races_raceId) AS races, count(*) AS entries, "
    f"count(*) FILTER (WHERE {_CRASH}) AS crashes, "
    f"CAST(count(*) FILTER (WHERE {_CRASH}) AS DOUBLE) / count(*) AS crash_rate "
    f"FROM {_ENRICHED} e WHERE races_year IS NOT NULL GROUP BY races_year"
)

CIRCUIT_CRASH_RATE_BY_SEASON_SQL = (
    "SELECT races_circuitId, races_year, min(cir_name) AS cir_name, "
    "count(DISTINCT races_raceId) AS races, count(*) AS entries, "
    f"count(*) FILTER (WHERE {_CRASH}) AS crashes, "
    f"CAST(count(*) FILTER (WHERE {_CRASH}) AS DOUBLE) / count(*) AS crash_rate "
    f"FROM {_ENRICHED} e WHERE races_circuitId IS NOT NULL AND races_year IS NOT NULL "
    "GROUP BY races_circuitId, races_year"
)

CONSTRUCTOR_RELIABILITY_SQL = (
    "SELECT res_constructorId, const_name, count(*) AS entries, "
    f"count(*) FILTER (WHERE {_MECH}) AS failures, "
    f"CAST(count(*) FILTER (WHERE {_MECH}) AS DOUBLE) / count(*) AS failure_rate "
    f"FROM {_ENRICHED} e LEFT JOIN {cleaned_sql('constructors')} c ON c.const_constructorId = e.res_constructorId "
    "GROUP BY res_constructorId, const_name"
)

STATUS_BY_SEASON_PIVOT_SQL = (
    "SELECT races_year, count(*) AS entries, "
    "count(*) FILTER (WHERE status = 'Finished' OR starts_with(status, '+')) AS finished, "
    f"count(*) FILTER (WHERE NOT (status = 'Finished' OR starts_with(status, '+')) AND {_CRASH}) AS crashes, "
    f"count(*) FILTER (WHERE NOT (status = 'Finished' OR starts_with(status, '+')) AND NOT {_CRASH} AND {_MECH}) "
    "AS mechanical, "
    f"count(*) FILTER (WHERE NOT (status = 'Finished' OR starts_with(status, '+')) AND NOT {_CRASH} "
    f"AND NOT {_MECH}) AS other, "
    "count(*) FILTER (WHERE status IS NULL) AS unknown "
    f"FROM {_ENRICHED} e WHERE races_year IS NOT NULL GROUP BY races_year"
)

CRASH_LAP_HISTOGRAM_SQL = (
    "SELECT races_circuitId, CAST(res_laps + 1 AS INTEGER) AS crash_lap, count(*) AS crashes "
    f"FROM {_ENRICHED} e WHERE {_CRASH} AND res_laps IS NOT NULL AND races_circuitId IS NOT NULL "
    "GROUP BY races_circuitId, crash_lap"
)

GRID_POSITION_CRASH_RATE_SQL = (
    "SELECT res_grid, count(*) AS entries, "
    f"count(*) FILTER (WHERE {_CRASH}) AS crashes, "
    f"CAST(count(*) FILTER (WHERE {_CRASH}) AS DOUBLE) / count(*) AS crash_rate "
    f"FROM {_ENRICHED} e WHERE res_grid IS NOT NULL GROUP BY res_grid"
)

CRASH_ROLLUP_CIRCUIT_SEASON_SQL = (
    "SELECT CASE GROUPING(races_circuitId, races_year) WHEN 0 THEN 'circuit_season' "
    "WHEN 1 THEN 'circuit' ELSE 'all' END AS level, races_circuitId, races_year, "
    f"count(*) AS entries, count(*) FILTER (WHERE {_CRASH}) AS crashes "
    f"FROM {_ENRICHED} e WHERE races_circuitId IS NOT NULL AND races_year IS NOT NULL "
    "GROUP BY ROLLUP (races_circuitId, races_year)"
)

DRIVER_CRASH_RATE_SHRUNK_SQL = (
    "WITH d AS (SELECT res_driverId AS driverId, count(*) AS entries, "
    f"count(*) FILTER (WHERE {_CRASH}) AS crashes FROM {_ENRICHED} e GROUP BY res_driverId), "
    "m AS (SELECT CAST(sum(crashes) AS DOUBLE) / sum(entries) AS m FROM d) "
    "SELECT driverId, entries, crashes, CAST(crashes AS DOUBLE) / entries AS raw_rate, "
    "(crashes + 20 * m) / (entries + 20) AS shrunk_rate FROM d, m"
)

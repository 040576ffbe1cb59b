"""Driver careers, finishing records, qualifying and coverage checks.

Per-driver totals are computed in two steps: first one row per (driver,
race), then the career.  The first step is where a busy driver's many rows
collapse, with a map-side partial aggregate, so the driver key that holds a
large share of all results never lands whole on one task; the second step
sums small per-race rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.casts import to_int
from pitwall.functions.text import normalise_name
from pitwall.functions.timing import lap_ms
from pitwall.plans.championship import scored_results
from pitwall.plans.cleaning import cleaned, cleaned_sql
from pitwall.plans.safety import CRASH_STATUSES, is_classified, is_in


def _flag(condition) -> F.Column:
    return F.max(F.when(condition, 1).otherwise(0))


def driver_career_summary(
    results: DataFrame, races: DataFrame, status: DataFrame, crash_statuses: Sequence[str] = CRASH_STATUSES
) -> DataFrame:
    """Seasons, races, wins, podiums, points and crashes of every driver's career."""
    scored = scored_results(results, races, status)
    per_race = scored.groupBy("res_driverId", "races_raceId", "races_year").agg(
        F.sum("res_points").alias("points"),
        _flag(F.col("classified") & (F.col("res_positionOrder") == 1)).alias("win"),
        _flag(F.col("classified") & (F.col("res_positionOrder") <= 3)).alias("podium"),
        F.count_if(is_in("status", crash_statuses)).alias("crashes"),
    )
    return per_race.groupBy(F.col("res_driverId").alias("driverId")).agg(
        F.min("races_year").alias("first_season"),
        F.max("races_year").alias("last_season"),
        F.count_distinct("races_year").alias("seasons"),
        F.count(F.lit(1)).alias("races"),
        F.sum("win").cast("bigint").alias("wins"),
        F.sum("podium").cast("bigint").alias("podiums"),
        F.coalesce(F.sum("points"), F.lit(0.0)).cast("double").alias("points"),
        F.sum("crashes").cast("bigint").alias("crashes"),
    )


def _classified_results(results: DataFrame, status: DataFrame) -> DataFrame:
    """Results whose status is a classified finish (a semi-join: rows never repeat)."""
    finished = status.where(is_classified()).select("statusId")
    return results.join(finished, F.col("res_statusId") == F.col("statusId"), "left_semi")


def podium_counts(results: DataFrame, status: DataFrame) -> DataFrame:
    """Podium finishes and wins per driver, counted as distinct races."""
    per_race = (
        _classified_results(results, status)
        .where(F.col("res_positionOrder") <= 3)
        .groupBy("res_driverId", "res_raceId")
        .agg(_flag(F.col("res_positionOrder") == 1).alias("win"))
    )
    return per_race.groupBy(F.col("res_driverId").alias("driverId")).agg(
        F.count(F.lit(1)).alias("podiums"), F.sum("win").cast("bigint").alias("wins")
    )


def places_gained(results: DataFrame, status: DataFrame) -> DataFrame:
    """Average places gained from grid to finish, over classified starts from the grid."""
    used = _classified_results(results, status).where(
        (F.col("res_grid") > 0) & F.col("res_positionOrder").isNotNull()
    )
    gained = F.col("res_grid").cast("bigint") - F.col("res_positionOrder").cast("bigint")
    return (
        used.groupBy(F.col("res_driverId").alias("driverId"))
        .agg(F.count(F.lit(1)).alias("races"), F.sum(gained).alias("total_gained"))
        .withColumn("avg_gained", F.col("total_gained").cast("double") / F.col("races").cast("double"))
    )


def sprint_vs_race(sprints: DataFrame, results: DataFrame) -> DataFrame:
    """Each driver's sprint finish against the main race finish of the same weekend."""
    sprint = sprints.groupBy(
        to_int("raceId", sprints.schema["raceId"].dataType).alias("raceId"), F.col("driverId")
    ).agg(F.min("position").alias("sprint_position"))
    race = results.groupBy(F.col("res_raceId").alias("raceId"), F.col("res_driverId").alias("driverId")).agg(
        F.min("res_positionOrder").alias("race_position")
    )
    return sprint.join(race, ["raceId", "driverId"], "inner").select(
        "raceId",
        "driverId",
        "sprint_position",
        "race_position",
        F.try_subtract(F.col("race_position"), F.col("sprint_position")).alias("difference"),
    )


def qualifying_vs_grid(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Qualifying position against starting grid; positive grid_drop means places lost."""
    quali = qualifying.groupBy(
        F.col("quali_raceId").alias("raceId"), F.col("quali_driverId").alias("driverId")
    ).agg(F.min("quali_position").alias("quali_position"))
    grid = results.groupBy(F.col("res_raceId").alias("raceId"), F.col("res_driverId").alias("driverId")).agg(
        F.min("res_grid").alias("grid")
    )
    drop = F.when(
        F.col("grid").isNotNull() & F.col("quali_position").isNotNull() & (F.col("grid") > 0),
        F.try_subtract(F.col("grid"), F.col("quali_position")),
    )
    return quali.join(grid, ["raceId", "driverId"], "inner").select(
        "raceId", "driverId", "quali_position", "grid", drop.alias("grid_drop")
    )


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Best qualifying lap per driver and race, and the gap to pole, in milliseconds."""
    best_row = F.least(lap_ms("quali_q1"), lap_ms("quali_q2"), lap_ms("quali_q3"))
    best = (
        qualifying.select(F.col("quali_raceId").alias("raceId"), F.col("quali_driverId").alias("driverId"),
                          best_row.alias("best"))
        .where(F.col("best").isNotNull())
        .groupBy("raceId", "driverId")
        .agg(F.min("best").alias("best_ms"))
    )
    pole = F.min("best_ms").over(Window.partitionBy("raceId"))
    return best.withColumn("pole_ms", pole).withColumn("gap_ms", F.col("best_ms") - F.col("pole_ms"))


def entries_without_result(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """(race, driver) pairs seen in qualifying only or in results only."""
    q = (
        qualifying.select(F.col("quali_raceId").alias("raceId"), F.col("quali_driverId").alias("driverId"))
        .where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull())
        .distinct()
        .withColumn("in_q", F.lit(True))
    )
    r = (
        results.select(F.col("res_raceId").alias("raceId"), F.col("res_driverId").alias("driverId"))
        .where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull())
        .distinct()
        .withColumn("in_r", F.lit(True))
    )
    both = q.join(r, ["raceId", "driverId"], "full_outer")
    side = F.when(F.col("in_r").isNull(), F.lit("qualifying_only")).when(
        F.col("in_q").isNull(), F.lit("results_only")
    )
    return both.select("raceId", "driverId", side.alias("side")).where(F.col("side").isNotNull())


def drivers_without_results(drivers: DataFrame, results: DataFrame) -> DataFrame:
    """Listed drivers who never appear in a race result."""
    listed = drivers.select(F.col("driv_driverId").alias("driverId")).where(F.col("driverId").isNotNull()).distinct()
    raced = results.select("res_driverId").distinct()
    return listed.join(raced, F.col("driverId") == F.col("res_driverId"), "left_anti")


def races_without_results(races: DataFrame, results: DataFrame) -> DataFrame:
    """Calendar races with no result rows, such as scheduled races."""
    return (
        races.where(F.col("races_raceId").isNotNull())
        .join(results.select("res_raceId").distinct(), F.col("races_raceId") == F.col("res_raceId"), "left_anti")
        .select(
            F.col("races_raceId").alias("raceId"), F.col("races_year").alias("season"),
            F.col("races_date").alias("date"),
        )
        .distinct()
    )


def driver_name_conflicts(drivers: DataFrame) -> DataFrame:
    """Driver ids whose rows disagree on name or nationality once case and spacing are ignored."""
    versions = drivers.select(
        "driv_driverId",
        F.struct(
            normalise_name("driv_forename").alias("f"),
            normalise_name("driv_surname").alias("s"),
            normalise_name("driv_nationality").alias("n"),
        ).alias("who"),
    )
    per_version = versions.groupBy("driv_driverId", "who").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy(F.col("driv_driverId").alias("driverId"))
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("versions") >= 2)
    )


# Registered entry points over a source folder.

def driver_career_summary_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per driver career."""
    return driver_career_summary(
        cleaned(spark, source_dir, "results"), cleaned(spark, source_dir, "races"), cleaned(spark, source_dir, "status")
    )


def podium_counts_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wins and podiums per driver."""
    return podium_counts(cleaned(spark, source_dir, "results"), cleaned(spark, source_dir, "status"))


def places_gained_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average places gained per driver."""
    return places_gained(cleaned(spark, source_dir, "results"), cleaned(spark, source_dir, "status"))


def sprint_vs_race_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sprint finish against race finish."""
    return sprint_vs_race(cleaned(spark, source_dir, "sprint_results"), cleaned(spark, source_dir, "results"))


def qualifying_vs_grid_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qualifying position against starting grid."""
    return qualifying_vs_grid(cleaned(spark, source_dir, "qualifying"), cleaned(spark, source_dir, "results"))


def qualifying_best_times_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best qualifying lap and gap to pole."""
    return qualifying_best_times(cleaned(spark, source_dir, "qualifying"))


def entries_without_result_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qualifying entries and results without a counterpart."""
    return entries_without_result(cleaned(spark, source_dir, "qualifying"), cleaned(spark, source_dir, "results"))


def drivers_without_results_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers who never raced."""
    return drivers_without_results(cleaned(spark, source_dir, "drivers"), cleaned(spark, source_dir, "results"))


def races_without_results_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Races with no results."""
    return races_without_results(cleaned(spark, source_dir, "races"), cleaned(spark, source_dir, "results"))


def driver_name_conflicts_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver ids with disagreeing names or nationality."""
    return driver_name_conflicts(cleaned(spark, source_dir, "drivers"))


# Reference SQL (DuckDB dialect) over the source tables.
_CLS = "(s.status = 'Finished' OR starts_with(s.status, '+'))"
_SCORED = (
    f"(SELECT r.*, ra.races_raceId, ra.races_year, s.status, coalesce({_CLS}, false) AS cls "
    f"FROM {cleaned_sql('results')} r JOIN {cleaned_sql('races')} ra ON ra.races_raceId = r.res_raceId "
    f"LEFT JOIN {cleaned_sql('status')} s ON s.statusId = r.res_statusId WHERE ra.races_year IS NOT NULL)"
)
_CLASSIFIED = (
    f"(SELECT * FROM {cleaned_sql('results')} r WHERE EXISTS (SELECT 1 FROM {cleaned_sql('status')} s "
    f"WHERE s.statusId = r.res_statusId AND {_CLS}))"
)
_LAP_RX = r"^\s*(\d+):(\d{2})\.(\d{3})\s*$"


def _lap_ms_sql(col: str) -> str:
    parts = [f"TRY_CAST(regexp_extract({col}, '{_LAP_RX}', {i}) AS BIGINT)" for i in (1, 2, 3)]
    return f"({parts[0]} * 60000 + {parts[1]} * 1000 + {parts[2]})"


DRIVER_CAREER_SUMMARY_SQL = (
    "SELECT res_driverId AS driverId, min(races_year) AS first_season, max(races_year) AS last_season, "
    "count(DISTINCT races_year) AS seasons, count(DISTINCT races_raceId) AS races, "
    "count(DISTINCT races_raceId) FILTER (WHERE cls AND res_positionOrder = 1) AS wins, "
    "count(DISTINCT races_raceId) FILTER (WHERE cls AND res_positionOrder <= 3) AS podiums, "
    "CAST(coalesce(sum(res_points), 0) AS DOUBLE) AS points, "
    "count(*) FILTER (WHERE status IN ('Accident', 'Collision')) AS crashes "
    f"FROM {_SCORED} j GROUP BY res_driverId"
)

PODIUM_COUNTS_SQL = (
    "SELECT res_driverId AS driverId, count(DISTINCT res_raceId) AS podiums, "
    "count(DISTINCT res_raceId) FILTER (WHERE res_positionOrder = 1) AS wins "
    f"FROM {_CLASSIFIED} c WHERE res_positionOrder <= 3 GROUP BY res_driverId"
)

PLACES_GAINED_SQL = (
    "SELECT res_driverId AS driverId, count(*) AS races, "
    "sum(CAST(res_grid AS BIGINT) - res_positionOrder) AS total_gained, "
    "CAST(sum(CAST(res_grid AS BIGINT) - res_positionOrder) AS DOUBLE) / count(*) AS avg_gained "
    f"FROM {_CLASSIFIED} c WHERE res_grid > 0 AND res_positionOrder IS NOT NULL GROUP BY res_driverId"
)

SPRINT_VS_RACE_SQL = (
    "WITH s AS (SELECT TRY_CAST(NULLIF(regexp_extract(raceId, '^\\s*([+-]?\\d+)(\\.\\d*)?\\s*$', 1), '') "
    f"AS INTEGER) AS raceId, driverId, min(position) AS sprint_position FROM {cleaned_sql('sprint_results')} x "
    "GROUP BY 1, 2), "
    "r AS (SELECT res_raceId AS raceId, res_driverId AS driverId, min(res_positionOrder) AS race_position "
    f"FROM {cleaned_sql('results')} y GROUP BY 1, 2) "
    "SELECT s.raceId, s.driverId, sprint_position, race_position, "
    "CAST(race_position - sprint_position AS INTEGER) AS difference "
    "FROM s JOIN r ON s.raceId = r.raceId AND s.driverId = r.driverId"
)

QUALIFYING_VS_GRID_SQL = (
    "WITH q AS (SELECT quali_raceId AS raceId, quali_driverId AS driverId, min(quali_position) AS quali_position "
    f"FROM {cleaned_sql('qualifying')} x GROUP BY 1, 2), "
    "g AS (SELECT res_raceId AS raceId, res_driverId AS driverId, min(res_grid) AS grid "
    f"FROM {cleaned_sql('results')} y GROUP BY 1, 2) "
    "SELECT q.raceId, q.driverId, quali_position, grid, "
    "CASE WHEN grid > 0 THEN CAST(grid - quali_position AS INTEGER) END AS grid_drop "
    "FROM q JOIN g ON q.raceId = g.raceId AND q.driverId = g.driverId"
)

QUALIFYING_BEST_TIMES_SQL = (
    "WITH b AS (SELECT quali_raceId AS raceId, quali_driverId AS driverId, "
    f"min(least({_lap_ms_sql('quali_q1')}, {_lap_ms_sql('quali_q2')}, {_lap_ms_sql('quali_q3')})) AS best_ms "
    f"FROM {cleaned_sql('qualifying')} x GROUP BY 1, 2 HAVING best_ms IS NOT NULL) "
    "SELECT raceId, driverId, best_ms, min(best_ms) OVER (PARTITION BY raceId) AS pole_ms, "
    "best_ms - min(best_ms) OVER (PARTITION BY raceId) AS gap_ms FROM b"
)

ENTRIES_WITHOUT_RESULT_SQL = (
    "WITH q AS (SELECT DISTINCT quali_raceId AS raceId, quali_driverId AS driverId "
    f"FROM {cleaned_sql('qualifying')} x WHERE quali_raceId IS NOT NULL AND quali_driverId IS NOT NULL), "
    "r AS (SELECT DISTINCT res_raceId AS raceId, res_driverId AS driverId "
    f"FROM {cleaned_sql('results')} y WHERE res_raceId IS NOT NULL AND res_driverId IS NOT NULL) "
    "SELECT raceId, driverId, 'qualifying_only' AS side FROM (SELECT * FROM q EXCEPT SELECT * FROM r) a "
    "UNION ALL SELECT raceId, driverId, 'results_only' FROM (SELECT * FROM r EXCEPT SELECT * FROM q) b"
)

DRIVERS_WITHOUT_RESULTS_SQL = (
    f"SELECT DISTINCT driv_driverId AS driverId FROM {cleaned_sql('drivers')} d "
    f"WHERE driv_driverId IS NOT NULL AND driv_driverId NOT IN (SELECT res_driverId FROM {cleaned_sql('results')} r "
    "WHERE res_driverId IS NOT NULL)"
)

RACES_WITHOUT_RESULTS_SQL = (
    "SELECT DISTINCT races_raceId AS raceId, races_year AS season, races_date AS date "
    f"FROM {cleaned_sql('races')} ra WHERE races_raceId IS NOT NULL AND races_raceId NOT IN "
    f"(SELECT res_raceId FROM {cleaned_sql('results')} r WHERE res_raceId IS NOT NULL)"
)

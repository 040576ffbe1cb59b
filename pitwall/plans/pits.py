"""Pit-stop analyses: strategy per car, fastest stops, places lost in the pits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.timing import duration_ms
from pitwall.plans.cleaning import cleaned, cleaned_sql
from pitwall.plans.laps import _PER_LAP, lap_table

STOP = ["raceId", "driverId", "stop"]


def stop_table(pit_stops: DataFrame) -> DataFrame:
    """One row per (race, driver, stop): its shortest duration and earliest lap."""
    return pit_stops.groupBy(
        F.col("pits_raceId").alias("raceId"), F.col("pits_driverId").alias("driverId"), F.col("pits_stop").alias("stop")
    ).agg(F.min(duration_ms("pits_duration")).alias("duration_ms"), F.min("pits_lap").alias("first_lap"))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total and fastest stop time, and first stop lap of every car in every race."""
    return stop_table(pit_stops).groupBy("raceId", "driverId").agg(
        F.count("stop").alias("stops"),
        F.sum("duration_ms").alias("total_ms"),
        F.min("duration_ms").alias("fastest_ms"),
        F.min("first_lap").alias("first_lap"),
    )


def fastest_pit_stops(pit_stops: DataFrame, races: DataFrame, per_season: int = 10) -> DataFrame:
    """The ``per_season`` fastest stops of every season.

    Spark plans the rank filter as a partial group limit before the shuffle,
    so each task sends at most ``per_season`` stops per season onward.
    """
    seasons = races.groupBy(F.col("races_raceId").alias("raceId")).agg(F.min("races_year").alias("season"))
    candidates = (
        stop_table(pit_stops)
        .where(F.col("duration_ms").isNotNull())
        .join(seasons.where(F.col("season").isNotNull()), "raceId", "inner")
    )
    order = Window.partitionBy("season").orderBy(
        F.col("duration_ms").asc(), F.col("raceId").asc_nulls_first(), F.col("driverId").asc_nulls_first(),
        F.col("stop").asc_nulls_first(),
    )
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= per_season)
        .select("season", "rank", "raceId", "driverId", "stop", "duration_ms")
    )


def pit_lane_crowding(pit_stops: DataFrame) -> DataFrame:
    """Most cars in the pit lane at once, when first, and for how long, per race.

    Each driver's overlapping stops are cut to the time not covered before, so
    that the driver counts once.  Then every arrival adds a car and every
    departure takes one off; the running sum over a race's moments is the
    number of cars.  Both windows hold the stops of one race at most.
    """
    part = lambda place: F.split(F.trim("pits_time"), ":")[place].cast("bigint")
    clock = F.when(
        F.trim("pits_time").rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"), 1000 * (3600 * part(0) + 60 * part(1) + part(2))
    )
    stays = (
        pit_stops.select(
            F.col("pits_raceId").alias("raceId"),
            F.col("pits_driverId").alias("driverId"),
            clock.alias("arrived"),
            (clock + duration_ms("pits_duration")).alias("left"),
        )
        .where("raceId IS NOT NULL AND driverId IS NOT NULL AND left > arrived")
        .distinct()
    )
    earlier = Window.partitionBy("raceId", "driverId").orderBy("arrived", "left").rowsBetween(Window.unboundedPreceding, -1)
    moments = (
        stays.withColumn("arrived", F.greatest("arrived", F.max("left").over(earlier)))
        .where("left > arrived")
        .select("raceId", F.explode(F.expr("map(arrived, 1L, left, -1L)")).alias("at", "change"))
        .groupBy("raceId", "at")
        .agg(F.sum("change").alias("change"))
    )
    race = Window.partitionBy("raceId").orderBy("at")
    return (
        moments.select("raceId", "at", F.sum("change").over(race).alias("cars"), F.lead("at").over(race).alias("until"))
        .groupBy("raceId", "cars")
        .agg(F.min("at").alias("first_ms"), F.sum(F.col("until") - F.col("at")).alias("crowded_ms"))
        .groupBy("raceId")
        .agg(F.max(F.struct("cars", "first_ms", "crowded_ms")).alias("most"))
        .select("raceId", "most.*")
    )


def pit_stop_position_change(pit_stops: DataFrame, laps: DataFrame) -> DataFrame:
    """Track position on the lap before and after each stop, and the places lost."""
    positions = lap_table(laps).where(F.col("position").isNotNull()).select("raceId", "driverId", "lap", "position")
    stops = (
        pit_stops.where(F.col("pits_lap").isNotNull())
        .select(
            F.col("pits_raceId").alias("raceId"), F.col("pits_driverId").alias("driverId"),
            F.col("pits_stop").alias("stop"), F.col("pits_lap").alias("lap"),
        )
        .distinct()
    )
    before = positions.select("raceId", "driverId", (F.col("lap") + 1).alias("lap"), F.col("position").alias("before"))
    after = positions.select("raceId", "driverId", (F.col("lap") - 1).alias("lap"), F.col("position").alias("after"))
    joined = stops.join(before, ["raceId", "driverId", "lap"], "left").join(after, ["raceId", "driverId", "lap"], "left")
    return joined.select(
        "raceId", "driverId", "stop", "lap", "before", "after",
        F.try_subtract(F.col("after"), F.col("before")).alias("places_lost"),
    )


# Registered entry points over a source folder.

def pit_stop_summary_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pit strategy per car and race."""
    return pit_stop_summary(cleaned(spark, source_dir, "pit_stops"))


def fastest_pit_stops_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten fastest stops of every season."""
    return fastest_pit_stops(cleaned(spark, source_dir, "pit_stops"), cleaned(spark, source_dir, "races"))


def pit_stop_position_change_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places lost over each pit stop."""
    return pit_stop_position_change(cleaned(spark, source_dir, "pit_stops"), cleaned(spark, source_dir, "lap_times"))


def pit_lane_crowding_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most crowded moment in the pit lane of every race."""
    return pit_lane_crowding(cleaned(spark, source_dir, "pit_stops"))


# Reference SQL (DuckDB dialect) over the source tables.
_SEC_RX = r"^\s*(\d+)\.(\d{3})\s*$"
_MIN_RX = r"^\s*(\d+):(\d{2})\.(\d{3})\s*$"


def _duration_sql(col: str) -> str:
    short = (
        f"TRY_CAST(regexp_extract({col}, '{_SEC_RX}', 1) AS BIGINT) * 1000 + "
        f"TRY_CAST(regexp_extract({col}, '{_SEC_RX}', 2) AS BIGINT)"
    )
    long = " + ".join(
        f"TRY_CAST(regexp_extract({col}, '{_MIN_RX}', {i}) AS BIGINT) * {m}" for i, m in ((1, 60000), (2, 1000), (3, 1))
    )
    return f"coalesce({short}, {long})"


_PER_STOP = (
    "(SELECT pits_raceId AS raceId, pits_driverId AS driverId, pits_stop AS stop, "
    f"min({_duration_sql('pits_duration')}) AS duration_ms, min(pits_lap) AS first_lap "
    f"FROM {cleaned_sql('pit_stops')} p GROUP BY 1, 2, 3)"
)

PIT_STOP_SUMMARY_SQL = (
    "SELECT raceId, driverId, count(stop) AS stops, sum(duration_ms) AS total_ms, "
    f"min(duration_ms) AS fastest_ms, min(first_lap) AS first_lap FROM {_PER_STOP} s GROUP BY 1, 2"
)

FASTEST_PIT_STOPS_SQL = (
    "WITH se AS (SELECT races_raceId AS raceId, min(races_year) AS season "
    f"FROM {cleaned_sql('races')} ra GROUP BY 1), "
    f"c AS (SELECT s.*, se.season FROM {_PER_STOP} s JOIN se ON se.raceId = s.raceId "
    "WHERE s.duration_ms IS NOT NULL AND se.season IS NOT NULL), "
    "r AS (SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY duration_ms, raceId NULLS FIRST, "
    "driverId NULLS FIRST, stop NULLS FIRST) AS INTEGER) AS rank, raceId, driverId, stop, duration_ms FROM c) "
    "SELECT * FROM r WHERE rank <= 10"
)

PIT_STOP_POSITION_CHANGE_SQL = (
    f"WITH pos AS (SELECT raceId, driverId, lap, position FROM {_PER_LAP} x WHERE position IS NOT NULL), "
    "st AS (SELECT DISTINCT pits_raceId AS raceId, pits_driverId AS driverId, pits_stop AS stop, pits_lap AS lap "
    f"FROM {cleaned_sql('pit_stops')} p WHERE pits_lap IS NOT NULL) "
    "SELECT st.raceId, st.driverId, st.stop, st.lap, b.position AS before, a.position AS after, "
    "CAST(a.position - b.position AS INTEGER) AS places_lost FROM st "
    "LEFT JOIN pos b ON b.raceId = st.raceId AND b.driverId = st.driverId AND b.lap = st.lap - 1 "
    "LEFT JOIN pos a ON a.raceId = st.raceId AND a.driverId = st.driverId AND a.lap = st.lap + 1"
)

PIT_LANE_CROWDING_SQL = (
    "WITH p AS (SELECT pits_raceId AS raceId, pits_driverId AS driverId, string_split(trim(pits_time), ':') AS t, "
    f"{_duration_sql('pits_duration')} AS ms FROM {cleaned_sql('pit_stops')} x "
    "WHERE regexp_full_match(trim(pits_time), '[0-9]{2}:[0-9]{2}:[0-9]{2}')), "
    "s AS (SELECT raceId, driverId, 1000 * (3600 * t[1]::BIGINT + 60 * t[2]::BIGINT + t[3]::BIGINT) AS a, a + ms AS b "
    "FROM p WHERE ms > 0 AND raceId IS NOT NULL AND driverId IS NOT NULL), "
    "m AS (SELECT raceId, a AS moment FROM s UNION SELECT raceId, b FROM s), "
    "g AS (SELECT *, lead(moment) OVER (PARTITION BY raceId ORDER BY moment) AS until FROM m), "
    "c AS (SELECT g.raceId, moment, until, count(DISTINCT driverId) AS cars FROM g "
    "JOIN s ON s.raceId = g.raceId AND a <= moment AND b > moment GROUP BY 1, 2, 3) "
    "SELECT raceId, cars, min(moment) AS first_ms, sum(until - moment)::BIGINT AS crowded_ms FROM c "
    "WHERE cars = (SELECT max(cars) FROM c d WHERE d.raceId = c.raceId) GROUP BY 1, 2"
)

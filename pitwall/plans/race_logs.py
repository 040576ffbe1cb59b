"""One nested record per car and race: result, laps and pit stops together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.timing import duration_ms, lap_ms
from pitwall.operators.specs import SPECS, spec_projection
from pitwall.plans.cleaning import cleaned
from pitwall.sources.files import partitions_for, read_source

CAR = ["raceId", "driverId"]
LAP_LOG = "array<struct<lap:int,position:int,lap_ms:bigint,pit_ms:bigint>>"


def _known_cars(df: DataFrame) -> DataFrame:
    return df.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull())


def lap_logs(laps: DataFrame, pit_stops: DataFrame, partitions: int | None = None) -> DataFrame:
    """raceId, driverId and ``laps``: position, lap time and pit time of every lap, in order.

    Laps and stops are stacked and dealt by car once, into ``partitions`` if
    given.  They are then reduced to one row per lap, and to one list per car,
    which no more than the car's own laps can fill.  Repeated laps change nothing.
    """
    driven = laps.select(
        F.col("lapt_raceId").alias("raceId"),
        F.col("lapt_driverId").alias("driverId"),
        F.col("lapt_lap").alias("lap"),
        F.col("lapt_position").alias("position"),
        lap_ms("lapt_time").alias("lap_ms"),
        F.lit(None).cast("bigint").alias("pit_ms"),
    )
    stopped = (
        pit_stops.groupBy(
            F.col("pits_raceId").alias("raceId"),
            F.col("pits_driverId").alias("driverId"),
            F.col("pits_lap").alias("lap"),
            F.col("pits_stop").alias("stop"),
        )
        .agg(F.min(duration_ms("pits_duration")).alias("shortest"))
        .select(
            *CAR, "lap",
            F.lit(None).cast("int").alias("position"),
            F.lit(None).cast("bigint").alias("lap_ms"),
            F.when(F.col("stop").isNotNull(), F.col("shortest")).alias("pit_ms"),
        )
    )
    stacked = _known_cars(driven.unionByName(stopped))
    per_lap = (
        (stacked.repartition(partitions, *CAR) if partitions else stacked.repartition(*CAR))
        .groupBy(*CAR, "lap")
        .agg(F.min("position").alias("position"), F.min("lap_ms").alias("lap_ms"), F.sum("pit_ms").alias("pit_ms"))
    )
    log = F.when(F.col("lap").isNotNull(), F.struct("lap", "position", "lap_ms", "pit_ms"))
    return per_lap.groupBy(*CAR).agg(F.array_sort(F.collect_list(log)).alias("laps"))


def race_car_logs(
    results: DataFrame, status: DataFrame, laps: DataFrame, pit_stops: DataFrame, partitions: int | None = None
) -> DataFrame:
    """One record for every car found in the results, laps or stops of a race.

    A car without laps or statuses has an empty list there, never NULL.
    """
    outcomes = (
        results.withColumnsRenamed({"res_raceId": "raceId", "res_driverId": "driverId"})
        .join(status, F.col("res_statusId") == F.col("statusId"), "left")
        .transform(_known_cars)
        .groupBy(*CAR)
        .agg(
            F.min("res_grid").alias("grid"),
            F.min("res_positionOrder").alias("finish"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
    )
    return outcomes.join(lap_logs(laps, pit_stops, partitions), CAR, "full").select(
        *CAR, "grid", "finish",
        F.coalesce("statuses", F.array().cast("array<string>")).alias("statuses"),
        F.coalesce("laps", F.array().cast(LAP_LOG)).alias("laps"),
    )


def race_car_logs_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested race records of all cars."""
    results, status, pit_stops = (cleaned(spark, source_dir, t) for t in ("results", "status", "pit_stops"))
    raw = read_source(spark, source_dir, "lap_times")
    laps = raw.select(*spec_projection(raw, SPECS["lap_times"]))
    partitions = partitions_for(raw.count(), spark.sparkContext.defaultParallelism)
    return race_car_logs(results, status, laps, pit_stops, partitions)

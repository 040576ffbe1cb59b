"""How likely each entered driver is to crash, forecast before the race."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.cleaning import cleaned
from pitwall.plans.safety import CRASH_STATUSES, is_in

#: Entries at the overall rate that each driver and each circuit starts with.
DRIVER_WEIGHT = 50
CIRCUIT_WEIGHT = 100


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _earlier(entries: DataFrame, *keys: str) -> DataFrame:
    """Entries and crashes of all earlier dates, for each date, per ``keys``.

    Entries are first summed by date, so a window holds a row per race day.
    """
    daily = entries.groupBy(*keys, "day").agg(F.count("*").alias("n"), F.count_if("crashed").alias("c"))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    name = "_".join(keys) or "all"
    return daily.select(
        *keys,
        "day",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{name}_entries"),
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias(f"{name}_crashes"),
    )


def entry_crash_forecast(
    results: DataFrame,
    races: DataFrame,
    status: DataFrame,
    after: int = 2017,
    crash_statuses: Sequence[str] = CRASH_STATUSES,
) -> DataFrame:
    """raceId, driverId, crashed and risk of every entry in seasons after ``after``.

    The log-odds are those of all earlier entries, plus what the driver and the
    circuit have differed from them so far.  Both are drawn towards the overall
    rate while there is little to go by.  Nothing of race day or later counts.
    """
    days = races.groupBy(F.col("races_raceId").alias("raceId")).agg(
        F.min("races_date").alias("day"), F.min("races_year").alias("season"), F.min("races_circuitId").alias("circuitId")
    )
    crashes = status.where(is_in("status", crash_statuses)).select("statusId", F.lit(True).alias("crash")).distinct()
    entries = (
        results.where("res_driverId IS NOT NULL")
        .join(crashes, F.col("res_statusId") == F.col("statusId"), "left")
        .groupBy(F.col("res_raceId").alias("raceId"), F.col("res_driverId").alias("driverId"))
        .agg(F.coalesce(F.bool_or("crash"), F.lit(False)).alias("crashed"))
        .join(days, "raceId")
    )
    overall = (F.col("all_crashes") + 1) / (F.col("all_entries") + 2)

    def differs(name: str, weight: int) -> Column:
        rate = (F.col(f"{name}_crashes") + weight * overall) / (F.col(f"{name}_entries") + weight)
        return F.coalesce(_log_odds(rate) - _log_odds(overall), F.lit(0.0))

    odds = _log_odds(overall) + differs("driverId", DRIVER_WEIGHT) + differs("circuitId", CIRCUIT_WEIGHT)
    return (
        entries.where(F.col("season") > after)
        .join(_earlier(entries), "day")
        .join(_earlier(entries, "driverId"), ["driverId", "day"])
        .join(_earlier(entries, "circuitId"), ["circuitId", "day"], "left")
        .select("raceId", "driverId", "crashed", (1 / (1 + F.exp(-odds))).alias("risk"))
    )


def entry_crash_forecast_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash risk of every entry since 2018, from what was known before the race."""
    return entry_crash_forecast(*(cleaned(spark, source_dir, t) for t in ("results", "races", "status")))

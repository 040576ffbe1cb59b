"""Car failures that tend to follow one another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.cleaning import cleaned
from pitwall.plans.safety import is_in
from pitwall.session import new_run_folder

#: Finishing statuses that are failures of the car.
CAR_FAILURES = (
    "Engine", "Gearbox", "Brakes", "Hydraulics", "Electrical", "Suspension", "Power loss", "Fuel system",
    "Overheating", "Oil leak", "Puncture", "Wheel nut", "Steering", "Driveshaft", "Exhaust",
)

#: Drivers that must have a pattern, at least and as a share of all with any failure.
LEAST_DRIVERS = 2
LEAST_SHARE = 0.02


def failure_log(results: DataFrame, races: DataFrame, status: DataFrame, failures: Sequence[str]) -> DataFrame:
    """driverId, failure and its place in the driver's career, from 1."""
    days = races.groupBy(F.col("races_raceId").alias("raceId")).agg(F.min("races_date").alias("day"))
    names = status.where(is_in("status", failures)).select("statusId", F.col("status").alias("failure")).distinct()
    found = (
        results.where("res_driverId IS NOT NULL")
        .select(F.col("res_driverId").alias("driverId"), F.col("res_raceId").alias("raceId"), F.col("res_statusId").alias("statusId"))
        .join(names, "statusId")
        .join(days, "raceId")
        .select("driverId", "day", "raceId", "failure")
        .distinct()
    )
    career = Window.partitionBy("driverId").orderBy("day", "raceId", "failure")
    return found.select("driverId", "failure", F.row_number().over(career).alias("place"))


def failure_sequences(
    results: DataFrame, races: DataFrame, status: DataFrame, failures: Sequence[str] = CAR_FAILURES
) -> DataFrame:
    """Every pattern of two or more failures that enough drivers had in this order.

    Patterns grow by one failure a round.  Of each driver that has a pattern,
    only the place is kept where it is first complete: a longer pattern needs a
    later failure.  So a round is one join with the next place of each kind of
    failure, and what too few drivers have is not followed further.
    """
    spark = results.sparkSession

    def stored(df: DataFrame, label: str) -> DataFrame:
        path = new_run_folder(spark, label)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    log = stored(failure_log(results, races, status, failures), "failures")
    drivers = log.select("driverId").distinct().count()
    least = max(LEAST_DRIVERS, -(-drivers * round(100 * LEAST_SHARE) // 100))
    # From every place of a career (0: its start) to the next failure of each kind.
    kinds = log.groupBy("driverId", "failure").agg(F.array_sort(F.collect_list("place")).alias("places"))
    steps = stored(
        log.select("driverId", F.col("place").alias("at"))
        .unionByName(log.select("driverId", F.lit(0).alias("at")).distinct())
        .join(kinds, "driverId")
        .select("driverId", "at", "failure", F.get(F.filter("places", lambda p: p > F.col("at")), F.lit(0)).alias("next"))
        .where("next IS NOT NULL"),
        "next-failures",
    )
    held = log.select("driverId", F.lit("").alias("pattern"), F.lit(0).alias("at"), F.lit(drivers).cast("bigint").alias("drivers")).distinct()
    out = spark.createDataFrame([], "pattern string, drivers bigint, follow_share double")
    length = 0
    while True:
        length += 1
        longer = held.join(steps, ["driverId", "at"]).select(
            "driverId",
            F.concat_ws(" > ", F.expr("nullif(pattern, '')"), "failure").alias("pattern"),
            F.col("next").alias("at"),
            F.col("drivers").alias("before"),
        )
        counts = longer.groupBy("pattern").agg(F.count("*").alias("drivers"), F.max("before").alias("before"))
        frequent = stored(counts.where(F.col("drivers") >= least), "patterns")
        if frequent.isEmpty():
            return out
        if length > 1:
            out = out.unionByName(frequent.select("pattern", "drivers", (F.col("drivers") / F.col("before")).alias("follow_share")))
        held = stored(longer.drop("before").join(frequent.select("pattern", "drivers"), "pattern"), "pattern-drivers")


def failure_sequences_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Car failures that follow one another in the careers of many drivers."""
    return failure_sequences(*(cleaned(spark, source_dir, t) for t in ("results", "races", "status")))

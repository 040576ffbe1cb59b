"""Laps stored so that questions about a race and about a driver both read few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.cleaning import CLEAN_LAP_TIMES_SQL, cleaned
from pitwall.session import new_run_folder

#: How finely race and driver ids are told apart when the rows are divided.
ACCURACY = 100_000


def _bounds(value: str, parts: int) -> Column:
    """Values that divide the rows into ``parts`` parts of like size."""
    shares = F.array(*(F.lit(i / parts) for i in range(1, parts))) if parts > 1 else None
    return F.percentile_approx(value, shares, ACCURACY) if parts > 1 else F.array().cast("array<int>")


def _part(value: str, bounds: str, spread: Column) -> Column:
    """The part a value lies in.

    A value that is itself a bound may have more rows than one part holds; its
    rows are spread over all parts that it touches.
    """
    below = F.size(F.filter(bounds, lambda b: b < F.col(value)))
    upto = F.size(F.filter(bounds, lambda b: b <= F.col(value)))
    return F.coalesce(below + F.pmod(spread, upto - below + 1), F.lit(0)).cast("int")


def write_clustered(laps: DataFrame, path: str, files: int = 64) -> None:
    """Replace the lap table at ``path`` by ``files`` files, each a range of races and of drivers.

    The rows are cut into stripes of neighbouring races, and each stripe into
    ranges of drivers, which differ between stripes as careers do.  So a race
    lies in the files of one stripe or two, and a driver in a file or two of
    every stripe.  File statistics then let a reader skip all others.
    """
    stripes = max(d for d in range(1, files + 1) if files % d == 0 and d * d <= files)
    races = laps.agg(_bounds("lapt_raceId", stripes).alias("race_bounds"))
    row = F.xxhash64("lapt_raceId", "lapt_driverId", "lapt_lap")
    striped = laps.crossJoin(F.broadcast(races)).withColumn("stripe", _part("lapt_raceId", "race_bounds", row))
    drivers = striped.groupBy("stripe").agg(_bounds("lapt_driverId", files // stripes).alias("driver_bounds"))
    place = F.col("stripe") * (files // stripes) + _part("lapt_driverId", "driver_bounds", F.xxhash64(row))
    (
        striped.join(F.broadcast(drivers), "stripe")
        .select(*laps.columns, place.alias("file"))
        .repartitionById(files, F.col("file"))
        .sortWithinPartitions("lapt_raceId", "lapt_driverId", "lapt_lap")
        .drop("file")
        .write.mode("overwrite")
        .parquet(path)
    )


def clustered_lap_table_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned laps, written clustered to a fresh folder and read back."""
    path = f"{new_run_folder(spark, 'clustered')}/lap_times"
    write_clustered(cleaned(spark, source_dir, "lap_times"), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) over the source tables.
CLUSTERED_LAP_TABLE_SQL = CLEAN_LAP_TIMES_SQL

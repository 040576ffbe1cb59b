"""Comparing drivers: season-by-season skill ratings and records against team-mates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.cleaning import cleaned, cleaned_sql
from pitwall.session import new_run_folder

FIRST_RATING = 1500.0

#: Rating points that a season of perfect surprises moves a driver by, and the
#: rating difference at which ten wins are expected for each loss.
SEASON_STEP = 400.0
SCALE = 400.0


def driver_vs_best_teammate(results: DataFrame) -> DataFrame:
    """How often each driver finished ahead of or behind the best other car of the team.

    Only the two best cars of a team and race matter: the best one is everyone
    else's rival, and the second best is the rival of the best.  Both are
    aggregates, so a team that enters very many cars needs no pairs.
    """
    team = ["raceId", "constructorId"]
    cars = (
        results.select(
            F.col("res_raceId").alias("raceId"),
            F.col("res_constructorId").alias("constructorId"),
            F.col("res_driverId").alias("driverId"),
            F.col("res_positionOrder").alias("position"),
        )
        .dropna()
        .groupBy(*team, "driverId")
        .agg(F.min("position").alias("position"))
    )
    best = cars.groupBy(*team).agg(F.min(F.struct("position", "driverId")).alias("best"))
    with_best = cars.join(best, team)
    is_best = F.col("driverId") == F.col("best.driverId")
    second = with_best.where(~is_best).groupBy(*team).agg(F.min("position").alias("second"))
    # Teams with a single car have no second one and drop out here.
    rival = F.when(is_best, F.col("second")).otherwise(F.col("best.position"))
    return (
        with_best.join(second, team)
        .withColumn("rival", rival)
        .groupBy("constructorId", "driverId")
        .agg(
            F.count(F.lit(1)).alias("races"),
            F.count_if(F.col("position") < F.col("rival")).alias("ahead"),
            F.count_if(F.col("position") > F.col("rival")).alias("behind"),
        )
    )


def race_scores(results: DataFrame, races: DataFrame) -> DataFrame:
    """season, raceId, driverId, entrants and score: the share of the others a driver beat, ties half.

    Positions are counted per race before they are ranked.
    """
    calendar = races.select(F.col("races_raceId").alias("raceId"), F.col("races_year").alias("season")).dropna()
    entrants = (
        results.select(
            F.col("res_raceId").alias("raceId"),
            F.col("res_driverId").alias("driverId"),
            F.col("res_positionOrder").alias("position"),
        )
        .dropna()
        .groupBy("raceId", "driverId")
        .agg(F.min("position").alias("position"))
        .join(calendar.distinct(), "raceId")
    )
    race = Window.partitionBy("season", "raceId")
    level = F.count(F.lit(1)).over(Window.partitionBy("season", "raceId", "position"))
    up_to = F.count(F.lit(1)).over(race.orderBy("position"))  # ties included
    ranked = entrants.withColumns({"entrants": F.count(F.lit(1)).over(race), "up_to": up_to, "level": level})
    beaten = F.col("entrants") - F.col("up_to") + (F.col("level") - 1) / 2
    return ranked.select(
        "season", "raceId", "driverId", "entrants", F.try_divide(beaten, F.col("entrants") - 1).alias("score")
    )


def _rated_season(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """driverId, rating and races after one season, from all ratings before it."""
    rated = entries.join(ratings, "driverId", "left").withColumn("before", F.coalesce("rating", F.lit(FIRST_RATING)))
    field = F.sum("before").over(Window.partitionBy("raceId"))
    others = (field - F.col("before")) / F.nullif(F.col("entrants") - 1, F.lit(0))
    expected = 1 / (1 + F.pow(F.lit(10.0), (others - F.col("before")) / SCALE))
    surprise = F.coalesce(F.col("score") - expected, F.lit(0.0))  # a lone entrant proves nothing
    return (
        rated.withColumn("surprise", surprise)
        .groupBy("driverId")
        .agg((F.first("before") + SEASON_STEP * F.avg("surprise")).alias("rating"), F.count(F.lit(1)).alias("races"))
    )


def driver_season_ratings(results: DataFrame, races: DataFrame, folder: str) -> DataFrame:
    """Rating of every driver after each season entered, and the races entered in it.

    A season is rated as one period from the ratings before it, so all its
    races are worked on at once; only seasons follow each other.  Each season
    is written below ``folder`` before the next one starts: a lost executor
    repeats one season at most, and plans do not grow.
    """
    spark = results.sparkSession
    scores, rated = f"{folder}/scores", f"{folder}/ratings"
    race_scores(results, races).hint("rebalance", "season").write.partitionBy("season").parquet(scores)
    entries = spark.read.schema("raceId int, driverId int, entrants bigint, score double, season int").parquet(scores)
    schema = "driverId int, rating double, races bigint, season int"
    ratings = spark.createDataFrame([], schema)
    for (season,) in entries.select("season").distinct().orderBy("season").collect():
        latest = ratings.groupBy("driverId").agg(F.max_by("rating", "season").alias("rating"))
        now = _rated_season(entries.where(F.col("season") == season), latest)
        now.write.parquet(f"{rated}/season={season}")
        ratings = spark.read.schema(schema).parquet(rated)
    return ratings.select("driverId", "season", "rating", "races")


# Registered entry points over a source folder.

def driver_vs_best_teammate_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record of each driver against the best other car of the same team."""
    return driver_vs_best_teammate(cleaned(spark, source_dir, "results"))


def driver_season_ratings_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skill rating of each driver after every season."""
    results, races = cleaned(spark, source_dir, "results"), cleaned(spark, source_dir, "races")
    return driver_season_ratings(results, races, new_run_folder(spark, "ratings"))


# Reference SQL (DuckDB dialect) over the source tables.
DRIVER_VS_BEST_TEAMMATE_SQL = (
    "WITH p AS (SELECT res_raceId AS r, res_constructorId AS c, res_driverId AS d, min(res_positionOrder) AS pos "
    f"FROM {cleaned_sql('results')} x WHERE res_raceId IS NOT NULL AND res_constructorId IS NOT NULL "
    "AND res_driverId IS NOT NULL AND res_positionOrder IS NOT NULL GROUP BY 1, 2, 3), "
    "v AS (SELECT a.r, a.c, a.d, a.pos, min(b.pos) AS rival FROM p a "
    "JOIN p b ON a.r = b.r AND a.c = b.c AND a.d <> b.d GROUP BY 1, 2, 3, 4) "
    "SELECT c AS constructorId, d AS driverId, count(*) AS races, count(*) FILTER (pos < rival) AS ahead, "
    "count(*) FILTER (pos > rival) AS behind FROM v GROUP BY 1, 2"
)

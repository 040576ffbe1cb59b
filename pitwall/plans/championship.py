"""Championship tables recomputed from race results.

Results join their race (for the season and calendar order) and their
finishing status (to tell classified finishes).  Per-race figures are first
reduced to one row per (race, driver) or (race, team) -- a bounded group --
so the running season totals run as windows over small partitions, and
the data shuffled for them is a fraction of the results table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.cleaning import cleaned, cleaned_sql
from pitwall.plans.safety import is_classified


def scored_results(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Results with their season and classification; results with no race or season are dropped.

    The calendar grows with the results, so both are shuffled by race instead of
    sending the calendar through Spark's driver to every task.
    """
    seasons = races.where(F.col("races_year").isNotNull()).select("races_raceId", "races_year")
    statuses = status.select("statusId", "status")
    return (
        results.join(seasons.hint("merge"), F.col("res_raceId") == F.col("races_raceId"), "inner")
        .join(statuses, F.col("res_statusId") == F.col("statusId"), "left")
        .withColumn("classified", F.coalesce(is_classified(), F.lit(False)))
    )


def _flag(condition) -> F.Column:
    return F.max(F.when(condition, 1).otherwise(0))


def season_points(results: DataFrame, races: DataFrame, status: DataFrame, entity: str, alias: str) -> DataFrame:
    """Entries, points, wins and rank per season of each driver or team (``entity`` column)."""
    scored = scored_results(results, races, status)
    per_race = scored.groupBy(entity, "races_year", "races_raceId").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("res_points").alias("points"),
        _flag(F.col("classified") & (F.col("res_positionOrder") == 1)).alias("win"),
    )
    season = per_race.groupBy(F.col(entity).alias(alias), F.col("races_year").alias("season")).agg(
        F.sum("entries").alias("entries"),
        F.coalesce(F.sum("points"), F.lit(0.0)).cast("double").alias("points"),
        F.sum("win").cast("bigint").alias("wins"),
    )
    return season.join(season_ranks(season).hint("merge"), ["season", "points"], "inner").select(
        alias, "season", "entries", "points", "wins", "season_rank"
    )


def season_ranks(season: DataFrame) -> DataFrame:
    """Rank of every distinct points total in its season: 1 + entities with more points.

    Computed on a histogram of point totals per season (a size set by the
    points system, not by the number of drivers), so no task ever sorts a
    whole season of drivers; the ranks join back on (season, points).
    """
    histogram = season.groupBy("season", "points").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.partitionBy("season").orderBy(F.col("points").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (F.lit(1) + F.coalesce(F.sum("n").over(higher), F.lit(0))).cast("int")
    return histogram.select("season", "points", rank.alias("season_rank"))


def driver_season_points(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Points, wins and rank of every driver in every season."""
    return season_points(results, races, status, "res_driverId", "driverId")


def constructor_season_points(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Points, wins and rank of every team in every season."""
    return season_points(results, races, status, "res_constructorId", "constructorId")


def season_champions(points_table: DataFrame) -> DataFrame:
    """Every driver whose season points equal the season's best; ties list all.

    The best total per season is an aggregate, joined back on (season,
    points), so only the champions' rows meet it.
    """
    best = points_table.groupBy("season").agg(F.max("points").alias("points"))
    return points_table.join(best, ["season", "points"], "inner").select("season", "driverId", "points")


def race_winners(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Classified finishers in first place, one row per distinct (race, season, driver, team)."""
    scored = scored_results(results, races, status)
    return (
        scored.where(F.col("classified") & (F.col("res_positionOrder") == 1))
        .select(
            F.col("res_raceId").alias("raceId"),
            F.col("races_year").alias("season"),
            F.col("res_driverId").alias("driverId"),
            F.col("res_constructorId").alias("constructorId"),
        )
        .distinct()
    )


def _calendar(races: DataFrame) -> DataFrame:
    """One row per race id: its season and date (the smallest if rows disagree)."""
    return (
        races.groupBy("races_raceId")
        .agg(F.min("races_year").alias("season"), F.min("races_date").alias("race_date"))
        .where(F.col("season").isNotNull())
    )


def standings_recomputed(results: DataFrame, races: DataFrame, status: DataFrame, entity: str) -> DataFrame:
    """Championship standing of each driver or team after every race it entered.

    ``entity`` is the results column to rank (``res_driverId`` or
    ``res_constructorId``).  Points and wins accumulate over the season's
    races in calendar order (date text, then race id); position is the rank
    among the race's entrants by points, then wins.
    """
    statuses = status.select("statusId", "status")
    per_race = (
        results.join(statuses, F.col("res_statusId") == F.col("statusId"), "left")
        .withColumn("classified", F.coalesce(is_classified(), F.lit(False)))
        .groupBy("res_raceId", entity)
        .agg(
            F.sum(F.coalesce(F.col("res_points").cast("double"), F.lit(0.0))).alias("race_points"),
            _flag(F.col("classified") & (F.col("res_positionOrder") == 1)).alias("race_win"),
        )
        .join(_calendar(races), F.col("res_raceId") == F.col("races_raceId"), "inner")
    )
    to_date = (
        Window.partitionBy("season", entity)
        .orderBy("race_date", "res_raceId")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = per_race.select(
        F.col("res_raceId").alias("raceId"),
        F.col(entity),
        F.sum("race_points").over(to_date).alias("points"),
        F.sum("race_win").over(to_date).cast("bigint").alias("wins"),
    )
    in_race = Window.partitionBy("raceId").orderBy(F.col("points").desc(), F.col("wins").desc())
    return running.withColumn("position", F.rank().over(in_race))


def driver_standings_recomputed(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Driver standings after every race, recomputed from results."""
    out = standings_recomputed(results, races, status, "res_driverId")
    return out.select("raceId", F.col("res_driverId").alias("driverId"), "points", "wins", "position")


def constructor_standings_recomputed(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Team standings after every race, recomputed from results."""
    out = standings_recomputed(results, races, status, "res_constructorId")
    return out.select("raceId", F.col("res_constructorId").alias("constructorId"), "points", "wins", "position")


def standings_reconciliation(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Published driver standings that disagree with the recomputed ones, with the issue."""
    versions = (
        published.groupBy("drivSt_raceId", "drivSt_driverId", "drivSt_points", "drivSt_wins")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("drivSt_raceId").alias("raceId"), F.col("drivSt_driverId").alias("driverId"))
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.first("drivSt_points").alias("pub_points"),
            F.first("drivSt_wins").alias("pub_wins"),
        )
        .withColumn("published", F.lit(True))
    )
    rec = recomputed.select(
        "raceId", "driverId", F.col("points").alias("rec_points"), F.col("wins").alias("rec_wins"),
        F.lit(True).alias("recomputed"),
    )
    both = versions.join(rec, ["raceId", "driverId"], "full_outer")
    single = F.col("versions") == 1
    issue = (
        F.when(F.col("recomputed").isNull(), F.lit("missing_recomputed"))
        .when(F.col("published").isNull(), F.lit("missing_published"))
        .when(F.col("versions") >= 2, F.lit("ambiguous"))
        .when(
            F.col("pub_points").isNull()
            | F.col("rec_points").isNull()
            | (F.abs(F.col("pub_points").cast("double") - F.col("rec_points")) > 0.001),
            F.lit("points"),
        )
        .when(~F.col("pub_wins").cast("bigint").eqNullSafe(F.col("rec_wins")), F.lit("wins"))
    )
    return both.select(
        "raceId",
        "driverId",
        issue.alias("issue"),
        F.when(single, F.col("pub_points")).alias("published_points"),
        F.col("rec_points").alias("recomputed_points"),
    ).where(F.col("issue").isNotNull())


# Registered entry points over a source folder.

def _rrs(spark: SparkSession, source_dir: str):
    return (cleaned(spark, source_dir, "results"), cleaned(spark, source_dir, "races"), cleaned(spark, source_dir, "status"))


def driver_season_points_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season points, wins and rank per driver."""
    return driver_season_points(*_rrs(spark, source_dir))


def constructor_season_points_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season points, wins and rank per team."""
    return constructor_season_points(*_rrs(spark, source_dir))


def season_champions_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Champion(s) of every season."""
    return season_champions(driver_season_points(*_rrs(spark, source_dir)))


def race_winners_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winner of every race."""
    return race_winners(*_rrs(spark, source_dir))


def driver_standings_recomputed_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver standings after every race."""
    return driver_standings_recomputed(*_rrs(spark, source_dir))


def constructor_standings_recomputed_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team standings after every race."""
    return constructor_standings_recomputed(*_rrs(spark, source_dir))


def standings_reconciliation_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published driver standings that disagree with results."""
    return standings_reconciliation(
        cleaned(spark, source_dir, "driver_standings"), driver_standings_recomputed(*_rrs(spark, source_dir))
    )


# Reference SQL (DuckDB dialect) over the source tables.
_CLS = "(s.status = 'Finished' OR starts_with(s.status, '+'))"
_SCORED = (
    f"(SELECT r.*, ra.races_raceId, ra.races_year, s.status, coalesce({_CLS}, false) AS cls "
    f"FROM {cleaned_sql('results')} r JOIN {cleaned_sql('races')} ra ON ra.races_raceId = r.res_raceId "
    f"LEFT JOIN {cleaned_sql('status')} s ON s.statusId = r.res_statusId WHERE ra.races_year IS NOT NULL)"
)

def _season_points_sql(entity: str, alias: str) -> str:
    return (
        f"SELECT {entity} AS {alias}, races_year AS season, count(*) AS entries, "
        "CAST(coalesce(sum(res_points), 0) AS DOUBLE) AS points, "
        "count(DISTINCT races_raceId) FILTER (WHERE cls AND res_positionOrder = 1) AS wins, "
        "CAST(rank() OVER (PARTITION BY races_year ORDER BY coalesce(sum(res_points), 0) DESC) AS INTEGER) "
        f"AS season_rank FROM {_SCORED} j GROUP BY {entity}, races_year"
    )


DRIVER_SEASON_POINTS_SQL = _season_points_sql("res_driverId", "driverId")
CONSTRUCTOR_SEASON_POINTS_SQL = _season_points_sql("res_constructorId", "constructorId")

SEASON_CHAMPIONS_SQL = (
    f"SELECT season, driverId, points FROM ({DRIVER_SEASON_POINTS_SQL}) p "
    "WHERE points = (SELECT max(points) FROM (" + DRIVER_SEASON_POINTS_SQL + ") q WHERE q.season = p.season)"
)

RACE_WINNERS_SQL = (
    "SELECT DISTINCT res_raceId AS raceId, races_year AS season, res_driverId AS driverId, "
    f"res_constructorId AS constructorId FROM {_SCORED} j WHERE cls AND res_positionOrder = 1"
)


def _standings_sql(entity: str, alias: str) -> str:
    return (
        "WITH cal AS (SELECT races_raceId, min(races_year) AS season, min(races_date) AS race_date "
        f"FROM {cleaned_sql('races')} ra GROUP BY races_raceId HAVING min(races_year) IS NOT NULL), "
        f"pr AS (SELECT r.res_raceId, r.{entity}, sum(coalesce(CAST(r.res_points AS DOUBLE), 0)) AS race_points, "
        f"max(CASE WHEN coalesce({_CLS}, false) AND r.res_positionOrder = 1 THEN 1 ELSE 0 END) AS race_win "
        f"FROM {cleaned_sql('results')} r LEFT JOIN {cleaned_sql('status')} s ON s.statusId = r.res_statusId "
        f"GROUP BY r.res_raceId, r.{entity}), "
        "run AS (SELECT pr.res_raceId AS raceId, pr." + entity + f" AS {alias}, "
        f"sum(race_points) OVER (PARTITION BY season, pr.{entity} ORDER BY race_date, pr.res_raceId "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS points, "
        f"CAST(sum(race_win) OVER (PARTITION BY season, pr.{entity} ORDER BY race_date, pr.res_raceId "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS wins "
        "FROM pr JOIN cal ON cal.races_raceId = pr.res_raceId) "
        f"SELECT raceId, {alias}, points, wins, "
        "CAST(rank() OVER (PARTITION BY raceId ORDER BY points DESC, wins DESC) AS INTEGER) AS position FROM run"
    )


DRIVER_STANDINGS_RECOMPUTED_SQL = _standings_sql("res_driverId", "driverId")
CONSTRUCTOR_STANDINGS_RECOMPUTED_SQL = _standings_sql("res_constructorId", "constructorId")

STANDINGS_RECONCILIATION_SQL = (
    f"WITH pub AS (SELECT drivSt_raceId AS raceId, drivSt_driverId AS driverId, "
    "count(*) AS versions, min(drivSt_points) AS pub_points, min(drivSt_wins) AS pub_wins FROM "
    f"(SELECT DISTINCT drivSt_raceId, drivSt_driverId, drivSt_points, drivSt_wins FROM {cleaned_sql('driver_standings')} d) v "
    "GROUP BY drivSt_raceId, drivSt_driverId), "
    f"rec AS ({DRIVER_STANDINGS_RECOMPUTED_SQL}), "
    "j AS (SELECT coalesce(pub.raceId, rec.raceId) AS raceId, coalesce(pub.driverId, rec.driverId) AS driverId, "
    "pub.versions, pub.pub_points, pub.pub_wins, rec.points AS rec_points, rec.wins AS rec_wins, "
    "pub.raceId IS NOT NULL OR pub.versions IS NOT NULL AS has_pub, rec.position IS NOT NULL AS has_rec "
    "FROM pub FULL OUTER JOIN rec ON pub.raceId = rec.raceId AND pub.driverId = rec.driverId), "
    "k AS (SELECT *, CASE WHEN NOT has_rec THEN 'missing_recomputed' WHEN NOT has_pub THEN 'missing_published' "
    "WHEN versions >= 2 THEN 'ambiguous' "
    "WHEN pub_points IS NULL OR rec_points IS NULL OR abs(CAST(pub_points AS DOUBLE) - rec_points) > 0.001 "
    "THEN 'points' WHEN CAST(pub_wins AS BIGINT) IS DISTINCT FROM rec_wins THEN 'wins' END AS issue FROM j) "
    "SELECT raceId, driverId, issue, CASE WHEN versions = 1 THEN pub_points END AS published_points, "
    "rec_points AS recomputed_points FROM k WHERE issue IS NOT NULL"
)

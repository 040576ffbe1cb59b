"""Who the drivers are: versions of their rows over time, and one person under several ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from pitwall.operators.components import connected
from pitwall.plans.cleaning import cleaned, cleaned_sql
from pitwall.session import new_run_folder
from pitwall.sources.files import read_source

PERSONAL = ("forename", "surname", "dob", "nationality")


def driver_versions(changes: DataFrame) -> DataFrame:
    """Every version of each driver's row, with the dates from and to which it held.

    Of several changes on a day the last counts; changes that alter none of the
    personal columns open no version.  A driver's log is short, so the windows
    over it are small.
    """
    daily = (
        changes.groupBy("driverId", "changed")
        .agg(F.max_by(F.struct(*PERSONAL), "changeId").alias("person"))
        .withColumn("before", F.lag("person").over(Window.partitionBy("driverId").orderBy("changed")))
    )
    log = Window.partitionBy("driverId").orderBy("changed")
    return daily.where(~F.col("person").eqNullSafe(F.col("before"))).select(
        "driverId",
        F.row_number().over(log).alias("version"),
        "person.*",
        F.col("changed").alias("valid_from"),
        F.lead("changed").over(log).alias("valid_to"),
    )


def results_with_version(results: DataFrame, races: DataFrame, versions: DataFrame) -> DataFrame:
    """Each result with the version of its driver's row that held on race day.

    The first version also covers all earlier days.  Results without a race or
    whose driver has no versions have a null version.
    """
    days = races.groupBy("races_raceId").agg(F.min("races_date").alias("race_date"))
    periods = versions.select(
        F.col("driverId").alias("_driver"),
        "version",
        F.when(F.col("version") > 1, F.col("valid_from")).alias("_from"),
        F.col("valid_to").alias("_to"),
    )
    held = (
        (F.col("res_driverId") == F.col("_driver"))
        & F.col("race_date").isNotNull()
        & (F.col("_from").isNull() | (F.col("race_date") >= F.col("_from")))
        & (F.col("_to").isNull() | (F.col("race_date") < F.col("_to")))
    )
    dated = results.join(days, F.col("res_raceId") == F.col("races_raceId"), "left")
    return dated.join(periods, held, "left").select(*results.columns, "race_date", "version")


def driver_row_history(changes: DataFrame, results: DataFrame, races: DataFrame, path: str) -> DataFrame:
    """The versions with their number of results; results with versions are written to ``path``."""
    versions = driver_versions(changes)
    results_with_version(results, races, versions).write.mode("overwrite").parquet(path)
    counts = (
        changes.sparkSession.read.parquet(path)
        .where("version IS NOT NULL")
        .groupBy(F.col("res_driverId").cast("bigint").alias("driverId"), "version")
        .agg(F.count("*").alias("results"))
    )
    return versions.join(counts, ["driverId", "version"], "left").na.fill(0, ["results"])


# -- one person under several ids ------------------------------------------------

#: Share of the pieces of two names that both must have.
LEAST_SHARED = 0.7


def name_pieces(name: str) -> list[str]:
    """Pairs of neighbouring characters of each word, whatever its case, accents and place."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c)[0] != "M")
    words = (f"_{word}_" for word in plain.lower().split())
    return sorted({word[i : i + 2] for word in words for i in range(len(word) - 1)})


@F.pandas_udf(ArrayType(StringType()))
def _pieces(names: pd.Series) -> pd.Series:
    return names.map(name_pieces)


def similar_names(names: DataFrame, least: float = LEAST_SHARED) -> DataFrame:
    """Pairs (a, b), a before b, of different ``pieces`` that share at least ``least`` of all their pieces.

    Two such names have two pieces in common among the rarest few of each.
    So names meet under pairs of their rarest pieces, and only those that meet
    are compared.  A name that many people bear is one row here.
    """
    pieces = names.select("pieces", F.explode("pieces").alias("piece"))
    rarity = pieces.groupBy("piece").agg(F.count("*").alias("names"))
    # A name has few pieces, so its list is short.
    ordered = (
        pieces.join(rarity, "piece")
        .groupBy("pieces")
        .agg(F.array_sort(F.collect_list(F.struct("names", "piece"))).alias("rarest"))
    )
    size = F.size("rarest")
    few = F.slice(F.col("rarest.piece"), 1, F.least(size, size - F.ceil(size * F.lit(least) - 1e-9).cast("int") + 2))
    keyed = (
        ordered.select("pieces", few.alias("few"))
        .select("pieces", "few", F.posexplode("few").alias("at", "first"))
        .select("pieces", "first", F.explode(F.slice("few", F.col("at") + 2, F.size("few"))).alias("second"))
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    shared = F.size(F.array_intersect("a.pieces", "b.pieces"))
    either = F.size("a.pieces") + F.size("b.pieces") - shared
    return (
        a.join(b, ["first", "second"])
        .where((F.col("a.pieces") < F.col("b.pieces")) & (shared >= F.lit(least) * either - 1e-9))
        .select(F.col("a.pieces").alias("a"), F.col("b.pieces").alias("b"))
        .distinct()
    )


def driver_identity_links(changes: DataFrame, least: float = LEAST_SHARED) -> DataFrame:
    """Driver ids that belong to a person with several, and that person's smallest id.

    Rows match if their names are similar and their dates of birth equal or one
    of them unknown; matches link ids, also by way of others.
    """
    born = F.when(F.col("dob") != "\\N", F.col("dob"))
    bearers = (
        changes.select("driverId", F.concat_ws(" ", "forename", "surname").alias("name"), born.alias("born"))
        .distinct()
        .withColumn("pieces", _pieces("name"))
        .where(F.size("pieces") > 0)
    )
    # The first bearer of a name and date stands for all of them.
    people = bearers.groupBy("pieces", "born").agg(F.min("driverId").alias("id"))
    names = people.select("pieces").distinct()
    pairs = similar_names(names, least).unionByName(names.select(F.col("pieces").alias("a"), F.col("pieces").alias("b")))
    one = people.select(F.col("pieces").alias("a"), F.col("born").alias("born_a"), F.col("id").alias("one"))
    other = people.select(F.col("pieces").alias("b"), F.col("born").alias("born_b"), F.col("id").alias("other"))
    matches = (
        pairs.join(one, "a")
        .join(other, "b")
        .where("born_a = born_b OR born_a IS NULL OR born_b IS NULL")
        .select("one", "other")
    )
    own = bearers.alias("b").join(
        people.alias("p"), (F.col("b.pieces") == F.col("p.pieces")) & F.col("b.born").eqNullSafe(F.col("p.born"))
    )
    links = matches.unionByName(own.select(F.col("driverId").alias("one"), F.col("id").alias("other")))
    found = connected(links.where("one <> other").distinct(), "one", "other")
    sizes = found.groupBy("least").agg(F.count("*").alias("ids"))
    return found.join(sizes, "least").select(
        F.col("node").alias("driverId"), F.col("least").alias("personId"), "ids"
    )


# Registered entry points over a source folder.

def driver_row_history_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each driver's row and how many results fall under it."""
    return driver_row_history(
        read_source(spark, source_dir, "driver_changes"),
        cleaned(spark, source_dir, "results"),
        cleaned(spark, source_dir, "races"),
        f"{new_run_folder(spark, 'history')}/results_by_version",
    )


def driver_identity_links_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """People registered under several driver ids."""
    return driver_identity_links(read_source(spark, source_dir, "driver_changes"))


# Reference SQL (DuckDB dialect) over the source tables.
DRIVER_ROW_HISTORY_SQL = (
    "WITH c AS (SELECT DISTINCT * FROM driver_changes), "
    "d AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY driverId, changed ORDER BY changeId DESC) = 1), "
    "n AS (SELECT *, row(forename, surname, dob, nationality) AS p, "
    "lag(row(forename, surname, dob, nationality)) OVER (PARTITION BY driverId ORDER BY changed) AS q, "
    "row_number() OVER (PARTITION BY driverId ORDER BY changed) AS k FROM d), "
    "v AS (SELECT driverId, row_number() OVER w AS version, forename, surname, dob, nationality, "
    "changed AS valid_from, lead(changed) OVER w AS valid_to FROM n WHERE k = 1 OR p IS DISTINCT FROM q "
    "WINDOW w AS (PARTITION BY driverId ORDER BY changed)), "
    f"r AS (SELECT res_driverId, d FROM {cleaned_sql('results')} x "
    f"JOIN (SELECT races_raceId, min(races_date) AS d FROM {cleaned_sql('races')} y GROUP BY 1) ON races_raceId = res_raceId) "
    "SELECT driverId, version::INTEGER AS version, forename, surname, dob, nationality, valid_from, valid_to, "
    "(SELECT count(*) FROM r WHERE res_driverId = v.driverId AND (version = 1 OR d >= valid_from) "
    "AND (valid_to IS NULL OR d < valid_to)) AS results FROM v"
)

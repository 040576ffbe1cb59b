"""The refined data as a star schema: a fact table of results and five dimensions.

Joining the wide table to repeated dimension rows multiplies results, and
joining to missing ones loses them.  Here every dimension has each id once and
an unknown member, and every result points at exactly one row of each.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.cleaning import cleaned, cleaned_sql
from pitwall.session import new_run_folder
from pitwall.sources.files import parquet_scan, parquet_sink

UNKNOWN = -1

#: Dimension: its cleaned table and that table's id column.
DIMENSIONS = {
    "race": ("races", "races_raceId"),
    "driver": ("drivers", "driv_driverId"),
    "status": ("status", "statusId"),
    "circuit": ("circuits", "cir_circuitId"),
    "constructor": ("constructors", "const_constructorId"),
}


def dimension(table: DataFrame, id_column: str) -> DataFrame:
    """One whole row per id, the smallest where rows differ, and the unknown member."""
    rows = table.where(F.col(id_column) != UNKNOWN).groupBy(F.col(id_column).alias("_id"))
    members = rows.agg(F.min(F.struct(*table.columns)).alias("row")).select("row.*")
    unknown = table.sparkSession.range(0, 1, 1, 1).select(F.lit(UNKNOWN).alias(id_column))
    return members.unionByName(unknown, allowMissingColumns=True)


def result_facts(results: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """One row per result; ids that a dimension lacks point at its unknown member."""

    def ids(name: str, *more: str) -> DataFrame:
        return dimensions[name].select(F.col(DIMENSIONS[name][1]).alias(f"_{name}"), *more)

    facts = results.join(ids("race", "races_circuitId", "races_year"), F.col("res_raceId") == F.col("_race"), "left")
    for name, own in (
        ("driver", "res_driverId"),
        ("status", "res_statusId"),
        ("constructor", "res_constructorId"),
        ("circuit", "races_circuitId"),
    ):
        facts = facts.join(ids(name), F.col(own) == F.col(f"_{name}"), "left")
    return facts.select(
        F.col("res_resultId").alias("resultId"),
        *(
            F.coalesce(f"_{name}", F.lit(UNKNOWN)).alias(f"{name}Id")
            for name in ("race", "driver", "status", "circuit", "constructor")
        ),
        F.col("races_year").alias("season"),
        F.col("res_grid").alias("grid"),
        F.col("res_positionOrder").alias("positionOrder"),
        F.col("res_points").alias("points"),
        F.col("res_laps").alias("laps"),
    )


def require_single_members(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
    """Raise unless every id of the facts has exactly one row in its dimension."""

    def broken(name: str) -> DataFrame:
        members = dimensions[name].groupBy(F.col(DIMENSIONS[name][1]).alias("id")).agg(F.count("*").alias("members"))
        used = facts.select(F.col(f"{name}Id").alias("id")).distinct()
        wrong = used.join(members, "id", "left").where(F.coalesce("members", F.lit(0)) != 1)
        return wrong.select(F.lit(name).alias("dimension"), "id")

    found = reduce(DataFrame.union, map(broken, DIMENSIONS)).first()
    if found:
        raise ValueError(f"{found['dimension']} {found['id']} of the fact table has no single dimension row")


def build_star_schema(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write dimensions and facts below ``folder``, replacing older ones, and read the facts back.

    ``tables`` holds the cleaned tables by name.
    """
    spark, dimensions = tables["results"].sparkSession, {}
    for name, (table, id_column) in DIMENSIONS.items():
        parquet_sink(dimension(tables[table], id_column), f"{folder}/dim_{name}")
        dimensions[name] = parquet_scan(spark, f"{folder}/dim_{name}")
    parquet_sink(result_facts(tables["results"], dimensions), f"{folder}/fact_results")
    facts = parquet_scan(spark, f"{folder}/fact_results")
    require_single_members(facts, dimensions)
    return facts


def star_schema_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table of a star schema built from the source tables."""
    names = ["results", *(table for table, _ in DIMENSIONS.values())]
    return build_star_schema({t: cleaned(spark, source_dir, t) for t in names}, new_run_folder(spark, "star"))


# Reference SQL (DuckDB dialect) over the source tables.
def _member(name: str, own: str) -> str:
    table, id_column = DIMENSIONS[name]
    return f"CASE WHEN {own} IN (SELECT {id_column} FROM {cleaned_sql(table)} t WHERE {id_column} IS NOT NULL) THEN {own} ELSE -1 END"


RESULT_FACTS_SQL = (
    f"WITH ra AS (SELECT races_raceId, min(races_circuitId) AS circuit, min(races_year) AS season FROM {cleaned_sql('races')} x GROUP BY 1) "
    f"SELECT res_resultId AS resultId, {_member('race', 'res_raceId')} AS raceId, "
    f"{_member('driver', 'res_driverId')} AS driverId, {_member('status', 'res_statusId')} AS statusId, "
    f"{_member('circuit', 'ra.circuit')} AS circuitId, {_member('constructor', 'res_constructorId')} AS constructorId, "
    "ra.season, res_grid AS grid, res_positionOrder AS positionOrder, res_points AS points, res_laps AS laps "
    f"FROM {cleaned_sql('results')} r LEFT JOIN ra ON ra.races_raceId = r.res_raceId"
)

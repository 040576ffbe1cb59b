"""Profile of the raw tables: what every column holds and what cleaning would lose."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.casts import MISSING_MARKER, to_float, to_int
from pitwall.operators.specs import SOURCE_TABLES, SPECS, TableSpec
from pitwall.sources.files import read_source

_NUMBERS = {"int": to_int, "float": to_float}


def _cast_kinds(spec: TableSpec) -> dict[str, str]:
    """Raw column -> numeric cast of the cleaning job; a column also kept as text loses nothing."""
    kinds: dict[str, str] = {}
    for field in spec.fields:
        kinds.setdefault(field.raw, field.kind)
    return {raw: kind for raw, kind in kinds.items() if kind in _NUMBERS}


def column_values(table: str, raw: DataFrame) -> DataFrame:
    """table_name, column_name, cast, value and n (1) of every field, and a row with n = 0 per column.

    The latter keeps the columns of tables without rows.
    """
    kinds = _cast_kinds(SPECS[table])
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.lit(kinds.get(c)).cast("string").alias("cast"), value.alias("value"))
        for c in raw.columns
        for value in [F.col(f"`{c}`").cast("string")]
    ]
    names = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(kinds.get(c)).cast("string").alias("cast"),
            F.lit(None).cast("string").alias("value"),
        )
        for c in raw.columns
    ]

    def stacked(df: DataFrame, fields: list[Column], n: int) -> DataFrame:
        return df.select(F.explode(F.array(*fields)).alias("cell")).select(
            F.lit(table).alias("table_name"), "cell.*", F.lit(n).alias("n")
        )

    return stacked(raw, cells, 1).union(stacked(raw.sparkSession.range(0, 1, 1, 1), names, 0))


def raw_column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, missing markers, different values and lost values of every column.

    A value is lost if the cleaning job's numeric cast turns it into NULL;
    columns without such a cast have NULL there.  Equal values are counted
    first, on the tasks that read them, so a column with one frequent value
    costs no more than others, and each cast runs once per different value.
    """
    values = reduce(DataFrame.union, (column_values(t, raw) for t, raw in tables.items()))
    counts = values.groupBy("table_name", "column_name", "cast", "value").agg(F.sum("n").alias("n"))
    number = F.when(F.col("cast") == "int", to_int("value").isNotNull()).otherwise(to_float("value").isNotNull())
    is_marker = F.col("value") == MISSING_MARKER

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return counts.groupBy("table_name", "column_name", "cast").agg(
        F.sum("n").alias("rows"),
        total(F.col("value").isNull()).alias("nulls"),
        total(is_marker).alias("markers"),
        F.count("value").alias("distinct_values"),
        total(~is_marker & ~number).alias("_lost"),
    ).select(
        "table_name", "column_name", "rows", "nulls", "markers", "distinct_values",
        F.when(F.col("cast").isNotNull(), F.col("_lost")).alias("lost"),
    )


def raw_column_profile_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of all twelve source tables."""
    return raw_column_profile({t: read_source(spark, source_dir, t) for t in SOURCE_TABLES})

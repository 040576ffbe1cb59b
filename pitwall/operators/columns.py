"""Column and row building blocks: DataFrame in, DataFrame out, no actions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the named columns; a name the frame lacks is ignored."""
    return df.drop(*names)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position; a wrong count raises."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column by name."""
    return df.withColumnRenamed(old, new)


def derive_columns(df: DataFrame, mapping: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place, or append those with new names, in one projection."""
    return df.withColumns(dict(mapping))


def filter_threshold(df: DataFrame, column: str, bound) -> DataFrame:
    """Keep rows whose column is strictly above ``bound``; NULL fails the test."""
    return df.where(F.col(column) > F.lit(bound))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column, NULLs equal.

    Plans as a partial aggregate before the shuffle and a final one after it,
    so repeated rows collapse map-side however many copies a row has.
    """
    return df.distinct()


def preview_rows(df: DataFrame, order_by: Sequence[str] | None = None, n: int = 20) -> DataFrame:
    """A bounded, repeatable preview: the first ``n`` rows in a total order.

    Sorting by every column (ascending, NULLs first) makes the result
    independent of partitioning.  Spark plans ``orderBy().limit()`` as a
    top-k that keeps ``n`` rows per task, so no task holds the whole input.
    """
    columns = list(order_by) if order_by is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in columns]).limit(n)

"""DataFrame -> DataFrame operators: reshaping, lookups, cleaning specs."""

from pitwall.operators.columns import (
    derive_columns,
    distinct_rows,
    drop_columns,
    filter_threshold,
    preview_rows,
    rename_column,
    rename_positional,
)
from pitwall.operators.joins import left_join_chain, left_join_lookup
from pitwall.operators.specs import SOURCE_TABLES, SPECS, Field, TableSpec, clean_table

__all__ = [
    "SOURCE_TABLES",
    "SPECS",
    "Field",
    "TableSpec",
    "clean_table",
    "derive_columns",
    "distinct_rows",
    "drop_columns",
    "filter_threshold",
    "left_join_chain",
    "left_join_lookup",
    "preview_rows",
    "rename_column",
    "rename_positional",
]

"""Readers and writers: source folders, lake zones, JDBC, warehouse targets."""

from pitwall.sources.files import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    csv_scan,
    csv_sink,
    parquet_scan,
    parquet_sink,
    raw_path,
    read_source,
    sql_over_views,
    trusted_path,
)
from pitwall.sources.jdbc import (
    FolderDatabase,
    JdbcDatabase,
    JdbcTable,
    ParquetTable,
    jdbc_read,
    jdbc_sink,
)

__all__ = [
    "CSV_READ_OPTIONS",
    "CSV_WRITE_OPTIONS",
    "FolderDatabase",
    "JdbcDatabase",
    "JdbcTable",
    "ParquetTable",
    "csv_scan",
    "csv_sink",
    "jdbc_read",
    "jdbc_sink",
    "parquet_scan",
    "parquet_sink",
    "raw_path",
    "read_source",
    "sql_over_views",
    "trusted_path",
]

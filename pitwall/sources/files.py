"""File readers and writers for the source folder and the lake zones.

Zone layout under a lake root (all paths come from the caller):

* ``raw/dbo.<table>.csv``   -- CSV copies of the source tables, with a header;
* ``trusted/<table>_df``    -- cleaned Parquet tables;

The raw CSV format is lossless for text: values keep outer spaces, ``\\N``,
commas, quotes, line breaks and Unicode, and NULL stays distinct from the
empty string.  Quotes are escaped by doubling, so a backslash is an ordinary
character; NULL is written as an unquoted empty field and the empty string as
``""``.  Readers must therefore use :data:`CSV_READ_OPTIONS`; ``multiLine``
makes each CSV file one read split, and parallelism comes from the many part
files the writer produces.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}

# An unquoted empty field reads as this marker, which then becomes NULL; a
# quoted empty field reads as the empty string.
_NULL_FIELD = "\u0000null\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_FIELD,
    "emptyValue": "",
    "inferSchema": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One source table from a folder of ``<table>.parquet`` files."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


#: Rows that one task should hold in its aggregates, sorts and windows, and the most that it may.
TASK_ROWS, MOST_TASK_ROWS = 500_000, 4_000_000

#: For more partitions than these (Spark's default), a task that deals rows out first
#: gathers and sorts all rows of its file split in memory.
UNSORTED_PARTITIONS = 200


def partitions_for(rows: int, cores: int = 1) -> int:
    """Partitions that keep a task's rows few however large the table is, and all ``cores`` busy.

    Partitions that Spark sizes by their compressed bytes can hold many millions
    of rows of a narrow table.  Large tables get somewhat larger partitions as
    long as that spares the tasks that read them from sorting.
    """
    partitions = -(-rows // TASK_ROWS)
    if partitions > UNSORTED_PARTITIONS:
        partitions = max(UNSORTED_PARTITIONS, -(-rows // MOST_TASK_ROWS))
    return max(cores, partitions)


def dealt(raw: DataFrame, *keys: str) -> DataFrame:
    """A table read from files, dealt by ``keys`` into partitions of a bounded size.

    The rows are counted before, which reads no more than the files' footers.
    """
    return raw.repartition(partitions_for(raw.count(), raw.sparkSession.sparkContext.defaultParallelism), *keys)


def raw_path(lake_root: str, table: str) -> str:
    return f"{lake_root.rstrip('/')}/raw/dbo.{table}.csv"


def trusted_path(lake_root: str, table: str) -> str:
    return f"{lake_root.rstrip('/')}/trusted/{table}_df"


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """A raw CSV dataset with its header; every column is text."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


#: Largest size to aim at for a CSV file, and what a field of exported text takes about.
CSV_FILE_BYTES, CSV_FIELD_BYTES = 128 << 20, 8

#: Fewest rows worth a file of their own.
CSV_FILE_ROWS = 50_000


def rows_per_csv_file(columns: int, rows: int | None = None, cores: int = 1) -> int:
    """Bounded files keep the multi-line reader parallel, which has one split per file.

    A table of a known number of ``rows`` that would fill fewer files than there
    are ``cores`` is divided among them.
    """
    most = CSV_FILE_BYTES // (CSV_FIELD_BYTES * max(1, columns))
    return most if rows is None else min(most, max(CSV_FILE_ROWS, -(-rows // cores)))


def csv_sink(df: DataFrame, path: str) -> int:
    """Replace a CSV dataset in full; returns the data rows written.

    The count is observed during the write itself, so the data is not read
    twice.  Only files are asked for their rows before, which they keep in their
    footers; a database is not.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    rows = rows_per_csv_file(len(df.columns), df.count() if df.inputFiles() else None, cores)
    seen = Observation("csv_rows")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(
        **CSV_WRITE_OPTIONS, maxRecordsPerFile=rows
    ).csv(path)
    return int(seen.get["rows"])


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace a Parquet dataset in full; returns the rows written.

    A rerun writes the same rows again instead of adding to them.
    """
    seen = Observation("parquet_rows")
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(seen.get["rows"])


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset with its stored schema."""
    return spark.read.parquet(path)


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register frames under session names (replacing older ones) and run SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)

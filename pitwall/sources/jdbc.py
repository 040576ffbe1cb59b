"""Database sources and warehouse targets.

Two interchangeable kinds of each:

* JDBC, through Spark's own data source: a source table is read in parallel
  id ranges (``partitionColumn``/``lowerBound``/``upperBound``/
  ``numPartitions``), and a warehouse table is replaced with ``overwrite``
  and written over one connection per partition.  Credentials travel only in
  the properties, never in the URL.
* Folders of Parquet, for sources exported as files and for a warehouse kept
  in the lake.

Jobs take either kind, so the same job code runs against a database or files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_SECRET_KEYS = ("password", "pwd", "secret", "token")


def _check_url(url: str) -> None:
    lowered = url.lower()
    for key in _SECRET_KEYS:
        if f"{key}=" in lowered:
            raise ValueError("pass credentials in properties, not in the JDBC URL")


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table, split into id ranges when a column is given.

    Spark's range split puts ids below ``lower`` (and NULL ids) in the first
    range and ids above ``upper`` in the last, so bounds only shape the
    parallelism and every row is read exactly once.
    """
    _check_url(url)
    if column is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=dict(properties),
    )


def jdbc_sink(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batchsize: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Replace a warehouse table with a DataFrame; each partition writes over its own connection."""
    _check_url(url)
    props = dict(properties)
    props.setdefault("batchsize", str(batchsize))
    if num_partitions is not None:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode="overwrite", properties=props)


@dataclass(frozen=True)
class JdbcDatabase:
    """A source database reached over JDBC.

    A table read by an id column without bounds is split evenly between the
    smallest and largest id, which the database is asked for.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    num_partitions: int = 16

    def read(self, spark: SparkSession, table: str, column=None, lower=None, upper=None, num_partitions=None):
        if column is not None and lower is None:
            lower, upper = self.lookup(spark, f"SELECT min({column}) AS low, max({column}) AS high FROM {table}").first()
            if lower is None:  # no rows, so nothing to split
                column = None
            num_partitions = num_partitions or self.num_partitions
        return jdbc_read(spark, self.url, table, self.properties, column, lower, upper, num_partitions)

    def lookup(self, spark: SparkSession, query: str) -> DataFrame:
        """Run a query inside the database, such as one that lists its tables."""
        _check_url(self.url)
        return spark.read.format("jdbc").options(url=self.url, query=query, **self.properties).load()


@dataclass(frozen=True)
class FolderDatabase:
    """Source tables exported as ``<root>/<table>.parquet``.

    Range options are accepted for interface parity and ignored: Parquet
    splits by row groups, which already reads in parallel.  File names are in
    lower case, however a table is asked for.  ``tables`` names the exported
    tables, which any lookup then lists.
    """

    root: str
    tables: tuple[str, ...] = ()

    def lookup(self, spark: SparkSession, query: str) -> DataFrame:
        return spark.createDataFrame([(t,) for t in self.tables], "table_name string")

    def read(self, spark: SparkSession, table: str, column=None, lower=None, upper=None, num_partitions=None):
        return spark.read.parquet(f"{self.root.rstrip('/')}/{table.lower()}.parquet")


@dataclass(frozen=True)
class JdbcTable:
    """A warehouse table reached over JDBC."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)

    def replace(self, df: DataFrame) -> None:
        jdbc_sink(df, self.url, self.table, self.properties)

    def read(self, spark: SparkSession) -> DataFrame:
        return jdbc_read(spark, self.url, self.table, self.properties)


@dataclass(frozen=True)
class ParquetTable:
    """A warehouse table kept as a Parquet dataset."""

    path: str

    def replace(self, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

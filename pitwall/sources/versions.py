"""Tables that are changed while others read them.

Rows lie in hash buckets, each at its own version.  A change writes the buckets
it touches under a new version and then records them in one small ledger file.
Readers see only what the ledger lists, so they always find whole tables, and a
stop at any moment leaves the state before the change in force.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LEDGER_SCHEMA = "table string, bucket int, version int, batch bigint"


class VersionedTables:
    """The tables under one folder; all that one commit lists changes at once."""

    def __init__(self, spark: SparkSession, root: str, buckets: int):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/ledger")
        except AnalysisException:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def ledger(self) -> list[Row]:
        """The latest version and batch of every bucket; as many rows as there are buckets."""
        return self._commits().groupBy("table", "bucket").agg(F.max("version").alias("version"), F.max("batch").alias("batch")).collect()

    def commits(self, table: str) -> list[Row]:
        """Every bucket that any commit has put in force."""
        return self._commits().where(F.col("table") == table).collect()

    def commit(self, version: int, batch: int, written: Iterable[tuple[str, int]]) -> None:
        """Put (table, bucket) pairs of ``version`` in force."""
        rows = [(table, bucket, version, batch) for table, bucket in written]
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")

    def touched(self, rows: DataFrame, *keys: str) -> set[int]:
        """The buckets that ``rows`` belong to."""
        return {row[0] for row in rows.select(self._bucket(*keys)).distinct().collect()}

    def _bucket(self, *keys: str) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def path(self, table: str, version: int, bucket: int) -> str:
        return f"{self.root}/{table}/version={version}/bucket={bucket}"

    def read(self, ledger: list[Row], table: str, schema: str, buckets: set[int] | None = None) -> DataFrame:
        """The latest version of all buckets, or of those given."""
        paths = [
            self.path(table, row["version"], row["bucket"])
            for row in ledger
            if row["table"] == table and (buckets is None or row["bucket"] in buckets)
        ]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, table: str, version: int, *keys: str) -> list[tuple[str, int]]:
        """Write whole buckets as ``version``, not yet in force; returns what to commit."""
        path = f"{self.root}/{table}/version={version}"
        rows.withColumn("bucket", self._bucket(*keys)).hint("rebalance", "bucket").write.mode("overwrite").partitionBy(
            "bucket"
        ).parquet(path)
        written = self.spark.read.schema("bucket int").parquet(path).distinct().collect()
        return [(table, row["bucket"]) for row in written]


def next_version(ledger: list[Row]) -> int:
    return 1 + max((row["version"] for row in ledger), default=0)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a version's folder; only for versions that the calling job wrote itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

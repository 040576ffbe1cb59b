"""Crash counts of drivers and circuits, kept current from the log of changed results.

A folder holds the current results, the counts and what each batch changed, in
hash buckets.  A batch reads and rewrites only the buckets it touches and puts
all of them in force at once, so a stop at any moment leaves the state before the
batch, and the batch can be run again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.safety import CRASH_STATUSES, is_in
from pitwall.session import new_run_folder
from pitwall.sources.files import read_source
from pitwall.sources.versions import VersionedTables, next_version

BUCKETS = 16

RESULT_SCHEMA = "resultId bigint, changeId bigint, op string, raceId bigint, driverId bigint, statusId bigint"
COUNT_SCHEMA = "subject string, id bigint, entries bigint, crashes bigint"


class CrashCounts:
    """The counts kept in a folder, over fixed races and finishing statuses."""

    def __init__(
        self,
        root: str,
        races: DataFrame,
        status: DataFrame,
        crash_statuses: Sequence[str] = CRASH_STATUSES,
        buckets: int = BUCKETS,
    ):
        self.spark, self.root = races.sparkSession, root.rstrip("/")
        self.tables = VersionedTables(self.spark, self.root, buckets)
        self.circuits = races.groupBy("raceId").agg(F.min("circuitId").alias("circuitId"))
        self.crashes = status.where(is_in("status", crash_statuses)).select("statusId", F.lit(1).alias("crash")).distinct()

    def _counted(self, results: DataFrame, sign: int) -> DataFrame:
        """What each existing result adds to the counts of its driver and its circuit."""
        known = (
            results.where("op IS DISTINCT FROM 'delete'")
            .join(self.circuits, "raceId", "left")
            .join(self.crashes, "statusId", "left")
        )
        subjects = F.explode(F.expr("map('driver', driverId, 'circuit', circuitId)")).alias("subject", "id")
        return known.select(subjects, F.lit(sign).alias("entries"), (sign * F.coalesce("crash", F.lit(0))).alias("crashes"))

    def apply(self, batch: int, changes: DataFrame) -> None:
        """Take in one delivered batch of changes.

        Of each result the change with the largest id counts, whenever it is
        delivered, so repeated rows and batches alter nothing.
        """
        ledger = self.tables.ledger()
        version = next_version(ledger)
        columns = RESULT_SCHEMA.replace(",", "").split()[::2]
        newest = lambda rows: rows.groupBy("resultId").agg(
            F.max_by(F.struct(*columns[1:]), "changeId").alias("change")
        ).select("resultId", "change.*")
        delivered = newest(changes.select(*columns))
        touched = self.tables.touched(delivered, "resultId")
        before = self.tables.read(ledger, "results", RESULT_SCHEMA, touched)
        # Both sides of a changed result, the old one taken off the counts.
        replaced = before.alias("b").join(delivered.alias("d"), "resultId").where("d.changeId > b.changeId")
        new = delivered.join(before.select("resultId", F.col("changeId").alias("known")), "resultId", "left").where(
            "known IS NULL OR changeId > known"
        )
        differences = (
            self._counted(replaced.select("b.*"), -1)
            .unionByName(self._counted(new.select(*columns), 1))
            .where("id IS NOT NULL")
            .groupBy("subject", "id")
            .agg(F.sum("entries").alias("entries"), F.sum("crashes").alias("crashes"))
            .where("entries <> 0 OR crashes <> 0")
        )
        written = self.tables.write(newest(before.unionByName(delivered)), "results", version, "resultId")

        differences.write.mode("overwrite").parquet(f"{self.root}/differences/version={version}")
        differences = self.spark.read.schema(COUNT_SCHEMA).parquet(f"{self.root}/differences/version={version}")
        touched = self.tables.touched(differences, "subject", "id")
        counts = (
            self.tables.read(ledger, "counts", COUNT_SCHEMA, touched)
            .withColumn("changed", F.lit(False))
            .unionByName(differences.withColumn("changed", F.lit(True)))
            .groupBy("subject", "id")
            .agg(F.sum("entries").alias("entries"), F.sum("crashes").alias("crashes"), F.bool_or("changed").alias("changed"))
        )
        written += self.tables.write(counts, "counts", version, "subject", "id")
        self.tables.commit(version, batch, written)

    def current(self) -> DataFrame:
        """subject, id, entries and crashes after all batches so far."""
        return self.tables.read(self.tables.ledger(), "counts", COUNT_SCHEMA)

    def history(self) -> DataFrame:
        """The counts that each batch changed, as they were after it."""
        written = self.tables.commits("counts")
        if not written:
            return self.spark.createDataFrame([], f"batch bigint, {COUNT_SCHEMA}")
        paths = [self.tables.path("counts", row["version"], row["bucket"]) for row in written]
        batches = self.spark.createDataFrame(sorted({(row["version"], row["batch"]) for row in written}), "version int, batch bigint")
        return (
            self.spark.read.schema(f"{COUNT_SCHEMA}, changed boolean, version int, bucket int")
            .option("basePath", f"{self.root}/counts")
            .parquet(*paths)
            .where("changed")
            .join(batches, "version")
            .select("batch", "subject", "id", "entries", "crashes")
        )


def maintained_crash_counts(counts: CrashCounts, batches: Iterable[tuple[int, DataFrame]]) -> DataFrame:
    """Take in batches in order; return what each changed."""
    for batch, changes in batches:
        counts.apply(batch, changes)
    return counts.history()


def maintained_crash_counts_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash counts after each delivered batch of the log of results, where they changed."""
    log = read_source(spark, source_dir, "result_changes")
    counts = CrashCounts(
        new_run_folder(spark, "crash-counts"), read_source(spark, source_dir, "races"), read_source(spark, source_dir, "status")
    )
    numbers = [row[0] for row in log.select("batch").distinct().orderBy("batch").collect()]
    return maintained_crash_counts(counts, ((n, log.where(F.col("batch") == n)) for n in numbers))


# Reference SQL (DuckDB dialect) over the source tables: a full recount after every batch.
MAINTAINED_CRASH_COUNTS_SQL = (
    "WITH b AS (SELECT DISTINCT batch FROM result_changes), "
    "l AS (SELECT b.batch, c.* EXCLUDE (batch) FROM b JOIN (SELECT DISTINCT * FROM result_changes) c ON c.batch <= b.batch "
    "QUALIFY row_number() OVER (PARTITION BY b.batch, resultId ORDER BY changeId DESC) = 1), "
    "e AS (SELECT l.batch, l.driverId, r.circuitId, "
    "(l.statusId IN (SELECT statusId FROM status WHERE status IN ('Accident', 'Collision')))::INT AS crash "
    "FROM l LEFT JOIN (SELECT raceId, min(circuitId) AS circuitId FROM races GROUP BY 1) r USING (raceId) WHERE op <> 'delete'), "
    "s AS (SELECT batch, 'driver' AS subject, driverId AS id, crash FROM e "
    "UNION ALL SELECT batch, 'circuit', circuitId, crash FROM e WHERE circuitId IS NOT NULL), "
    "k AS (SELECT batch, subject, id, count(*) AS entries, sum(crash) AS crashes FROM s GROUP BY ALL), "
    "f AS (SELECT b.batch, i.subject, i.id, coalesce(entries, 0) AS entries, coalesce(crashes, 0) AS crashes "
    "FROM b CROSS JOIN (SELECT DISTINCT subject, id FROM s) i "
    "LEFT JOIN k ON k.batch = b.batch AND k.subject = i.subject AND k.id = i.id), "
    "p AS (SELECT *, coalesce(lag(entries) OVER w, 0) AS e0, coalesce(lag(crashes) OVER w, 0) AS c0 FROM f "
    "WINDOW w AS (PARTITION BY subject, id ORDER BY batch)) "
    "SELECT batch, subject, id, entries::BIGINT AS entries, crashes::BIGINT AS crashes FROM p WHERE entries <> e0 OR crashes <> c0"
)

"""Structured Streaming jobs over the lap and result feeds.

Feeds are folders that receive new files over time; a stream picks up each
new file once.  Every job keeps its progress and state in a checkpoint folder,
so a stopped job restarts where it left off:

* ``lap_ingest`` cleans lap rows and appends each distinct row once to the
  trusted lap table.  A micro-batch is compared with the rows that the table
  already holds of its races, so a repeat is dropped however late it arrives
  and no row is dropped for lateness.  The table is the only memory of what has
  been seen: a micro-batch that runs again after a stop finds its own rows there
  and adds the missing ones.
* ``race_positions`` keeps, per car and race, the latest completed lap and the
  position on it, as a running aggregate.
* ``circuit_crash_counts`` deduplicates result rows, joins them to static race,
  status and circuit tables, and keeps running entries and crashes per
  circuit.

The running-aggregate jobs publish what each micro-batch changed as a new
version of the hash buckets it falls in.  Read their tables with ``published``:
it finds a whole table at any moment, also during a micro-batch.  Their state
holds one row per car or circuit, not per lap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.specs import LAP_TIMES, RESULTS, spec_projection
from pitwall.plans.safety import CRASH_STATUSES, is_in
from pitwall.sources.files import partitions_for
from pitwall.sources.versions import VersionedTables, next_version, remove_own


def read_feed(spark: SparkSession, folder: str, file_glob: str, schema) -> DataFrame:
    """A stream over the Parquet files under ``folder`` (subfolders included) matching ``file_glob``."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


#: Buckets of a published table, and versions of each that stay for readers.
BUCKETS = 8
KEPT_VERSIONS = 3

POSITIONS = "raceId int, driverId int, last_lap int, position int"
CIRCUIT_CRASHES = "races_circuitId int, cir_name string, entries bigint, crashes bigint"


def _publish(path: str, checkpoint: str, schema: str, keys: Sequence[str]):
    """Merges the changed rows of each micro-batch into the table at ``path``.

    The table belongs to its checkpoint: a job that starts anew with another
    checkpoint folder replaces the table with its first micro-batch.
    """
    name = f"feed-{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}"
    own: dict[int, list[str]] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        tables = VersionedTables(batch.sparkSession, path, BUCKETS)
        ledger = tables.ledger()
        if any(row["table"] == name and row["batch"] >= batch_id for row in ledger):
            return  # published before the job stopped
        changed = batch.persist()
        version, touched = next_version(ledger), tables.touched(changed, *keys)
        before = tables.read(ledger, name, schema, touched)
        both = before.withColumn("newer", F.lit(0)).unionByName(changed.withColumn("newer", F.lit(1)))
        values = F.struct(*(c for c in changed.columns if c not in keys))
        merged = both.groupBy(*keys).agg(F.max_by(values, "newer").alias("now")).select(*keys, "now.*")
        written = tables.write(merged.select(*changed.columns), name, version, *keys)
        changed.unpersist()
        if written:
            tables.commit(version, batch_id, written)
            for _, bucket in written:
                own.setdefault(bucket, []).append(tables.path(name, version, bucket))
                if len(own[bucket]) > KEPT_VERSIONS:
                    remove_own(batch.sparkSession, own[bucket].pop(0))

    return write


def published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The whole table at ``path`` as of the last finished micro-batch."""
    tables = VersionedTables(spark, path, BUCKETS)
    ledger = tables.ledger()
    name = max(ledger, key=lambda row: row["version"])["table"] if ledger else ""
    return tables.read(ledger, name, schema)


def append_new_laps(laps: DataFrame, table_path: str) -> None:
    """Append the distinct cleaned laps that the table does not hold yet.

    Rows are stored by race, so that only the parts of the table with the races
    of the batch are read.
    """
    spark, race = laps.sparkSession, F.col("lapt_raceId")
    seen = laps.agg(F.count("*").alias("rows"), F.min(race).alias("first"), F.max(race).alias("last")).first()
    new = laps.repartition(partitions_for(seen["rows"]), race).distinct()
    try:
        held = spark.read.schema(laps.schema).parquet(table_path)
    except AnalysisException:
        held = None  # the first batch
    if held is not None:
        held = held.where(race.isNull() | race.between(seen["first"], seen["last"])).alias("held")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in laps.columns]
        new = new.alias("new").join(held.hint("merge"), same, "left_anti")
    new.sortWithinPartitions("lapt_raceId").write.mode("append").parquet(table_path)


def lap_ingest(laps: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean lap rows from a stream and append each distinct row once to ``table_path``."""
    cleaned = laps.select(*spec_projection(laps, LAP_TIMES))
    writer = (
        cleaned.writeStream.outputMode("append")
        .foreachBatch(lambda batch, _: append_new_laps(batch, table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def race_positions(laps: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest lap and running position of every car in every race.

    ``max(struct(lap, -position))`` picks the largest lap and, on that lap,
    the smallest non-NULL position (NULL only when the lap has none).
    """
    cleaned = laps.select(*spec_projection(laps, LAP_TIMES)).where(F.col("lapt_lap").isNotNull())
    latest = F.max(F.struct(F.col("lapt_lap"), (-F.col("lapt_position").cast("bigint")).alias("neg_position")))
    state = cleaned.groupBy(F.col("lapt_raceId").alias("raceId"), F.col("lapt_driverId").alias("driverId")).agg(
        latest.alias("last")
    )
    out = state.select(
        "raceId",
        "driverId",
        F.col("last.lapt_lap").alias("last_lap"),
        (-F.col("last.neg_position")).cast("int").alias("position"),
    )
    writer = (
        out.writeStream.outputMode("update")
        .foreachBatch(_publish(table_path, checkpoint, POSITIONS, ["raceId", "driverId"]))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def circuit_crash_counts(
    results: DataFrame,
    races: DataFrame,
    status: DataFrame,
    circuits: DataFrame,
    table_path: str,
    checkpoint: str,
    crash_statuses: Sequence[str] = CRASH_STATUSES,
    available_now: bool = True,
) -> StreamingQuery:
    """Running entries and crashes per circuit over a stream of raw results.

    ``races``, ``status`` and ``circuits`` are static trusted tables.
    """
    cleaned = results.select(*spec_projection(results, RESULTS)).dropDuplicates()
    joined = (
        cleaned.join(races, F.col("res_raceId") == F.col("races_raceId"), "inner")
        .join(status.select("statusId", "status"), F.col("res_statusId") == F.col("statusId"), "left")
        .join(circuits.select("cir_circuitId", "cir_name"), F.col("races_circuitId") == F.col("cir_circuitId"), "left")
    )
    counts = joined.groupBy("races_circuitId", "cir_name").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(is_in("status", crash_statuses)).alias("crashes")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_publish(table_path, checkpoint, CIRCUIT_CRASHES, ["races_circuitId", "cir_name"]))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

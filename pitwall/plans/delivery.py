"""Late deliveries: rows that arrive after rows of later races.

A feed should deliver a race's rows before the rows of races held after it.
A row is late when some row delivered before it (earlier in file order)
belongs to a race with a later date.  Delivery order is the file path, shorter
paths first so that numbered files keep their order, and the row's position.

The prefix maximum over delivery order is computed as a parallel scan: rows
are cut into chunks of consecutive file positions, each chunk keeps a running
maximum of its own rows, and the maxima of earlier chunks of the file and of
earlier files are carried forward.  No task holds more than one chunk of rows.
All tables are scanned together, and every join is a sorted one: tables that
look small on disk are not sent to every task by way of Spark's driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.cleaning import cleaned
from pitwall.plans.quality import id_value
from pitwall.sources.files import read_source

# Source tables whose rows belong to one race each.
RACE_TABLES = (
    "results", "sprint_results", "qualifying", "lap_times", "pit_stops", "driver_standings", "constructor_standings",
)


def delivered_rows(raw: DataFrame, table: str = "") -> DataFrame:
    """The race of every row of a Parquet-backed raw table, with the row's file and position."""
    return raw.select(
        F.lit(table).alias("table_name"),
        id_value(raw, "raceId").alias("raceId"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("pos"),
    )


def late_deliveries(delivered: DataFrame, races: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """Delivered rows with their season and whether they arrived late in their table.

    Rows are cut into chunks of ``chunk_rows`` consecutive positions of one
    file.  Each chunk keeps a running maximum of its own rows (a window over
    one chunk), and the maxima of all earlier chunks and files come from a
    table with one row per chunk.  Chunks follow from the data alone, so the result does
    not depend on partitioning.  Rows whose race is unknown or undated are
    left out.
    """
    calendar = races.groupBy(F.col("races_raceId").alias("raceId")).agg(
        F.min("races_date").alias("race_date"), F.min("races_year").alias("season")
    )
    rows = (
        delivered.join(calendar.hint("merge"), "raceId", "inner")
        .where(F.col("race_date").isNotNull())
        .withColumn("chunk", F.floor(F.col("pos") / F.lit(chunk_rows)))
    )
    of_file, of_chunk = ["table_name", "file"], ["table_name", "file", "chunk"]
    earlier = Window.partitionBy(*of_chunk).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("seen", F.max("race_date").over(earlier))
    chunk_max = rows.groupBy(*of_chunk).agg(F.max("race_date").alias("chunk_max"))
    # Only one value per file is carried from file to file; the rest stays within files.
    by_file = Window.partitionBy("table_name").orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = chunk_max.groupBy(*of_file).agg(F.max("chunk_max").alias("file_max"))
    earlier_files = files.select(*of_file, F.max("file_max").over(by_file).alias("files_before"))
    by_chunk = Window.partitionBy(*of_file).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        chunk_max.withColumn("chunks_before", F.max("chunk_max").over(by_chunk))
        .join(earlier_files.hint("merge"), of_file)
        .select(*of_chunk, F.greatest("chunks_before", "files_before").alias("prior"))
    )
    before = F.greatest(F.col("seen"), F.col("prior"))
    return scanned.join(prior.hint("merge"), of_chunk, "inner").select(
        "table_name", "raceId", "season", "file", "pos",
        F.coalesce(F.col("race_date") < before, F.lit(False)).alias("late"),
    )


def late_rows(raw: DataFrame, races: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """Rows of one Parquet-backed raw table with their season and whether they arrived late."""
    return late_deliveries(delivered_rows(raw), races, chunk_rows).drop("table_name")


def late_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and late rows per race table and season, in each table's own delivery order."""
    delivered = reduce(DataFrame.unionByName, (delivered_rows(read_source(spark, source_dir, t), t) for t in RACE_TABLES))
    return (
        late_deliveries(delivered, cleaned(spark, source_dir, "races"))
        .groupBy("table_name", "season")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows"))
    )

"""Load patterns for the trusted results table: batch appends, upserts, season partitions.

All three keep every write restartable:

* ``incremental_results_load`` appends each delivered batch into its own
  ``batch=<id>`` partitions (under hash buckets of resultId) with dynamic
  partition overwrite, leaving out rows already present in other batches of
  the same buckets, and records finished batches in a ledger.  Rerunning a
  batch after a stop rewrites only its own partitions with the same rows, so
  nothing is lost or doubled.
* ``merge_results`` keeps the last delivered version of every resultId.  The
  table is bucketed by resultId; a merge rewrites only the buckets its batch
  touches, as a new version committed to a manifest afterwards, so a merge
  never overwrites its own input and a stop leaves the old versions in force.
* ``write_season_partitioned`` writes results partitioned by season and
  replaces only the seasons it is given.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from pitwall.operators.specs import RESULTS, clean_table, spec_projection
from pitwall.plans.cleaning import CLEAN_RESULTS_SQL, cleaned, cleaned_sql
from pitwall.session import new_run_folder
from pitwall.sources.files import read_source

RESULT_COLUMNS = RESULTS.output_columns


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _bucket(buckets: int) -> Column:
    """A stable hash bucket of resultId (NULL ids share one bucket)."""
    return F.pmod(F.xxhash64(F.col("res_resultId")), F.lit(buckets)).cast("int")


# -- incremental batch appends ----------------------------------------------

def finished_batches(spark: SparkSession, root: str) -> set[str]:
    ledger = _read_or_none(spark, f"{root}/_ledger")
    if ledger is None:
        return set()
    return {r["batch"] for r in ledger.select("batch").distinct().collect()}


LOAD_BUCKETS = 64


def _empty_results(spark: SparkSession) -> DataFrame:
    """An empty trusted results table with its exact schema."""
    empty_raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in RESULTS.raw_columns))
    return clean_table(empty_raw, RESULTS)


def _table_schema(spark: SparkSession):
    return _empty_results(spark).schema.add("bucket", IntegerType()).add("batch", StringType())


def _read_table(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_table_schema(spark)).parquet(f"{root}/results_df")
    except AnalysisException:
        return None


def append_batch(spark: SparkSession, root: str, batch_id: str, raw: DataFrame, buckets: int = LOAD_BUCKETS) -> None:
    """Clean one delivered batch and append the rows the table does not hold yet.

    The table is partitioned by (bucket of resultId, batch).  Equal rows share
    a resultId and so a bucket, so the batch is compared only with the buckets
    it touches, read by partition pruning, not with the whole table.  The
    batch's own partitions are replaced (dynamic partition overwrite), so a
    rerun after a stop rewrites the same rows.
    """
    rows = clean_table(raw, RESULTS).withColumn("bucket", _bucket(buckets))
    touched = [r[0] for r in rows.select("bucket").distinct().collect()]
    current = _read_table(spark, root)
    if current is not None and touched:
        others = current.where(F.col("bucket").isin(touched) & (F.col("batch") != F.lit(batch_id)))
        rows = rows.subtract(others.drop("batch"))
    (
        rows.withColumn("batch", F.lit(batch_id))
        .hint("rebalance", F.col("bucket"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "batch")
        .parquet(f"{root}/results_df")
    )
    spark.createDataFrame([(batch_id,)], "batch string").write.mode("overwrite").parquet(
        f"{root}/_ledger/batch_id={quote(batch_id, safe='')}"
    )


def incremental_results_load(spark: SparkSession, root: str, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Append batches in delivery order, skipping batches the ledger lists; return the table."""
    done = finished_batches(spark, root)
    for batch_id, raw in batches:
        if batch_id in done:
            continue
        append_batch(spark, root, batch_id, raw)
        done.add(batch_id)
    return trusted_results(spark, root)


def trusted_results(spark: SparkSession, root: str) -> DataFrame:
    """The appended trusted results, without the partition columns."""
    current = _read_table(spark, root)
    if current is None:
        return _empty_results(spark)
    return current.select(*RESULT_COLUMNS)


def incremental_results_load_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the results table into a fresh trusted zone, in batches as delivered.

    The first batch is delivered twice, as after a sender's retry.
    """
    root = new_run_folder(spark, "trusted")
    batches = [(str(n), raw) for n, raw in enumerate(delivered_batches(read_source(spark, source_dir, "results")))]
    return incremental_results_load(spark, root, [*batches, ("retry", batches[0][1])])


# -- upserts by resultId -------------------------------------------------------

def file_order(df: DataFrame) -> Column:
    """Delivery order of a Parquet-backed frame: file, then row position in the file.

    Shorter names come first, so that part 99999 is before part 100000.
    """
    path = F.col("_metadata.file_path")
    return F.struct(F.length(path), path, F.col("_metadata.row_index"))


def delivered_batches(df: DataFrame, count: int = 3) -> list[DataFrame]:
    """A Parquet-backed frame cut into ``count`` batches of like size, in delivery order.

    Each has the column ``delivered``, a row's place in that order.
    """
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = placed.groupBy("_file").agg((F.max("_row") + 1).alias("rows"))
    # One row per file.
    before = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = files.select(
        "_file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_before"), F.sum("rows").over(whole).alias("_all")
    )
    ordered = placed.join(offsets, "_file").withColumn("delivered", F.col("_before") + F.col("_row"))
    batch = F.floor(F.col("delivered") * count / F.col("_all"))
    return [ordered.where(batch == n).select(*df.columns, "delivered") for n in range(count)]


UPSERT_BUCKETS = 64


def _manifest(spark: SparkSession, root: str) -> dict[int, int]:
    """Latest committed version of every bucket: {bucket: commit}."""
    ledger = _read_or_none(spark, f"{root}/_manifest")
    if ledger is None:
        return {}
    latest = ledger.groupBy("bucket").agg(F.max("commit").alias("commit")).collect()
    return {r["bucket"]: r["commit"] for r in latest}


def _bucket_paths(root: str, manifest: dict[int, int], buckets=None) -> list[str]:
    chosen = manifest if buckets is None else {b: manifest[b] for b in buckets if b in manifest}
    return [f"{root}/v{c:08d}/bucket={b}" for b, c in sorted(chosen.items())]


def upserted_results(spark: SparkSession, root: str) -> DataFrame | None:
    """The upserted table: every bucket at its latest committed version, with the delivery column."""
    paths = _bucket_paths(root, _manifest(spark, root))
    return spark.read.parquet(*paths) if paths else None


def merge_results(
    spark: SparkSession,
    root: str,
    batch: int,
    raw: DataFrame,
    order: str | None = None,
    buckets: int = UPSERT_BUCKETS,
) -> DataFrame:
    """Merge one delivered batch into the table by resultId; the latest delivery wins.

    ``batch`` is the batch's place in the delivery sequence and ``order`` names
    a column of ``raw`` holding the row order inside it (file position by
    default).  Both are stored with each row, so merging an old batch again
    changes nothing.

    The table is split into ``buckets`` by a hash of resultId.  A merge reads
    and rewrites only the buckets its batch touches: it writes them as the
    next version, then commits (bucket, version) rows to a small manifest, so
    a stop before the commit leaves the previous versions in force and a merge
    never overwrites what it reads.  The newest row of each id is picked with
    ``max_by`` in one aggregation, which pre-aggregates map-side.
    """
    delivery = F.struct(
        F.lit(batch).alias("batch"), (F.col(order) if order is not None else file_order(raw)).alias("row")
    )
    delivered = raw.select(*spec_projection(raw, RESULTS), delivery.alias("_delivery")).where(
        F.col("res_resultId").isNotNull()
    )
    touched = [r[0] for r in delivered.select(_bucket(buckets)).distinct().collect()]
    manifest = _manifest(spark, root)
    paths = _bucket_paths(root, manifest, touched)
    both = delivered if not paths else spark.read.parquet(*paths).unionByName(delivered)
    others = [c for c in RESULT_COLUMNS if c != "res_resultId"]
    latest = both.groupBy("res_resultId").agg(F.max_by(F.struct(*others, "_delivery"), "_delivery").alias("v"))
    merged = latest.select("res_resultId", "v.*").select(*RESULT_COLUMNS, "_delivery")
    nxt = max(manifest.values(), default=-1) + 1
    bucketed = merged.withColumn("bucket", _bucket(buckets)).hint("rebalance", F.col("bucket"))
    bucketed.write.mode("overwrite").partitionBy("bucket").parquet(
        f"{root}/v{nxt:08d}"
    )
    spark.createDataFrame([(b, nxt) for b in touched], "bucket int, commit int").write.mode("append").parquet(
        f"{root}/_manifest"
    )
    return upserted_results(spark, root).select(*RESULT_COLUMNS)


def results_corrections_upsert_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the results table, batch by batch as delivered, into a fresh table by resultId."""
    root = new_run_folder(spark, "upsert")
    for number, raw in enumerate(delivered_batches(read_source(spark, source_dir, "results"))):
        table = merge_results(spark, root, number, raw, order="delivered")
    return table


# -- season partitions -----------------------------------------------------------

def results_with_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Trusted results with the season of their race (NULL when no race matches)."""
    seasons = races.select("races_raceId", F.col("races_year").alias("season"))
    joined = results.join(seasons, F.col("res_raceId") == F.col("races_raceId"), "left")
    return joined.select(*RESULT_COLUMNS, "season")


def write_season_partitioned(df: DataFrame, path: str, seasons: Iterable[int | None] | None = None) -> None:
    """Write results partitioned by season; with ``seasons``, replace only those partitions.

    A requested season without rows is left empty, and a full write leaves no
    season of the table before.
    """
    if seasons is None:
        df.hint("rebalance", F.col("season")).write.mode("overwrite").partitionBy("season").parquet(path)
        return
    wanted = set(seasons)
    chosen = F.col("season").isin([s for s in wanted if s is not None])
    rows = df.where(chosen | F.col("season").isNull() if None in wanted else chosen)
    present = {r[0] for r in rows.select("season").distinct().collect()}
    (
        rows.hint("rebalance", F.col("season"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("season")
        .parquet(path)
    )
    for season in wanted - present:
        folder = "__HIVE_DEFAULT_PARTITION__" if season is None else season
        df.drop("season").limit(0).write.mode("overwrite").parquet(f"{path}/season={folder}")


def read_season_partitioned(spark: SparkSession, path: str, season: int | None = None) -> DataFrame:
    """Read the dataset back; with ``season``, only that partition is scanned."""
    df = spark.read.parquet(path)
    if season is not None:
        df = df.where(F.col("season") == F.lit(season))
    return df.select(*RESULT_COLUMNS, F.col("season").cast("int").alias("season"))


def season_partitioned_results_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write cleaned results partitioned by season to a fresh folder and read them back."""
    path = f"{new_run_folder(spark, 'seasons')}/results_by_season"
    write_season_partitioned(
        results_with_season(cleaned(spark, source_dir, "results"), cleaned(spark, source_dir, "races")), path
    )
    return read_season_partitioned(spark, path)


# Reference SQL (DuckDB dialect) over the source tables.
INCREMENTAL_RESULTS_LOAD_SQL = CLEAN_RESULTS_SQL
SEASON_PARTITIONED_RESULTS_SQL = (
    f"SELECT r.*, ra.races_year AS season FROM {cleaned_sql('results')} r "
    f"LEFT JOIN (SELECT races_raceId, races_year FROM {cleaned_sql('races')} x) ra ON ra.races_raceId = r.res_raceId"
)

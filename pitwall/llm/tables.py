"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pitwall.session import new_run_folder


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/labels.parquet")


def low_hash(rows: Column, most: int) -> Column:
    """Whether a doc_id's hash is so low that, of ``rows`` rows, few more than ``most`` are below it."""
    return (F.xxhash64("doc_id") / 2.0**64 + 0.5) * rows <= 2 * most + 100


def training_ids(rows: DataFrame, most: int, kind: Column) -> DataFrame:
    """doc_ids of ``most`` rows at most of each kind: those with the lowest hashes.

    The number of rows of a kind tells below which hash enough of them lie, so
    that few rows are compared however many there are.  There must be few
    kinds; the result is small enough to broadcast.
    """
    hashed = rows.select("doc_id", kind.alias("kind"), F.xxhash64("doc_id").alias("hash"))
    counts = hashed.groupBy("kind").agg(F.count("*").alias("rows"))
    order = Window.partitionBy("kind").orderBy("hash", "doc_id")
    return (
        hashed.join(F.broadcast(counts), "kind")
        .where(low_hash(F.col("rows"), most))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= most)
        .select("doc_id")
        .distinct()
    )


def kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

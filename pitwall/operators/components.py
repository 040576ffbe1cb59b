"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import new_run_folder


def connected(links: DataFrame, one: str, other: str) -> DataFrame:
    """``node`` and ``least``, the least node that it reaches, of every linked node.

    Each round gives every node the least label among its neighbours and then
    the label of that label, so long chains shorten quickly.  Labels are written
    to the shared checkpoint folder after each round, which keeps plans short
    and survives lost executors.
    """
    spark = links.sparkSession

    def stored(df: DataFrame, label: str) -> DataFrame:
        path = new_run_folder(spark, label)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    both = stored(
        links.select(F.col(one).alias("node"), F.col(other).alias("near"))
        .unionByName(links.select(F.col(other).alias("node"), F.col(one).alias("near")))
        .distinct(),
        "links",
    )
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("least")), "labels")
    while True:
        heard = both.join(labels.withColumnRenamed("node", "near"), "near").groupBy("node").agg(F.min("least").alias("heard"))
        nearer = labels.join(heard, "node").select("node", F.col("least").alias("old"), F.least("least", "heard").alias("via"))
        jumped = nearer.join(labels.select(F.col("node").alias("via"), F.col("least").alias("next")), "via").select(
            "node", F.least("via", "next").alias("least"), "old"
        )
        now = stored(jumped, "labels")
        labels = now.select("node", "least")
        if now.where("least <> old").isEmpty():
            return labels

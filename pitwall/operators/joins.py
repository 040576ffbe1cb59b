"""Fact-to-dimension lookups.

No join here carries a broadcast hint.  Spark broadcasts a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` -- from file
statistics at planning time, and again from the real shuffle output under
adaptive execution -- and otherwise plans a sort-merge join whose skewed
partitions adaptive execution splits.  A dimension that outgrows the limit
therefore still joins correctly, by the shuffle path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Left outer equi-join of a fact to a dimension on one key.

    NULL keys never match; a repeated dimension key repeats the fact row.
    Column names of the two sides must not collide.
    """
    return fact.join(dim, F.col(fact_key) == F.col(dim_key), "left")


def left_join_chain(fact: DataFrame, hops: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Apply lookups in order; a later hop may key on a column an earlier hop added."""
    out = fact
    for dim, left_key, dim_key in hops:
        out = left_join_lookup(out, dim, left_key, dim_key)
    return out

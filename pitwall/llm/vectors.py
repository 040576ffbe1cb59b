"""Vectors of whole numbers out of embeddings, and their way into numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/embeddings.parquet")


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))


def whole_numbers(vector: str, scale: int, limit: int) -> Column:
    """floor(scale * component) of each component, held between ``-limit`` and ``limit``."""
    bound = F.lit(float(limit))
    return F.transform(
        vector, lambda c: F.floor(F.greatest(-bound, F.least(bound, c.cast("double") * scale))).cast("bigint")
    )


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """A list column of vectors with ``size`` components each, one row a vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)

"""Text normalisation for comparing names as people read them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _normalise(value: str) -> str:
    return " ".join(unicodedata.normalize("NFC", value).split()).casefold()


@F.pandas_udf(StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, trim, collapse inner white space, case-fold; NULL stays NULL.

    Spark has no built-in Unicode normalisation or full case folding, so this
    small helper runs on Arrow batches inside the tasks.
    """
    return names.map(_normalise, na_action="ignore")

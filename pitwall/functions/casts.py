"""Tolerant casts from exported text to numbers.

The source database exports every value as text, with ``\\N`` marking a
missing value.  The cleaning jobs turn text into numbers with forgiving rules
that never raise, whatever the session's ANSI setting:

* integers: outer white space is ignored; an optional sign, digits and an
  optional fraction give the integer part (``" 7 "`` -> 7, ``"1.5"`` -> 1,
  ``"-1.9"`` -> -1); anything else (``\\N``, ``n/a``, ``1e3``) or a value
  outside 32 bits gives NULL.
* floats: a trimmed decimal or exponent number becomes a 32-bit float; any
  other text, including ``NaN`` and ``inf``, gives NULL.

All work stays in JVM-side expressions, so whole-stage code generation covers
it.  Columns that already arrive as numbers (ids in the source tables) take a
plain checked cast, so the source table and its CSV copy clean identically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# The export's marker for a missing value: a backslash followed by N.
MISSING_MARKER = "\\N"

# Integer text: optional sign and digits (group 1), then an optional fraction.
INT_TEXT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# Float text: a decimal or exponent number (group 1), white space around it.
FLOAT_TEXT = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str, dtype: DataType | None = None) -> Column:
    """32-bit integer under the tolerant integer rule; NULL when it fails."""
    c = _col(c)
    if isinstance(dtype, NumericType):
        return c.try_cast("int")
    if dtype is not None and not isinstance(dtype, StringType):
        c = c.cast("string")
    return F.regexp_extract(c, INT_TEXT, 1).try_cast("int")


def to_float(c: Column | str, dtype: DataType | None = None) -> Column:
    """32-bit float under the tolerant float rule; NULL when it fails."""
    c = _col(c)
    if isinstance(dtype, NumericType):
        return c.try_cast("float")
    if dtype is not None and not isinstance(dtype, StringType):
        c = c.cast("string")
    return F.regexp_extract(c, FLOAT_TEXT, 1).try_cast("float")


def to_text(c: Column | str, dtype: DataType | None = None) -> Column:
    """The value as text; numbers become plain decimal text."""
    c = _col(c)
    if dtype is None or isinstance(dtype, StringType):
        return c
    return c.cast("string")


def fill_marker(c: Column | str, dtype: DataType | None = None, fill: str = "-1") -> Column:
    """Replace a value equal to the missing marker with ``fill``; keep the rest.

    The fill stays text so the column keeps its string type; NULL stays NULL.
    """
    c = to_text(c, dtype)
    return F.when(c == F.lit(MISSING_MARKER), F.lit(fill)).otherwise(c)

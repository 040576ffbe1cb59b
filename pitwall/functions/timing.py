"""Parse the racing time texts into milliseconds with JVM-side expressions.

Each parser runs one regular expression that both validates the text and
extracts its trimmed core; the parts are then cut out with plain string
functions, which costs far less per row than a regex per part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lap and qualifying times: minutes ':' two-digit seconds '.' three digits.
LAP_TIME_TEXT = r"^\s*(\d+:\d{2}\.\d{3})\s*$"

# Pit-stop durations: seconds '.' three digits, or minutes ':' two-digit seconds '.' three digits.
DURATION_TEXT = r"^\s*((?:\d+:\d{2}|\d+)\.\d{3})\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _to_ms(core: Column, minutes: Column, seconds: Column) -> Column:
    millis = F.substring_index(core, ".", -1)
    # Damaged text can hold more digits than fit; its time is NULL.
    whole = F.try_add(
        F.try_multiply(minutes.try_cast("bigint"), F.lit(60000)), F.try_multiply(seconds.try_cast("bigint"), F.lit(1000))
    )
    total = F.try_add(whole, millis.try_cast("bigint"))
    return F.when(core != F.lit(""), total)


def lap_ms(c: Column | str) -> Column:
    """``m:ss.mmm`` lap-time text as bigint milliseconds; NULL for other text."""
    core = F.regexp_extract(_col(c), LAP_TIME_TEXT, 1)
    seconds = F.substring_index(F.substring_index(core, ".", 1), ":", -1)
    return _to_ms(core, F.substring_index(core, ":", 1), seconds)


def duration_ms(c: Column | str) -> Column:
    """Pit-stop duration text (``S.mmm`` or ``M:SS.mmm``) as bigint milliseconds."""
    core = F.regexp_extract(_col(c), DURATION_TEXT, 1)
    has_minutes = F.instr(core, ":") > 0
    minutes = F.when(has_minutes, F.substring_index(core, ":", 1)).otherwise(F.lit("0"))
    seconds = F.substring_index(F.substring_index(core, ".", 1), ":", -1)
    return _to_ms(core, minutes, seconds)

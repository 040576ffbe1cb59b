"""Column expressions used by the cleaning specs and the analyses."""

from pitwall.functions.casts import (
    MISSING_MARKER,
    fill_marker,
    to_float,
    to_int,
    to_text,
)
from pitwall.functions.text import normalise_name
from pitwall.functions.timing import duration_ms, lap_ms

__all__ = [
    "MISSING_MARKER",
    "duration_ms",
    "fill_marker",
    "lap_ms",
    "normalise_name",
    "to_float",
    "to_int",
    "to_text",
]

"""Column expressions: timestamp parsing and price coercion, all JVM-side."""

from barkeep.functions.prices import is_numeric_text, nan_to_null, price_from_text
from barkeep.functions.timestamps import (
    canonical_text,
    is_iso_datetime,
    iso_datetime,
    mixed_datetime,
    month_first_datetime,
    offset_minutes,
    strip_offset,
    utc_from_offset,
    whole_seconds,
)

__all__ = [
    "canonical_text",
    "is_iso_datetime",
    "is_numeric_text",
    "iso_datetime",
    "mixed_datetime",
    "month_first_datetime",
    "nan_to_null",
    "offset_minutes",
    "price_from_text",
    "strip_offset",
    "utc_from_offset",
    "whole_seconds",
]

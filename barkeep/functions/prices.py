"""Price coercion.

Vendors send prices as text (JSON series) or doubles (frames). Spark keeps
NaN and NULL apart while the stored table treats both as "missing", so every
price passes through :func:`nan_to_null` on the way in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other double, infinities included, is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def is_numeric_text(c: Column) -> Column:
    """True when the text is a number (``NaN`` counts as numeric)."""
    return number_from_text(c).isNotNull()


# Decimal text, or a word that stands for a missing or infinite price.
NUMBER = r"(?i)^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|[+-]?inf(inity)?|nan)\s*$"


def number_from_text(c: Column) -> Column:
    """Text to double, NULL when it is no decimal number: neither ``1.5d`` nor ``0x1p3`` is one."""
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def price_from_text(c: Column) -> Column:
    """Numeric text to double; absent, null, non-numeric text and NaN give NULL."""
    return nan_to_null(number_from_text(c))

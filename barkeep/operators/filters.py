"""Row filters for incomplete bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def present(c: str) -> Column:
    """Not NULL and, for doubles, not NaN (infinities count as present)."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) if c != "DateTime" else col.isNotNull()


def drop_missing_close(df: DataFrame) -> DataFrame:
    """Keep rows that have a Close; everything else (missing times, Open, High, Low) stays."""
    return df.where(present("Close"))


def drop_incomplete_bars(df: DataFrame) -> DataFrame:
    """Keep rows with DateTime, Open and Close; High and Low may be missing."""
    return df.where(present("DateTime") & present("Open") & present("Close"))


def missing_fields(fields: tuple[str, ...] = ("DateTime", "Open", "Close")) -> Column:
    """Comma-separated names of the absent fields, in the given order ('' if none)."""
    return F.concat_ws(",", *[F.when(~present(f), F.lit(f)) for f in fields])

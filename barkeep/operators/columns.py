"""Column-level transforms over bar DataFrames, composable with ``DataFrame.transform``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.functions.prices import nan_to_null, number_from_text, price_from_text
from barkeep.functions.timestamps import canonical_text, iso_datetime, strip_offset
from barkeep.schema import BAR_COLUMNS, PRICES


def _value(v: str | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def tag_provenance(df: DataFrame, instrument: str | Column, timeframe: str | Column, source: str | Column) -> DataFrame:
    """Set Instrument, TimeFrame and Source from literals or columns (e.g. catalog columns)."""
    return df.withColumns(
        {"Instrument": _value(instrument), "TimeFrame": _value(timeframe), "Source": _value(source)}
    )


def project_bars(df: DataFrame) -> DataFrame:
    """Exactly the eight stored columns, in stored order."""
    return df.select(*BAR_COLUMNS)


def coerce_prices(df: DataFrame) -> DataFrame:
    """Price text to double; bad text, absent values and NaN become NULL."""
    return df.withColumns({p: price_from_text(F.col(p).cast("string")) for p in PRICES if p in df.columns})


def enforce_bar_types(df: DataFrame) -> DataFrame:
    """Strict types: prices must be numeric text (bad text fails the job), names are strings.

    The text ``NaN`` is a missing price.
    """

    def price(name: str) -> Column:
        text = F.col(name).cast("string")
        bad = F.raise_error(F.concat(F.lit(f"{name} is not a price: "), text)).cast("double")
        return nan_to_null(F.coalesce(number_from_text(text), F.when(text.isNotNull(), bad)))

    typed = {p: price(p) for p in PRICES if p in df.columns}
    typed.update({c: F.col(c).cast("string") for c in ("Instrument", "TimeFrame") if c in df.columns})
    return df.withColumns(typed)


def parse_timestamps(df: DataFrame, errors: str = "raise", column: str = "DateTime", keep_fraction: bool = True) -> DataFrame:
    """Parse ISO date-time text; ``coerce`` turns other text into NULL, ``raise`` fails the job."""
    text = F.col(column).cast("string")
    parsed = iso_datetime(text, keep_fraction=keep_fraction)
    if errors == "raise":
        bad = text.isNotNull() & parsed.isNull()
        parsed = F.when(bad, F.raise_error(F.concat(F.lit(f"unparseable {column}: "), text)).cast("timestamp_ntz")).otherwise(parsed)
    elif errors != "coerce":
        raise ValueError("errors must be 'raise' or 'coerce'")
    return df.withColumn(column, parsed)


def strip_timezone(df: DataFrame, column: str = "DateTime") -> DataFrame:
    """Drop a trailing zone offset from time text, keeping the wall-clock time."""
    return df.withColumn(column, strip_offset(F.col(column).cast("string")))


def canonical_timestamps(df: DataFrame, column: str = "DateTime") -> DataFrame:
    """Render time text as ``YYYY-MM-DD HH:MM:SS`` (fraction dropped), NULL when not ISO."""
    return df.withColumn(column, canonical_text(F.col(column).cast("string")))

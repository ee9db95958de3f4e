"""Landed OHLC frames (one row per bar).

Frames come flat (``Open, High, ...`` columns, any letter case), with
``(field, ticker)`` columns stored as ``field`` structs keyed by ticker, or
grouped by ticker (a ``ticker`` struct of fields). The time column is text
with a zone offset; the offset is dropped and the wall-clock time kept.
Extra vendor columns (adjusted close, volume) are projected away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.functions.prices import nan_to_null
from barkeep.functions.timestamps import strip_offset
from barkeep.schema import PRICES

# Vendor field names and the canonical names they map to.
CANONICAL_NAMES = {"datetime": "DateTime", "open": "Open", "high": "High", "low": "Low", "close": "Close"}


def standardize_names(df: DataFrame) -> DataFrame:
    """Rename lower-case vendor fields to the canonical names; absent names are ignored."""
    present = {c for c in df.columns}
    renames = {k: v for k, v in CANONICAL_NAMES.items() if k in present and v not in present}
    return df.withColumnsRenamed(renames) if renames else df


def flatten_quote_columns(df: DataFrame, ticker: str | None = None) -> DataFrame:
    """Reduce ``(field, ticker)`` struct columns to plain ``field`` columns.

    A price column that is a struct is replaced by its ticker's member, or by its
    only member when no ticker is given. A frame without the ticker, or with
    several members and no ticker to choose by, is an error. Flat frames pass through.
    """
    out = []
    for f in df.schema.fields:
        if f.name in PRICES and isinstance(f.dataType, T.StructType):
            names = [m.name for m in f.dataType.fields]
            member = names[0] if ticker is None and len(names) == 1 else ticker
            if member not in names:
                raise ValueError(f"{f.name} holds the tickers {names}, not {ticker}")
            out.append(F.col(f.name).getField(member).alias(f.name))
        else:
            out.append(F.col(f"`{f.name}`"))
    return df.select(*out)


def select_ticker_block(df: DataFrame, ticker: str, block: str | None = None) -> DataFrame:
    """Take price fields from a ticker-first block column.

    ``block`` names the struct column holding the ticker's fields (by default
    the column named after the ticker). A NULL block gives NULL prices. When
    no such column exists the frame is treated as field-first (see
    :func:`flatten_quote_columns`).
    """
    name = block or ticker
    if name not in df.columns:
        return flatten_quote_columns(df, ticker)
    blk = F.col(f"`{name}`")
    return df.withColumns({p: blk.getField(p) for p in PRICES}).drop(name)


def frame_prices(df: DataFrame) -> list[Column]:
    """The four canonical prices with NaN turned into NULL."""
    return [nan_to_null(F.col(p)).alias(p) for p in PRICES]


def read_quote_frames(frames: DataFrame, keep_fraction: bool = True) -> DataFrame:
    """Canonical price columns and a wall-clock DateTime for flat frames.

    Keeps ``fetch_seq``, ``pos``, ``run_id``, ``ticker`` and ``timeframe``;
    AdjClose and Volume are dropped. No price filter is applied.
    """
    frames = flatten_quote_columns(standardize_names(frames))
    return frames.select(
        "fetch_seq", "pos", "run_id", "ticker", "timeframe",
        strip_offset("ts", keep_fraction=keep_fraction).alias("DateTime"),
        *frame_prices(frames),
    )


def flatten_quote_blocks(blocks: DataFrame, block: str = "fields", keep_fraction: bool = True) -> DataFrame:
    """Canonical prices from ticker-grouped backfill frames (all ``1h``).

    Prices come from the ticker's block struct; a NULL block gives NULL for
    all four and NaN becomes NULL. ``timeframe`` is ``1h``.
    """
    flat = select_ticker_block(blocks, ticker=block, block=block)
    return flat.select(
        "fetch_seq", "pos", "run_id", "ticker", F.lit("1h").alias("timeframe"),
        strip_offset("ts", keep_fraction=keep_fraction).alias("DateTime"),
        *frame_prices(flat),
    )

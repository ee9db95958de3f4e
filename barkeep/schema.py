"""Bar schema, key and vendor names shared by every module."""

from pyspark.sql import types as T

# The eight stored columns, in stored order.
BAR_COLUMNS = ["DateTime", "Open", "High", "Low", "Close", "Instrument", "TimeFrame", "Source"]
PRICES = ["Open", "High", "Low", "Close"]

# A bar's identity and the table's sort order. Source is not part of it, so
# one vendor's bar can replace another's.
KEY = ["Instrument", "TimeFrame", "DateTime"]
SERIES = ["Instrument", "TimeFrame"]

# Vendor names as they appear in the catalog and in the Source column.
SERIES_VENDOR = "TwelveData"
FRAME_VENDOR = "yfinance"

HOURLY = "1h"
WEEKLY = "1wk"

# Run kinds in fetch_runs.
SEED = "seed"
HOURLY_RUN = "hourly"
BACKFILL_RUN = "backfill"

BAR_SCHEMA = T.StructType(
    [
        T.StructField("DateTime", T.TimestampNTZType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Instrument", T.StringType()),
        T.StructField("TimeFrame", T.StringType()),
        T.StructField("Source", T.StringType()),
    ]
)

# Columns of the normalized log of landed bars (before any filter or dedupe).
LANDED_COLUMNS = [
    "run_id", "run_kind", "layout", "fetch_seq", "pos",
    "DateTime", "Open", "High", "Low", "Close", "Instrument", "TimeFrame", "Source",
]

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_kind", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("fetch_seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        *BAR_SCHEMA.fields,
    ]
)

"""barkeep: a PySpark engine that keeps a history of market price bars.

It normalizes landed vendor responses (JSON series and OHLC frames) into one
bar schema, maps vendor tickers to canonical instruments, filters malformed
and incomplete bars, and keeps the stored bar table current through a seed
load, last-write-wins merges, backfill repairs and Structured Streaming.
Everything runs as DataFrame plans; nothing passes bars through the Spark driver.
"""

from barkeep.schema import BAR_COLUMNS, KEY, SERIES

__all__ = ["BAR_COLUMNS", "KEY", "SERIES"]

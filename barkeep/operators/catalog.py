"""Symbol catalog joins.

The catalog (``feeds``) has one row per admitted instrument, timeframe and
vendor. It grows with the number of instruments, not with the bar volume,
and Spark broadcasts it only while its size in bytes is below the session's
``spark.sql.autoBroadcastJoinThreshold``; beyond that the joins are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.schema import FRAME_VENDOR, SERIES_VENDOR


def catalog(feeds: DataFrame) -> DataFrame:
    """Catalog columns in canonical names: feed_id, Instrument, TimeFrame, Source, ticker."""
    return feeds.select(
        "feed_id",
        F.col("instrument").alias("Instrument"),
        F.col("timeframe").alias("TimeFrame"),
        F.col("source").alias("Source"),
        "ticker",
    )


def landed_responses(series_payloads: DataFrame, quote_frames: DataFrame, quote_blocks: DataFrame) -> DataFrame:
    """One row per landed response: fetch_seq, run_id, Source, ticker, timeframe, landed_at.

    A response is a series payload (vendor TwelveData) or a distinct
    ``fetch_seq`` of the frame tables (vendor yfinance; blocks are ``1h``).
    Distinct frame responses are found with a grouped aggregate, which is
    combined map-side, so a response with many bars adds little shuffle.
    """
    series = series_payloads.select(
        "fetch_seq", "run_id", F.lit(SERIES_VENDOR).alias("Source"), "ticker", "timeframe", "landed_at"
    )
    frames = quote_frames.groupBy("fetch_seq").agg(
        F.first("run_id").alias("run_id"), F.first("ticker").alias("ticker"),
        F.first("timeframe").alias("timeframe"), F.first("landed_at").alias("landed_at"),
    )
    blocks = quote_blocks.groupBy("fetch_seq").agg(
        F.first("run_id").alias("run_id"), F.first("ticker").alias("ticker"),
        F.lit("1h").alias("timeframe"), F.first("landed_at").alias("landed_at"),
    )
    frame_side = frames.unionByName(blocks).select(
        "fetch_seq", "run_id", F.lit(FRAME_VENDOR).alias("Source"), "ticker", "timeframe", "landed_at"
    )
    return series.unionByName(frame_side)


def resolve_symbols(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Map each response's vendor ticker to its canonical instrument(s).

    Matching is exact on (Source, ticker); the catalog timeframe is not
    checked, and a ticker serving two timeframes gives one row per
    instrument. Unlisted tickers are dropped.
    """
    symbols = catalog(feeds).select("Source", "ticker", "Instrument").distinct()
    return responses.join(symbols, ["Source", "ticker"], "inner")


def route_feeds(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Admit responses whose (Source, ticker, timeframe) is a catalog row.

    Adds feed_id, Instrument and TimeFrame from the catalog row. There is no
    fallback to another vendor.
    """
    routes = catalog(feeds).withColumnRenamed("TimeFrame", "timeframe")
    routed = responses.join(routes, ["Source", "ticker", "timeframe"], "inner")
    return routed.withColumnRenamed("timeframe", "TimeFrame")


def unrouted_tickers(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Landed (Source, ticker, timeframe) combinations that no catalog row admits."""
    routes = catalog(feeds).select("Source", "ticker", F.col("TimeFrame").alias("timeframe"))
    listed = routes.select("Source", "ticker").distinct().withColumn("listed", F.lit(True))
    missing = responses.join(routes, ["Source", "ticker", "timeframe"], "left_anti")
    agg = missing.groupBy("Source", "ticker", "timeframe").agg(
        F.count("*").alias("responses"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return agg.join(listed, ["Source", "ticker"], "left").select(
        "Source", "ticker", "timeframe", "responses", "first_landed", "last_landed",
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )

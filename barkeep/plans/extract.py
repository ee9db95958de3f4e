"""Bars from landed responses, under the rules of each run kind.

Every landed response is first routed through the catalog: a series response
needs a TwelveData row with its ticker at its timeframe, a frame row a
yfinance row at its timeframe, and a block row a yfinance ``1h`` row.
Routing happens on response rows, before any body is parsed, so unrouted
responses cost nothing downstream. Runs are attached with a join on
``run_id`` against the (small, size-checked) run table.

Run kinds differ (seed, hourly, backfill):

* seed: series responses under whole-response rules (fraction kept), frames
  at ``1h`` and ``1wk``; rows without Close are dropped per feed.
* hourly: series responses under prefix rules and ``1h`` frames, both with
  fractions of a second cut; no Close filter here.
* backfill: series responses under prefix rules and ticker-grouped blocks,
  fractions kept; block rows without Close are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.functions.prices import price_from_text
from barkeep.functions.timestamps import whole_seconds
from barkeep.operators.catalog import catalog
from barkeep.operators.filters import drop_missing_close, present
from barkeep.operators.union import union_bars
from barkeep.schema import (
    BACKFILL_RUN, FRAME_VENDOR, HOURLY, HOURLY_RUN, LANDED_COLUMNS, SEED, SERIES_VENDOR, WEEKLY,
)
from barkeep.sources.landed import Landed
from barkeep.sources.payloads import kept_bars, series_bars, with_bar_maps
from barkeep.sources.quotes import flatten_quote_blocks, read_quote_frames

SERIES = "series"
FRAME = "frame"
BLOCK = "block"


def runs_of(landed: Landed, kinds: Sequence[str] | None = None) -> DataFrame:
    """``run_id, run_kind`` of the runs of the given kinds (all runs if None)."""
    runs = landed.fetch_runs.select("run_id", F.col("kind").alias("run_kind"))
    if kinds is not None:
        runs = runs.where(F.col("run_kind").isin(list(kinds)))
    return runs


def _routes(landed: Landed, vendor: str) -> DataFrame:
    return (
        catalog(landed.feeds)
        .where(F.col("Source") == vendor)
        .select("ticker", F.col("TimeFrame").alias("_tf"), "Instrument", "TimeFrame", "Source")
    )


def _admit(responses: DataFrame, landed: Landed, vendor: str, runs: DataFrame | None) -> DataFrame:
    """Keep responses routed to ``vendor`` and of the given runs; add catalog columns.

    Without ``runs`` every run is kept and its kind is left open, for streams:
    a run may be registered after the stream has started.

    The response's ``timeframe`` is renamed before the join because Spark
    column names are case-insensitive and the catalog brings ``TimeFrame``.
    """
    responses = responses.withColumnRenamed("timeframe", "_tf")
    routed = responses.join(_routes(landed, vendor), ["ticker", "_tf"], "inner")
    routed = routed.drop("_tf")
    return routed.withColumn("run_kind", F.lit(None).cast("string")) if runs is None else routed.join(runs, "run_id")


def _shape(bars: DataFrame, layout: str) -> DataFrame:
    return bars.withColumn("layout", F.lit(layout)).select(*LANDED_COLUMNS)


def routed_series(landed: Landed, runs: DataFrame | None, mode: str | Column, keep_fraction: bool) -> DataFrame:
    """Series bars (``atomic`` or ``prefix`` rules, or as a column says) of routed responses of ``runs``."""
    admitted = _admit(landed.series_payloads, landed, SERIES_VENDOR, runs)
    keep = ["fetch_seq", "run_id", "run_kind", "Instrument", "TimeFrame", "Source"]
    return _shape(series_bars(admitted, mode, keep=keep, keep_fraction=keep_fraction), SERIES)


def routed_frames(
    landed: Landed, runs: DataFrame, keep_fraction: bool, timeframes: Sequence[str] | None = None
) -> DataFrame:
    """Flat frame bars of routed responses of ``runs``, optionally of some timeframes."""
    frames = landed.quote_frames
    if timeframes is not None:
        frames = frames.where(F.col("timeframe").isin(list(timeframes)))
    bars = read_quote_frames(frames, keep_fraction=keep_fraction)
    admitted = _admit(bars, landed, FRAME_VENDOR, runs)
    return _shape(admitted, FRAME)


def routed_blocks(landed: Landed, runs: DataFrame, keep_fraction: bool) -> DataFrame:
    """Ticker-grouped block bars of routed responses of ``runs`` (all ``1h``)."""
    bars = flatten_quote_blocks(landed.quote_blocks, keep_fraction=keep_fraction)
    return _shape(_admit(bars, landed, FRAME_VENDOR, runs), BLOCK)


def with_run_kind(bars: DataFrame, landed: Landed) -> DataFrame:
    """Attach the kind that each bar's run has in the run table now; bars of unregistered runs wait."""
    return bars.drop("run_kind").join(runs_of(landed), "run_id").select(*bars.columns)


def landed_bars(landed: Landed, with_kinds: bool = True) -> DataFrame:
    """The normalized, routed log of every landed bar, before any filter.

    Series responses follow the prefix rules; frames and blocks are taken as
    they are. Repeated keys and duplicate frame rows stay. Arrival order is
    ``(fetch_seq, pos)``.
    """
    runs = runs_of(landed) if with_kinds else None
    return union_bars(
        routed_series(landed, runs, "prefix", keep_fraction=True),
        routed_frames(landed, runs, keep_fraction=True),
        routed_blocks(landed, runs, keep_fraction=True),
        tag=None,
    )


def seed_bars(landed: Landed, runs: DataFrame | None = None) -> DataFrame:
    """Bars of seed runs, each feed cleaned of rows without Close."""
    return seed_rule_bars(landed, runs if runs is not None else runs_of(landed, [SEED]))


def seed_rule_bars(landed: Landed, runs: DataFrame | None) -> DataFrame:
    """Bars of the given runs, or of all, read as a seed run reads them."""
    return drop_missing_close(
        union_bars(
            routed_series(landed, runs, "atomic", keep_fraction=True),
            routed_frames(landed, runs, keep_fraction=True, timeframes=[HOURLY, WEEKLY]),
            tag=None,
        )
    )


def hourly_bars(landed: Landed, runs: DataFrame | None = None) -> DataFrame:
    """Bars of hourly runs, times cut to whole seconds, not yet filtered."""
    return hourly_rule_bars(landed, runs if runs is not None else runs_of(landed, [HOURLY_RUN]))


def hourly_rule_bars(landed: Landed, runs: DataFrame | None) -> DataFrame:
    """Bars of the given runs, or of all, read as an hourly run reads them."""
    return union_bars(
        routed_series(landed, runs, "prefix", keep_fraction=False),
        routed_frames(landed, runs, keep_fraction=False, timeframes=[HOURLY]),
        tag=None,
    )


def backfill_bars(landed: Landed, runs: DataFrame | None = None) -> DataFrame:
    """Bars of backfill runs; block rows without Close are dropped, nothing else."""
    return backfill_rule_bars(landed, runs if runs is not None else runs_of(landed, [BACKFILL_RUN]))


def backfill_rule_bars(landed: Landed, runs: DataFrame | None) -> DataFrame:
    """Bars of the given runs, or of all, read as a backfill run reads them."""
    return union_bars(
        routed_series(landed, runs, "prefix", keep_fraction=True),
        drop_missing_close(routed_blocks(landed, runs, keep_fraction=True)),
        tag=None,
    )


def bars_by_kind(landed: Landed, runs: DataFrame | None = None) -> DataFrame:
    """Each run's bars under the rules of its own kind (seed, hourly, backfill).

    Every landed table is read once; the run's kind chooses the rules row by row.
    """
    runs = runs if runs is not None else runs_of(landed)
    kind = F.col("run_kind")
    bars = union_bars(
        routed_series(landed, runs, kind == SEED, keep_fraction=True),
        routed_frames(landed, runs.where(kind != BACKFILL_RUN), keep_fraction=True, timeframes=[HOURLY, WEEKLY]).where(
            (kind == SEED) | (F.col("TimeFrame") == HOURLY)
        ),
        routed_blocks(landed, runs.where(kind == BACKFILL_RUN), keep_fraction=True),
        tag=None,
    )
    needs_close = (kind == SEED) | (F.col("layout") == BLOCK)
    cut = F.when(kind == HOURLY_RUN, whole_seconds("DateTime")).otherwise(F.col("DateTime"))
    return bars.where(~needs_close | present("Close")).withColumn("DateTime", cut)


def counts_by_rule(landed: Landed) -> DataFrame:
    """How many bars each kind of run would accept of what has landed: columns ``seed``, ``hourly`` and ``backfill``.

    For streams, which see responses before their run is registered. A series response is parsed once and gives one
    row; a frame gives one row for each of its bars.
    """
    feed = ["run_id", "Instrument", "TimeFrame", "Source"]
    series = with_bar_maps(_admit(landed.series_payloads, landed, SERIES_VENDOR, None)).where(F.size("bars") > 0)
    with_close = F.filter(kept_bars(F.lit(True)), lambda m: price_from_text(m.getItem("close")).isNotNull())
    prefix = F.size(kept_bars(F.lit(False)))
    one, none = F.lit(1), F.lit(0)

    def only_if(test) -> Column:
        return F.when(test, one).otherwise(none)

    counts = {
        routed_frames(landed, None, keep_fraction=True, timeframes=[HOURLY, WEEKLY]): (
            only_if(present("Close")), only_if(F.col("TimeFrame") == HOURLY), none),
        routed_blocks(landed, None, keep_fraction=True): (none, none, only_if(present("Close"))),
        series: (F.greatest(F.size(with_close), none), prefix, prefix),
    }
    rows = [
        table.select(*feed, *[count.cast("long").alias(kind) for kind, count in zip((SEED, HOURLY_RUN, BACKFILL_RUN), each)])
        for table, each in counts.items()
    ]
    return union_bars(*rows, tag=None)

"""Runnable jobs over a folder of landed tables.

Every function here takes ``(spark, tables_dir)``, reads the landed tables
in that folder (see :class:`barkeep.sources.landed.Landed`) and returns a
DataFrame. Jobs that maintain the stored table also take the
:class:`~barkeep.sources.store.StoredTable` that they read and publish to.
Without one they start from the folder's ``bar_history`` and publish to a new
table under the session's checkpoint location.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.functions.timestamps import canonical_text, iso_datetime, mixed_datetime
from barkeep.operators.catalog import (
    catalog, landed_responses, resolve_symbols as resolve, route_feeds as route,
    unrouted_tickers as unrouted,
)
from barkeep.operators.columns import project_bars, tag_provenance
from barkeep.operators.dedupe import dedupe_keep_last as keep_last
from barkeep.operators.filters import drop_incomplete_bars as complete_only
from barkeep.operators.filters import drop_missing_close as with_close
from barkeep.operators.filters import missing_fields
from barkeep.operators.ordering import bar_order, latest_n_bars as latest_n, lookback_bars as lookback, number_rows
from barkeep.operators.union import union_bars as stack
from barkeep.plans import extract, merge, reports, timelines, versions
from barkeep.plans.comparison import disagreements
from barkeep.plans.partitioned import merge_into_partitions, read_partitioned, write_partitioned
from barkeep.plans.weekly import refresh_weekly
from barkeep.schema import (
    BACKFILL_RUN, BAR_COLUMNS, BAR_SCHEMA, FRAME_VENDOR, HOURLY, HOURLY_RUN, KEY, LANDED_COLUMNS, LANDED_SCHEMA, PRICES,
    SERIES, SERIES_VENDOR, WEEKLY,
)
from barkeep.session import scratch_path
from barkeep.sources import payloads as pl
from barkeep.sources.history import import_history as type_history
from barkeep.sources.history import read_history
from barkeep.sources.landed import Landed
from barkeep.sources.quotes import flatten_quote_blocks as blocks_to_bars
from barkeep.sources.quotes import read_quote_frames as frames_to_bars
from barkeep.sources.sinks import write_history
from barkeep.sources.store import CLEAN, RAW, UNIQUE, StoredTable

log = logging.getLogger("barkeep")

TYPED_BAR = ["fetch_seq", "pos", *BAR_COLUMNS]


# ---------------------------------------------------------------- sources


def explode_series_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per bar of every parseable series response, with raw field text."""
    L = Landed.at(spark, tables_dir)
    return pl.explode_series_payloads(L.series_payloads).select(
        "fetch_seq", "pos", "run_id", "ticker", *pl.BAR_FIELDS
    )


def accept_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each series response as accepted, no_values, empty or unparseable."""
    L = Landed.at(spark, tables_dir)
    return pl.parse_bodies(L.series_payloads).select("fetch_seq", "run_id", "ticker", "status", "n_values")


def _series_of_listed(L: Landed, mode: str) -> DataFrame:
    symbols = (
        catalog(L.feeds).where(F.col("Source") == SERIES_VENDOR).select("ticker", "Instrument").distinct()
    )
    admitted = L.series_payloads.join(symbols, "ticker")
    bars = pl.series_bars(admitted, mode, keep=["fetch_seq", "Instrument"])
    return tag_provenance(bars, F.col("Instrument"), HOURLY, SERIES_VENDOR).select(*TYPED_BAR)


def series_bars_atomic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed series bars where a bad timestamp loses the whole response."""
    return _series_of_listed(Landed.at(spark, tables_dir), "atomic")


def series_bars_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed series bars where a malformed bar ends its response."""
    return _series_of_listed(Landed.at(spark, tables_dir), "prefix")


def _frame_routes(L: Landed) -> DataFrame:
    return catalog(L.feeds).where(F.col("Source") == FRAME_VENDOR).select(
        "ticker", F.col("TimeFrame").alias("_tf"), "Instrument", "TimeFrame", "Source"
    )


def read_quote_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical bars from flat frames routed to yfinance at their timeframe."""
    L = Landed.at(spark, tables_dir)
    bars = frames_to_bars(L.quote_frames).withColumnRenamed("timeframe", "_tf")
    return bars.join(_frame_routes(L), ["ticker", "_tf"]).select(*TYPED_BAR)


def flatten_quote_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical bars from ticker-grouped backfill frames routed to yfinance 1h."""
    L = Landed.at(spark, tables_dir)
    bars = blocks_to_bars(L.quote_blocks).withColumnRenamed("timeframe", "_tf")
    return bars.join(_frame_routes(L), ["ticker", "_tf"]).select(*TYPED_BAR)


def _responses(L: Landed) -> DataFrame:
    return landed_responses(L.series_payloads, L.quote_frames, L.quote_blocks)


def resolve_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed response's ticker mapped to its canonical instrument(s)."""
    L = Landed.at(spark, tables_dir)
    return resolve(_responses(L), L.feeds).select("fetch_seq", "Source", "ticker", "timeframe", "Instrument")


def route_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses admitted by the catalog's vendor routing, with their feed."""
    L = Landed.at(spark, tables_dir)
    return route(_responses(L), L.feeds).select("fetch_seq", "feed_id", "Instrument", "TimeFrame", "Source")


def unrouted_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed vendor tickers and intervals that are never ingested."""
    L = Landed.at(spark, tables_dir)
    return unrouted(_responses(L), L.feeds)


def landed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalized, routed log of every landed bar, written partitioned by TimeFrame."""
    L = Landed.at(spark, tables_dir)
    path = scratch_path(spark, "landed_bars")
    rows = write_history(extract.landed_bars(L), path, partition_by=["TimeFrame"], sort=False)
    log.info("landed_bars: %d rows written to %s", rows, path)
    return spark.read.parquet(path).select(*LANDED_COLUMNS)


def import_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table with a typed DateTime (ISO or month-first); fails if missing."""
    L = Landed.at(spark, tables_dir)
    return type_history(L.bar_history, "mixed")


def canonical_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored times as canonical ``YYYY-MM-DD HH:MM:SS`` text, NULL when not ISO."""
    L = Landed.at(spark, tables_dir)
    return L.bar_history.select("row_seq", F.col("DateTime").alias("raw"), canonical_text("DateTime").alias("canonical"))


def _frame_times(L: Landed) -> DataFrame:
    return L.quote_frames.select("ticker", "timeframe", "ts").unionByName(
        L.quote_blocks.select("ticker", F.lit(HOURLY).alias("timeframe"), "ts")
    )


def strip_timezone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct frame timestamp with its wall clock, offset and UTC value."""
    return reports.strip_timezone_audit(_frame_times(Landed.at(spark, tables_dir)))


# ---------------------------------------------------------------- operators


def drop_missing_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars that have a Close."""
    return with_close(extract.landed_bars(Landed.at(spark, tables_dir)))


def drop_incomplete_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars with a time, an Open and a Close."""
    return complete_only(import_history(spark, tables_dir))


def dedupe_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-arrived landed version of every bar (no completeness filter)."""
    bars = extract.landed_bars(Landed.at(spark, tables_dir)).where(F.col("DateTime").isNotNull())
    return keep_last(bars, ["fetch_seq", "pos"], KEY).select(*KEY, *PRICES, "Source", "fetch_seq", "run_id")


def union_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows (layer 0) and landed rows (layer 1) stacked by name."""
    L = Landed.at(spark, tables_dir)
    out = stack(type_history(L.bar_history, "mixed"), extract.landed_bars(L), tag="layer")
    return out.select(
        "layer", "row_seq", "run_id", "run_kind", "layout", "fetch_seq", "pos", *BAR_COLUMNS
    )


# ---------------------------------------------------------------- merges


def _require_parseable(history: DataFrame) -> None:
    """Fail before any write when a stored DateTime is neither ISO nor month-first."""
    text = F.col("DateTime").cast("string")
    offender = history.where(text.isNotNull() & mixed_datetime(text).isNull()).select(text).limit(1).collect()
    if offender:
        raise ValueError(f"unparseable DateTime in stored table: {offender[0][0]!r}")


def _stored(L: Landed, mode: str) -> DataFrame:
    return type_history(L.bar_history, mode)


def _merge_hourly_with_origin(L: Landed, delta: DataFrame) -> DataFrame:
    both = stack(merge.stored_side(_stored(L, "whole")), merge.landed_side(delta), tag="layer")
    return keep_last(complete_only(both), merge.ARRIVAL, KEY).select(*BAR_COLUMNS, "layer")


def _backfill_merged(L: Landed) -> tuple[DataFrame, DataFrame]:
    delta = extract.backfill_bars(L)
    return merge.merge_backfill(_stored(L, "strict"), delta).select(*BAR_COLUMNS), delta


def _own_table(spark: SparkSession, L: Landed, name: str) -> StoredTable:
    """A new stored table that starts as the landed folder's ``bar_history``, which a job that merges has to find."""
    return StoredTable(spark, scratch_path(spark, name), lambda: L.bar_history)


def _report(job: str, rows: tuple[int, int] | None) -> None:
    if rows is None:
        log.info("%s: no bar fetched; stored table left untouched", job)
    else:
        log.info("%s: the table has %d rows; net bars added %d", job, rows[1], rows[1] - rows[0])


def _publish_hourly(store: StoredTable, delta: DataFrame, job: str) -> None:
    def merged(stored: DataFrame, landed: DataFrame) -> DataFrame:
        return merge.merge_hourly(type_history(stored, "whole"), landed)

    _report(job, store.merge(delta, job, merged, CLEAN))


def hourly_upsert(spark: SparkSession, tables_dir: str, store: StoredTable | None = None) -> DataFrame:
    """Merge every hourly run's bars: complete bars only, last-arrived row wins."""
    L = Landed.at(spark, tables_dir)
    store = store or _own_table(spark, L, "hourly_upsert")
    _publish_hourly(store, extract.hourly_bars(L), "hourly_upsert")
    return store.bars()


def backfill_repair(spark: SparkSession, tables_dir: str, store: StoredTable | None = None) -> DataFrame:
    """Merge every backfill run's bars with no completeness filter; log net bars added."""
    L = Landed.at(spark, tables_dir)
    store = store or _own_table(spark, L, "backfill_repair")
    if store.newest() is None:
        _require_parseable(store.history())

    def merged(stored: DataFrame, landed: DataFrame) -> DataFrame:
        return merge.merge_backfill(type_history(stored, "mixed"), landed)

    _report("backfill_repair", store.merge(extract.backfill_bars(L), "backfill_repair", merged, UNIQUE))
    return store.bars()


def seed_history(spark: SparkSession, tables_dir: str, store: StoredTable | None = None) -> DataFrame:
    """Build the table from the seed runs' responses; repeated keys are kept.

    No table has to exist before. The result replaces the stored one even when some feeds failed, but a
    result without rows leaves it untouched. The bars are extracted once and
    written beside the table, as are the counts of bars accepted per feed.
    Returns the seed's own rows. Rows with equal keys keep arrival order.
    """
    L = Landed.at(spark, tables_dir)
    store = store or _own_table(spark, L, "seed_history")
    path = store.new_path("seed_bars")
    extract.seed_bars(L).write.parquet(path)
    bars = spark.read.parquet(path)
    reports.feed_counts(bars).write.parquet(store.new_path("seed_feed_counts"))
    kept = complete_only(with_close(bars)).select(*BAR_COLUMNS, "fetch_seq", "pos")
    # Stored order is key then arrival; it is kept as row_seq, so a later
    # merge knows which copy of a repeated key came last.
    table = number_rows(kept, [*bar_order(), F.col("fetch_seq"), F.col("pos")], name="row_seq")
    rows = store.publish(table, "seed_history", RAW, even_empty=False)
    log.info("seed_history: %d rows published", rows)
    return store.bars() if rows else spark.createDataFrame([], BAR_SCHEMA)


def hourly_upsert_latest_run(spark: SparkSession, tables_dir: str, store: StoredTable | None = None) -> DataFrame:
    """The scheduled hourly job: merge only the newest hourly run that yields bars."""
    L = Landed.at(spark, tables_dir)
    store = store or _own_table(spark, L, "hourly_upsert_latest_run")
    bars = extract.hourly_bars(L)
    runs = L.fetch_runs.select("run_id", "as_of")
    with_bars = bars.select("run_id").distinct().join(runs, "run_id")
    chosen = with_bars.select(F.max(F.struct("as_of", "run_id")).getField("run_id")).scalar()
    _publish_hourly(store, bars.where(F.col("run_id") == chosen), "hourly_upsert_latest_run")
    return store.bars()


def maintenance_cycle(spark: SparkSession, tables_dir: str, store: StoredTable | None = None) -> DataFrame:
    """Seed, hourly merge, backfill repair and hourly merge in turn, each on what the one before it published.

    Both hourly merges take the same bars, which are extracted once and written beside the table.
    """
    L = Landed.at(spark, tables_dir)
    store = store or _own_table(spark, L, "maintenance_cycle")
    path, hourly = store.new_path("hourly_bars"), extract.hourly_bars(L)
    hourly.write.parquet(path)
    hourly = spark.read.schema(hourly.schema).parquet(path)
    seed_history(spark, tables_dir, store)
    _publish_hourly(store, hourly, "hourly_upsert")
    backfill_repair(spark, tables_dir, store)
    _publish_hourly(store, hourly, "hourly_upsert")
    return store.bars()


def refresh_weekly_bars(spark: SparkSession, tables_dir: str, store: StoredTable | None = None) -> DataFrame:
    """After the hourly merge, derive the weekly bars that are due from hourly ones; returns all weekly bars."""
    store = store or _own_table(spark, Landed.at(spark, tables_dir), "refresh_weekly_bars")
    merged = hourly_upsert(spark, tables_dir, store)
    newest = store.newest()
    weekly = {(p.timeframe, p.month) for p in newest.parts if p.timeframe == WEEKLY} if newest else None
    others = [] if newest else [merged.where(~F.col("TimeFrame").eqNullSafe(WEEKLY))]
    store.publish(stack(refresh_weekly(merged), *others, tag=None), "refresh_weekly_bars", RAW, weekly)
    return store.bars().where(F.col("TimeFrame") == WEEKLY)


def merge_csv_history(spark: SparkSession, tables_dir: str, csv_path: str) -> DataFrame:
    """The hourly merge of a stored table kept as CSV files, written as CSV to a new folder and read back."""
    L = Landed.at(spark, tables_dir)
    store = StoredTable(spark, scratch_path(spark, "csv_history"), read_history(spark, csv_path, "csv"))
    merged = hourly_upsert(spark, tables_dir, store)
    if store.publications().isEmpty():
        return merged
    return _through_csv(spark, merged, store.new_path("csv"))


def onboard_instruments(spark: SparkSession, tables_dir: str, store: StoredTable | None = None) -> DataFrame:
    """Add the seed bars of listed series that the stored table lacks; what is stored stays where it is.

    A series is an instrument at a timeframe. A table that nothing was published to is imported first.
    """
    L = Landed.at(spark, tables_dir)
    store = store or _own_table(spark, L, "onboard_instruments")
    stored = store.history().select(*SERIES).distinct()
    new = catalog(L.feeds).select(*SERIES).distinct().join(stored, SERIES, "left_anti")
    path = store.new_path("new_series")
    complete_only(extract.seed_bars(L)).join(new, SERIES, "left_semi").write.parquet(path)
    bars = spark.read.schema(LANDED_SCHEMA).parquet(path)
    added = bars.groupBy(*SERIES).count().collect()  # one row for each new series
    for series in added:
        log.info("onboard_instruments: %d bars of %s at %s", series["count"], series.Instrument, series.TimeFrame)
    if added:
        if store.newest() is None:
            store.publish(type_history(store.history(), "mixed"), "import", RAW)
        store.publish(bars.withColumn("row_seq", F.col("fetch_seq")), "onboard_instruments", RAW, replacing=())
    return store.bars()


def compare_with_csv(spark: SparkSession, tables_dir: str, csv_path: str) -> DataFrame:
    """Keys on which the stored table and a copy of it in CSV files disagree, with the values of both."""
    L = Landed.at(spark, tables_dir)
    copies = [type_history(type_history(copy, "mixed"), "whole") for copy in (L.bar_history, read_history(spark, csv_path, "csv"))]
    return disagreements(*copies)


# ---------------------------------------------------------------- timelines


def close_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All instruments on true UTC hours with each one's last known Close."""
    return timelines.close_panel(extract.landed_bars(timelines.LandedInUtc.at(spark, tables_dir)))


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely every pair of instruments moves together from one UTC hour to the next."""
    return timelines.return_correlations(extract.landed_bars(timelines.LandedInUtc.at(spark, tables_dir)))


def outage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holes in each hourly series of the merged table, and how much of each the backfill repair closes."""
    L = Landed.at(spark, tables_dir)
    return timelines.outage_gaps(_hourly_table(L), _backfill_merged(L)[0])


def weekly_context(spark: SparkSession, tables_dir: str, store: StoredTable | None = None) -> DataFrame:
    """Every hourly bar with its instrument's last finished weekly bar, after both were brought up to date."""
    store = store or _own_table(spark, Landed.at(spark, tables_dir), "weekly_context")
    refresh_weekly_bars(spark, tables_dir, store)
    return timelines.weekly_context(store.bars())


# ---------------------------------------------------------------- ordering


def _hourly_table(L: Landed) -> DataFrame:
    return merge.merge_hourly(_stored(L, "whole"), extract.hourly_bars(L)).select(*BAR_COLUMNS)


def sort_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired (backfill) table with its 1-based stored position."""
    table, _ = _backfill_merged(Landed.at(spark, tables_dir))
    return number_rows(table, bar_order()).select("position", *BAR_COLUMNS)


def latest_n_bars(spark: SparkSession, tables_dir: str, n: int = 24) -> DataFrame:
    """The newest ``n`` bars of every series of the merged table."""
    top = latest_n(_hourly_table(Landed.at(spark, tables_dir)), n)
    return top.select("Instrument", "TimeFrame", "DateTime", F.col("rank").cast("int"), *PRICES, "Source")


def lookback_bars(spark: SparkSession, tables_dir: str, period: str = "7 days") -> DataFrame:
    """Merged bars inside the trailing period that ends at the latest run time."""
    L = Landed.at(spark, tables_dir)
    as_of = L.fetch_runs.select(F.max("as_of")).scalar()
    return project_bars(lookback(_hourly_table(L), as_of, period))


def _through_csv(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    log.info("%d rows written to %s", write_history(table, path, fmt="csv"), path)
    return type_history(read_history(spark, path, fmt="csv", number_lines=False), "mixed").select(*BAR_COLUMNS)


def export_history_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged table as headered CSV and return what reads back."""
    return _through_csv(spark, _hourly_table(Landed.at(spark, tables_dir)), scratch_path(spark, "export_csv"))


def export_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged table as Parquet partitioned by timeframe and month and return what reads back."""
    path = scratch_path(spark, "export_partitioned")
    write_partitioned(hourly_upsert(spark, tables_dir), path)
    return read_partitioned(spark, path).select(*BAR_COLUMNS)


# ---------------------------------------------------------------- reports


def feed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars accepted per run and feed under that run kind's rules."""
    return reports.feed_counts(extract.bars_by_kind(Landed.at(spark, tables_dir)))


def archive_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the table after each whole job, as its publication records them.

    Every job starts from the folder's own stored table. One that finds no bar leaves that as it is; a seed without
    bars has no rows.
    """
    L = Landed.at(spark, tables_dir)
    sizes = []
    for job in (seed_history, hourly_upsert, backfill_repair):
        store = _own_table(spark, L, f"archive_size-{job.__name__}")
        table = job(spark, tables_dir, store)
        newest = store.newest()
        sizes.append((job.__name__, newest.rows if newest else table.count()))
    return spark.createDataFrame(sizes, "job string, rows long")


def net_bars_added(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backfill's net change: result rows minus history rows."""
    L = Landed.at(spark, tables_dir)
    table, delta = _backfill_merged(L)
    return reports.net_bars_added(L.bar_history, delta, table)


def _run_ids(L: Landed) -> DataFrame:
    return (
        L.series_payloads.select("run_id")
        .unionByName(L.quote_frames.select("run_id"))
        .unionByName(L.quote_blocks.select("run_id"))
        .distinct()
    )


def run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: responses by outcome, frame responses, bars and late responses."""
    L = Landed.at(spark, tables_dir)
    status = pl.parse_bodies(L.series_payloads).select("run_id", "status")
    counts = reports.feed_counts(extract.bars_by_kind(L))
    return reports.run_health(L.fetch_runs, status, _responses(L), counts)


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series responses that lost bars, with the first reason; written with raw bodies."""
    L = Landed.at(spark, tables_dir)
    bad = reports.payload_quarantine(reports.payload_status(L.series_payloads, L.feeds))
    path = scratch_path(spark, "payload_quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path).drop("body")


def incomplete_bars_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and landed bars the hourly merge would discard, with what they lack."""
    L = Landed.at(spark, tables_dir)
    raw = L.bar_history.withColumnRenamed("DateTime", "raw_datetime")
    stored = raw.select(
        F.lit("history").alias("origin"), "row_seq",
        F.lit(None).cast("long").alias("fetch_seq"), F.lit(None).cast("int").alias("pos"),
        "Instrument", "TimeFrame", iso_datetime("raw_datetime", keep_fraction=False).alias("DateTime"),
        "raw_datetime", *PRICES,
    )
    landed = extract.landed_bars(L).select(
        F.lit("landed").alias("origin"), F.lit(None).cast("long").alias("row_seq"), "fetch_seq", "pos",
        "Instrument", "TimeFrame", "DateTime", F.lit(None).cast("string").alias("raw_datetime"), *PRICES,
    )
    both = stored.unionByName(landed).withColumn("missing", missing_fields())
    out = both.where(F.col("missing") != "").select(
        "origin", "row_seq", "fetch_seq", "pos", "Instrument", "TimeFrame", "DateTime", "raw_datetime", "missing"
    )
    path = scratch_path(spark, "incomplete_bars_quarantine")
    out.write.parquet(path)
    return spark.read.parquet(path)


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars the hourly merge replaces with different values or another vendor."""
    L = Landed.at(spark, tables_dir)
    old = keep_last(complete_only(_stored(L, "whole")), ["row_seq"], KEY)
    new = _merge_hourly_with_origin(L, extract.hourly_bars(L))
    return reports.bar_revisions(old, new)


def damaged_bars_after_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys complete before the backfill that lack Open or Close after it."""
    L = Landed.at(spark, tables_dir)
    stored = _stored(L, "mixed").where(F.col("DateTime").isNotNull())
    before = keep_last(stored, ["row_seq"], KEY)
    after, _ = _backfill_merged(L)
    return reports.damaged_bars(before, after)


def duplicate_history_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys stored more than once, with copies, versions and the last row_seq."""
    return reports.duplicate_history_keys(_stored(Landed.at(spark, tables_dir), "mixed"))


def dst_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame bars whose different zone offsets collapse onto one wall-clock key."""
    return reports.dst_key_collisions(_frame_times(Landed.at(spark, tables_dir)))


def empty_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that landed nothing in any landed table."""
    L = Landed.at(spark, tables_dir)
    return reports.empty_runs(L.fetch_runs, _run_ids(L))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that landed after a response of the same ticker from a later run."""
    L = Landed.at(spark, tables_dir)
    return reports.late_arrivals(_responses(L), L.fetch_runs)


def missing_feeds_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the routed feeds it should have delivered but did not."""
    L = Landed.at(spark, tables_dir)
    counts = reports.feed_counts(extract.bars_by_kind(L))
    return reports.missing_feeds(L.fetch_runs, L.feeds, counts, _responses(L), _run_ids(L))


def bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each landed bar with the span in which it was current, for lookups as of a past time."""
    L = Landed.at(spark, tables_dir)
    landed = [t.select("fetch_seq", "landed_at") for t in (L.series_payloads, L.quote_frames, L.quote_blocks)]
    arrivals = stack(*landed, tag=None).groupBy("fetch_seq").agg(F.min("landed_at").alias("landed_at"))
    return versions.bar_versions(extract.landed_bars(L), arrivals)


def suspect_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged bars with impossible or implausible prices and the rules they break; written to their own table."""
    path = scratch_path(spark, "suspect_bars")
    reports.suspect_bars(_hourly_table(Landed.at(spark, tables_dir))).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- replays


def _replay_runs_of(L: Landed, after=None) -> DataFrame:
    runs = L.fetch_runs.where(F.col("kind").isin(HOURLY_RUN, BACKFILL_RUN))
    if after is not None:
        runs = runs.where(F.col("as_of") > after)
    return runs.select("run_id", "kind", "as_of")


def _run_bars(L: Landed, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = runs.select("run_id", F.col("kind").alias("run_kind"))
    hourly = extract.hourly_bars(L, tagged.where(F.col("run_kind") == HOURLY_RUN))
    backfill = extract.backfill_bars(L, tagged.where(F.col("run_kind") == BACKFILL_RUN))
    return hourly, backfill


def replay_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after every hourly and backfill run, in run order, each by its own rules."""
    from barkeep.plans.replay import replay, stored_start

    L = Landed.at(spark, tables_dir)
    _require_parseable(L.bar_history)
    runs = _replay_runs_of(L)
    hourly, backfill = _run_bars(L, runs)
    return replay(stored_start(_stored(L, "mixed")), runs, hourly, backfill)


def rebuild_from_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disaster recovery: the seed result, then every later run in order; written to a new folder."""
    from barkeep.plans.replay import replay, seed_start

    L = Landed.at(spark, tables_dir)
    seed = complete_only(extract.seed_bars(L)).checkpoint()  # the replay reads it several times
    latest_seed = L.fetch_runs.where(F.col("kind") == "seed").select(F.max("as_of")).scalar()
    runs = _replay_runs_of(L, after=latest_seed)
    hourly, backfill = _run_bars(L, runs)
    table = replay(seed_start(seed), runs, hourly, backfill)
    path = scratch_path(spark, "rebuild_from_seed")
    rows = write_history(table, path)
    log.info("rebuild_from_seed: %d rows written to %s", rows, path)
    return spark.read.parquet(path)


def hourly_upsert_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly merge on a (TimeFrame, month)-partitioned copy, rewriting touched partitions only."""
    L = Landed.at(spark, tables_dir)
    path = scratch_path(spark, "partitioned_history")
    write_partitioned(_stored(L, "whole").where(F.col("DateTime").isNotNull()), path)
    merge_into_partitions(spark, path, extract.hourly_bars(L))
    return read_partitioned(spark, path).select(*BAR_COLUMNS)


# ---------------------------------------------------------------- streaming


def _streams(spark: SparkSession, tables_dir: str, sources: dict[str, str] | None = None):
    from barkeep.session import configure
    from barkeep.streaming.ingest import StreamingLanded

    return StreamingLanded(configure(spark), tables_dir.rstrip("/"), sources=sources or {})


def stream_landed_bars(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Normalize landed responses continuously into an append-only bar log.

    As with all stream jobs, a further call with the same ``root`` reads only what has landed since.
    """
    from barkeep.streaming.ingest import landed_bar_log, run_to_end

    root = root or scratch_path(spark, "stream_landed_bars")
    run_to_end(landed_bar_log(_streams(spark, tables_dir), f"{root}/log", f"{root}/_checkpoint"))
    bars = spark.read.schema(LANDED_SCHEMA).parquet(f"{root}/log")
    return extract.with_run_kind(bars, Landed.at(spark, tables_dir))


def stream_payload_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine bad series responses (with raw bodies) as they land."""
    from barkeep.streaming.ingest import quarantine_log, run_to_end

    root = root or scratch_path(spark, "stream_payload_quarantine")
    run_to_end(quarantine_log(_streams(spark, tables_dir), f"{root}/quarantine", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/quarantine").drop("body")


def stream_feed_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-run, per-feed bar counts kept current as responses land."""
    from barkeep.streaming.ingest import current_counts, feed_count_log, run_to_end

    root = root or scratch_path(spark, "stream_feed_counts")
    run_to_end(feed_count_log(_streams(spark, tables_dir), f"{root}/counts", f"{root}/_checkpoint"))
    return current_counts(spark.read.parquet(f"{root}/counts"), Landed.at(spark, tables_dir))


def stream_upsert(
    spark: SparkSession, tables_dir: str, store: StoredTable | None = None, sources: dict[str, str] | None = None
) -> DataFrame:
    """The hourly merge applied continuously as hourly responses land.

    The stream's log and progress lie beside the stored table, so a further call with the same table reads only new
    responses. It merges all that is pending at once and rewrites only the partitions that the bars fall into; batch
    jobs may publish to the table in between. ``sources`` names the folders in which the response tables land.
    """
    from barkeep.streaming.ingest import hourly_delta_log, read_delta_log, run_to_end
    from barkeep.streaming.table import merge_logged

    L = Landed.at(spark, tables_dir)
    store = store or _own_table(spark, L, "stream_upsert")
    path = f"{store.root}/stream"
    run_to_end(hourly_delta_log(_streams(spark, tables_dir, sources), f"{path}/bars", f"{path}/_checkpoint"))
    rows = merge_logged(store, read_delta_log(L, f"{path}/bars"))
    log.info("stream_upsert: %s", "no new bar" if rows is None else f"the table has {rows} rows")
    return store.bars()


def stream_latest_bars(spark: SparkSession, tables_dir: str, store: StoredTable | None = None) -> DataFrame:
    """The live board: the newest bar of every series of the continuously merged table."""
    bars = stream_upsert(spark, tables_dir, store)
    return latest_n(bars, 1).select("Instrument", "TimeFrame", "DateTime", *PRICES, "Source")

"""Counts and audits over runs, responses and bars.

All reports are grouped aggregates or key joins. Wherever a report needs a
per-ticker or per-run order, the input is first reduced to one row per
(ticker, run) or (run, feed) with a map-side-combined aggregate, so a ticker
that holds a large share of the data never reaches a single task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.timestamps import OFFSET_SUFFIX, offset_minutes, strip_offset, utc_from_offset
from barkeep.operators.catalog import catalog
from barkeep.operators.filters import present
from barkeep.operators.ordering import bar_order, number_rows
from barkeep.schema import BAR_COLUMNS, HOURLY, KEY, PRICES, SEED, SERIES_VENDOR
from barkeep.sources.payloads import ACCEPTED, EMPTY, NO_VALUES, UNPARSEABLE, with_bar_maps

FEED_GROUP = ["run_id", "Instrument", "TimeFrame", "Source"]


def feed_counts(bars: DataFrame) -> DataFrame:
    """Bar rows per (run, instrument, timeframe, vendor); duplicates count twice."""
    return bars.groupBy(*FEED_GROUP).agg(F.count(F.lit(1)).alias("bars"))


def net_bars_added(history: DataFrame, delta: DataFrame, result: DataFrame) -> DataFrame:
    """history_rows, delta_rows, result_rows and net_added = result - history."""
    tagged = (
        history.select(F.lit(0).alias("_side"))
        .unionByName(delta.select(F.lit(1).alias("_side")))
        .unionByName(result.select(F.lit(2).alias("_side")))
    )
    counts = tagged.agg(
        *[F.count(F.when(F.col("_side") == i, 1)).alias(n) for i, n in
          enumerate(["history_rows", "delta_rows", "result_rows"])]
    )
    return counts.withColumn("net_added", F.col("result_rows") - F.col("history_rows"))


def payload_status(series_payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per series response: status, n_values, first_bad_pos and whether its ticker is listed."""
    listed = (
        catalog(feeds).where(F.col("Source") == SERIES_VENDOR).select("ticker").distinct()
        .withColumn("listed", F.lit(True))
    )
    parsed = with_bar_maps(series_payloads).drop("values", "bars")
    return parsed.join(listed, "ticker", "left").withColumn(
        "listed", F.coalesce("listed", F.lit(False))
    )


def payload_quarantine(status: DataFrame) -> DataFrame:
    """Responses that lost some or all bars, with the first reason that applies.

    Reasons in order: unlisted_ticker, unparseable, no_values, empty,
    malformed_bar. ``bars_lost`` is the array length minus the first bad
    position for malformed bars, else the array length (0 without one).
    """
    reason = (
        F.when(~F.col("listed"), F.lit("unlisted_ticker"))
        .when(F.col("status") == UNPARSEABLE, F.lit(UNPARSEABLE))
        .when(F.col("status") == NO_VALUES, F.lit(NO_VALUES))
        .when(F.col("status") == EMPTY, F.lit(EMPTY))
        .when(F.col("first_bad_pos").isNotNull(), F.lit("malformed_bar"))
    )
    out = status.withColumn("reason", reason).where(F.col("reason").isNotNull())
    malformed = F.col("reason") == "malformed_bar"
    return out.select(
        "fetch_seq", "run_id", "ticker", "reason",
        F.when(malformed, F.col("first_bad_pos")).cast("int").alias("first_bad_pos"),
        F.when(malformed, F.col("n_values") - F.col("first_bad_pos"))
        .otherwise(F.col("n_values")).cast("int").alias("bars_lost"),
        "body",
    )


def run_health(
    runs: DataFrame, status: DataFrame, responses: DataFrame, counts: DataFrame
) -> DataFrame:
    """One row per run: response counts by status, frame responses, bars and late responses.

    ``responses`` has one row per landed response (see
    :func:`barkeep.operators.catalog.landed_responses`); a response is late
    when it landed more than one hour after its run's ``as_of`` (read as UTC).
    """
    by_status = status.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("series_responses"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in (ACCEPTED, NO_VALUES, EMPTY, UNPARSEABLE)],
    )
    as_of = runs.select("run_id", F.col("as_of").cast("timestamp").alias("_as_of_utc"))
    late = responses.join(as_of, "run_id").groupBy("run_id").agg(
        F.count(F.when(F.col("Source") != SERIES_VENDOR, 1)).alias("frame_responses"),
        F.count(F.when(F.col("landed_at") > F.col("_as_of_utc") + F.expr("INTERVAL 1 HOUR"), 1)).alias(
            "late_responses"
        ),
    )
    bars = counts.groupBy("run_id").agg(F.sum("bars").alias("bars"))
    out = runs.select("run_id", "kind", "as_of")
    for part in (by_status, late, bars):
        out = out.join(part, "run_id", "left")
    zero = F.lit(0).cast("long")
    cols = ["series_responses", ACCEPTED, NO_VALUES, EMPTY, UNPARSEABLE, "frame_responses", "bars", "late_responses"]
    return out.select("run_id", "kind", "as_of", *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in cols])


def late_arrivals(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Responses that landed after a response of the same ticker from a later run.

    Responses are reduced to one row per (ticker, as_of) holding the earliest
    landing; a window over those rows gives, for each as_of, the earliest
    landing among strictly later runs of the ticker.
    """
    resp = responses.join(runs.select("run_id", "as_of"), "run_id")
    per_run = resp.groupBy("ticker", "as_of").agg(F.min("landed_at").alias("_first"))
    later = Window.partitionBy("ticker").orderBy("as_of").rowsBetween(1, Window.unboundedFollowing)
    bound = per_run.select("ticker", "as_of", F.min("_first").over(later).alias("_later_first"))
    flagged = resp.join(bound, ["ticker", "as_of"]).where(F.col("_later_first") < F.col("landed_at"))
    lag = F.floor(
        (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("as_of").cast("timestamp"))) / F.lit(1_000_000)
    )
    return flagged.select("fetch_seq", "run_id", "ticker", "as_of", "landed_at", lag.cast("long").alias("lag_seconds"))


def empty_runs(runs: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Runs whose run_id occurs in no landed table."""
    return runs.join(run_ids, "run_id", "left_anti").select("run_id", "kind", "as_of", "series_key_set")


def missing_feeds(runs: DataFrame, feeds: DataFrame, counts: DataFrame, responses: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Expected feeds per run with no bars, and whether any response had the ticker.

    Seed runs expect every catalog row, hourly and backfill runs the ``1h``
    rows; TwelveData rows are left out when the run had no series key; runs
    that landed nothing expect none. Expected pairs are produced by an
    equi-join on (timeframe class, vendor class), so their number is bounded
    by delivered pairs plus missing ones, not by a cross product.
    """
    active = runs.join(run_ids, "run_id", "left_semi")
    cat = catalog(feeds)
    listed = cat.agg(F.collect_set("TimeFrame")).scalar()
    classes = active.select(
        "run_id", "kind", "series_key_set",
        F.explode(F.when(F.col("kind") == SEED, listed).otherwise(F.array(F.lit(HOURLY)))).alias("TimeFrame"),
    )
    expected = classes.join(cat, "TimeFrame").where(
        F.col("series_key_set") | (F.col("Source") != SERIES_VENDOR)
    )
    delivered = counts.where(F.col("bars") > 0).select(*FEED_GROUP)
    missing = expected.join(delivered, FEED_GROUP, "left_anti")
    seen = responses.select("run_id", "ticker").distinct().withColumn("_seen", F.lit(True))
    return missing.join(seen, ["run_id", "ticker"], "left").select(
        "run_id", "kind", "feed_id", "Instrument", "TimeFrame", "Source",
        F.when(F.col("_seen"), F.lit("no_bars")).otherwise(F.lit("no_response")).alias("reason"),
    )


def duplicate_history_keys(history: DataFrame) -> DataFrame:
    """Keys stored two or more times: copies, distinct versions, last row_seq."""
    version = F.struct(*PRICES, "Source")
    return (
        history.where(F.col("DateTime").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.max("row_seq").alias("last_row_seq"),
        )
        .where(F.col("copies") >= 2)
    )


def offset_text(ts: str = "ts"):
    """The zone offset written at the end of a timestamp text (``-04:00``)."""
    return F.regexp_extract(F.col(ts), OFFSET_SUFFIX, 2)


def strip_timezone_audit(times: DataFrame) -> DataFrame:
    """One row per distinct ts text: wall clock, signed offset minutes and UTC."""
    distinct = times.select("ts").distinct()
    wall = strip_offset("ts")
    return distinct.select(
        "ts", wall.alias("wall_clock"), offset_minutes("ts").alias("offset_minutes"),
    ).withColumn("utc", utc_from_offset(F.col("wall_clock"), F.col("offset_minutes")))


def dst_key_collisions(times: DataFrame) -> DataFrame:
    """(ticker, timeframe, wall clock) groups whose rows carry two or more offsets; a missing one is none."""
    keyed = times.select("ticker", "timeframe", strip_offset("ts").alias("wall_clock"), offset_text().alias("off"))
    distinct = keyed.where("off != ''").distinct()
    return (
        distinct.groupBy("ticker", "timeframe", "wall_clock")
        .agg(F.array_sort(F.collect_list("off")).alias("offsets"))
        .where(F.size("offsets") >= 2)
    )


def bar_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose merged row came from the landed side and differs from the stored row."""
    o = old.select(*KEY, *[F.col(c).alias(f"old_{c.lower()}") for c in PRICES + ["Source"]])
    n = new.where(F.col("layer") == 1).select(*KEY, *[F.col(c).alias(f"new_{c.lower()}") for c in PRICES + ["Source"]])
    both = o.join(n, KEY)
    differs = None
    for c in [p.lower() for p in PRICES] + ["source"]:
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    return both.where(differs).withColumn("source_changed", ~F.col("old_source").eqNullSafe(F.col("new_source")))


def damaged_bars(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys complete before a backfill and lacking Open or Close after it."""
    good = before.where(F.col("DateTime").isNotNull() & present("Open") & present("Close")).select(*KEY)
    bad = after.where(~(present("Open") & present("Close")))
    return bad.join(good, KEY, "left_semi").select(*KEY, *PRICES, "Source")



def suspect_bars(table: DataFrame) -> DataFrame:
    """Bars that break a price rule, with every broken rule in ``reasons``.

    ``infinite``: a price is infinite. ``not_positive``: a price is 0 or less. ``high`` and ``low``: High or Low
    is not the bar's highest or lowest price. ``jump``: Close is more than twice or less than half that of the
    bar before it in its series, both being positive and finite. Missing prices break no rule.

    The bar before is found by its position in the whole table, so a long series is spread over many tasks.
    """
    placed = number_rows(table, bar_order()).checkpoint()
    before = placed.select(
        (F.col("position") + 1).alias("position"), F.col("Instrument").alias("_instrument"),
        F.col("TimeFrame").alias("_timeframe"), F.col("Close").alias("_close"),
    )
    same_series = (F.col("_instrument") == F.col("Instrument")) & (F.col("_timeframe") == F.col("TimeFrame"))
    infinite = F.lit(float("inf"))

    def usable(price: str):
        return (F.col(price) > 0) & (F.col(price) < infinite)

    def any_price(test):
        return test("Open") | test("High") | test("Low") | test("Close")

    rules = {
        "infinite": any_price(lambda p: F.abs(p) == infinite),
        "not_positive": any_price(lambda p: F.col(p) <= 0),
        "high": (F.col("High") < F.col("Low")) | (F.col("High") < F.col("Open")) | (F.col("High") < F.col("Close")),
        "low": (F.col("Low") > F.col("High")) | (F.col("Low") > F.col("Open")) | (F.col("Low") > F.col("Close")),
        "jump": same_series & usable("Close") & usable("_close")
        & ((F.col("Close") > 2 * F.col("_close")) | (2 * F.col("Close") < F.col("_close"))),
    }
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    judged = placed.join(before, "position", "left").withColumn("reasons", reasons)
    return judged.where(F.size("reasons") > 0).select(*BAR_COLUMNS, "reasons")

"""Bars of many instruments lined up in time: a shared panel, holes in a series, and weekly context for hourly bars.

Every window here runs over the hours or weeks of one instrument, after bars are reduced to one for each hour or week.
Its size depends on the calendar, not on how often a bar was sent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.timestamps import utc_datetime
from barkeep.operators.dedupe import dedupe_keep_last
from barkeep.operators.filters import drop_incomplete_bars
from barkeep.plans.correlations import pair_correlations
from barkeep.schema import HOURLY, PRICES, WEEKLY
from barkeep.sources.landed import Landed


@dataclass(frozen=True)
class LandedInUtc(Landed):
    """Landed tables whose frames give bar times in UTC instead of the exchange's wall-clock time.

    Series responses already do. A time without an offset is taken as it is.
    """

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        if name not in ("quote_frames", "quote_blocks"):
            return rows
        return rows.withColumn("ts", utc_datetime("ts").cast("string"))


def _unit(unit: str, column: str = "DateTime"):
    return F.date_trunc(unit, column).cast("timestamp_ntz")


def hourly_closes(bars: DataFrame) -> DataFrame:
    """(Instrument, hour, Close) of the last complete hourly bar in each hour; of equal times the last-arrived counts."""
    hourly = drop_incomplete_bars(bars.where(F.col("TimeFrame") == HOURLY)).withColumn("hour", _unit("hour"))
    newest = dedupe_keep_last(hourly, ["DateTime", "fetch_seq", "pos"], ["Instrument", "hour"])
    return newest.select("Instrument", "hour", "Close")


def close_panel(bars: DataFrame) -> DataFrame:
    """For every instrument and hour its last known Close, from hourly bars whose times are comparable.

    The panel has the hours in which any instrument has a complete bar; an instrument enters with its first one.
    ``age_hours`` tells how old the Close is. Of equal times the last-arrived bar counts.
    """
    newest = hourly_closes(bars).checkpoint()
    # One row for each hour of the calendar that has a bar, so one task can number them.
    hours = newest.select("hour").distinct().withColumn("place", F.row_number().over(Window.orderBy("hour")))
    total = hours.select(F.max("place")).scalar()
    following = F.lead("place").over(Window.partitionBy("Instrument").orderBy("place"))
    spans = newest.join(hours, "hour").withColumn("until", F.coalesce(following - 1, total))
    filled = spans.withColumn("place", F.explode(F.sequence("place", "until")))
    age = F.timestamp_diff("HOUR", F.col("hour"), F.col("hour_utc"))
    return filled.join(hours.withColumnRenamed("hour", "hour_utc"), "place").select(
        "hour_utc", "Instrument", "Close", age.cast("long").alias("age_hours")
    )


def return_correlations(bars: DataFrame) -> DataFrame:
    """How closely each pair of instruments moves together: the correlation of their hourly returns.

    A return is the logarithm of a Close divided by that of the hour just before, so nights and holes give none. Pairs
    need two common hours. The correlation is null where one of them has the same return throughout. Closes that are
    not positive and finite are left out.
    """
    closes = hourly_closes(bars).where((F.col("Close") > 0) & (F.col("Close") < float("inf")))
    by_hour = Window.partitionBy("Instrument").orderBy("hour")
    an_hour_ago = F.lag("hour").over(by_hour) + F.expr("INTERVAL 1 HOUR")
    change = F.ln("Close") - F.ln(F.lag("Close").over(by_hour))
    returns = closes.select("Instrument", "hour", F.when(an_hour_ago == F.col("hour"), change).alias("change"))
    return pair_correlations(returns.where("change IS NOT NULL"))


def outage_gaps(table: DataFrame, repaired: DataFrame) -> DataFrame:
    """Runs of missing hours in each hourly series of ``table``, and how many of them ``repaired`` fills.

    An hour counts as missing if the series usually trades then: the same hour of the same weekday has a bar in at
    least a tenth of the weeks from its first bar to its last. Only a bar ends a gap, so a night does not split it.
    """
    hours = table.where(F.col("TimeFrame") == HOURLY).select("Instrument", _unit("hour").alias("hour")).distinct()
    hours, an_hour = hours.checkpoint(), F.expr("INTERVAL 1 HOUR")
    weekday, clock, week = F.weekday("hour").alias("weekday"), F.hour("hour").alias("clock"), _unit("week", "hour")
    weeks = hours.groupBy("Instrument").agg(
        (F.timestamp_diff("DAY", F.min(week), F.max(week)) / 7 + 1).alias("weeks")
    )
    slots = hours.groupBy("Instrument", weekday, clock).agg(F.count_distinct(week).alias("traded"))
    slots = slots.join(weeks, "Instrument").where("10 * traded >= weeks").select("Instrument", "weekday", "clock")
    following = F.lead("hour").over(Window.partitionBy("Instrument").orderBy("hour"))
    holes = hours.withColumn("next", following).where(F.col("next") > F.col("hour") + an_hour)
    missing = holes.select(
        "Instrument", F.col("hour").alias("before"),
        F.explode(F.sequence(F.col("hour") + an_hour, F.col("next") - an_hour, an_hour)).alias("hour"),
    )
    missing = missing.select("*", weekday, clock).join(slots, ["Instrument", "weekday", "clock"], "left_semi")
    filled = drop_incomplete_bars(repaired.where(F.col("TimeFrame") == HOURLY)).select(
        "Instrument", _unit("hour").alias("hour"), F.lit(1).alias("filled")
    )
    return missing.join(filled.distinct(), ["Instrument", "hour"], "left").groupBy("Instrument", "before").agg(
        F.min("hour").alias("gap_start"), F.max("hour").alias("gap_end"), F.count("*").alias("missing_bars"),
        F.count("filled").alias("repaired_bars"),
    ).drop("before")


def weekly_context(table: DataFrame) -> DataFrame:
    """Every hourly bar with its instrument's newest weekly bar that was finished by then, however old.

    Weeks end on Monday 00:00 wall-clock. A weekly bar is matched to weeks rather than to bars: it applies from the
    week after its own until a newer one does.
    """
    dated = table.where(F.col("DateTime").isNotNull()).withColumn("week", _unit("week"))
    hourly = dated.where(F.col("TimeFrame") == HOURLY)
    prices = [F.col(p).alias(f"week_{p.lower()}") for p in PRICES]
    weekly = dedupe_keep_last(dated.where(F.col("TimeFrame") == WEEKLY), ["DateTime"], ["Instrument", "week"])
    finished = weekly.select(
        "Instrument", (F.col("week") + F.expr("INTERVAL 7 DAYS")).alias("week"), F.struct(F.col("DateTime").alias("week_start"), *prices).alias("bar")
    )
    asked = hourly.select("Instrument", "week").distinct().join(finished, ["Instrument", "week"], "full")
    so_far = Window.partitionBy("Instrument").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    known = asked.select("Instrument", "week", F.last("bar", ignorenulls=True).over(so_far).alias("bar"))
    return hourly.join(known, ["Instrument", "week"]).select("Instrument", "DateTime", *PRICES, "bar.*")

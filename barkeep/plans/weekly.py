"""Weekly bars derived from hourly ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.schema import BAR_COLUMNS, HOURLY, WEEKLY

DERIVED = "derived"


def refresh_weekly(bars: DataFrame) -> DataFrame:
    """The table's weekly bars, with those from the newest stored week on derived from hourly bars.

    The newest stored weekly bar may have been unfinished when it was stored, so its week is derived anew. Weeks
    start on Monday 00:00 wall-clock. Weeks without hourly bars keep their stored bars, as do all earlier weeks.
    """
    bars = bars.withColumn("week", F.date_trunc("week", "DateTime").cast("timestamp_ntz"))
    stored = bars.where(F.col("TimeFrame") == WEEKLY)
    newest = stored.groupBy("Instrument").agg(F.max("week").alias("newest"))
    weeks = (
        bars.where((F.col("TimeFrame") == HOURLY) & F.col("week").isNotNull())
        .groupBy("Instrument", "week")
        .agg(
            F.min_by("Open", "DateTime").alias("Open"), F.max("High").alias("High"),
            F.min("Low").alias("Low"), F.max_by("Close", "DateTime").alias("Close"),
        )
    )
    due = weeks.join(newest, "Instrument", "left").where("newest IS NULL OR week >= newest")
    derived = due.withColumns({"DateTime": F.col("week"), "TimeFrame": F.lit(WEEKLY), "Source": F.lit(DERIVED)})
    kept = stored.join(due.select("Instrument", "week"), ["Instrument", "week"], "left_anti")
    return kept.select(*BAR_COLUMNS).unionByName(derived.select(*BAR_COLUMNS))

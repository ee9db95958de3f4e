"""What was known about a bar at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.operators.dedupe import dedupe_keep_last
from barkeep.operators.filters import drop_incomplete_bars
from barkeep.schema import KEY, PRICES


def bar_versions(bars: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every version of each complete bar with the span in which it was current.

    ``arrivals`` holds one ``landed_at`` per ``fetch_seq``. A bar that repeats the values of the one before it is no
    new version; values that return after a change are one. ``valid_to`` is NULL for the current version.
    """
    last = dedupe_keep_last(drop_incomplete_bars(bars), ["pos"], [*KEY, "fetch_seq"])
    by_arrival = Window.partitionBy(*KEY).orderBy("fetch_seq")
    values = F.struct(*PRICES, "Source")
    changed = last.withColumn("before", F.lag(values).over(by_arrival)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(values)
    )
    return changed.join(arrivals, "fetch_seq").select(
        *KEY, F.row_number().over(by_arrival).cast("long").alias("version"), *PRICES, "Source",
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_arrival).alias("valid_to"),
    )

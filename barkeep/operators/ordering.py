"""Ordering, per-series top-n and trailing lookback windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.schema import KEY, SERIES


def bar_order(keys: Sequence[str] = KEY) -> list[Column]:
    """Stored order: ascending by key, missing values last (code-point string order)."""
    return [F.col(k).asc_nulls_last() for k in keys]


def sort_bars(bars: DataFrame) -> DataFrame:
    """Sort by Instrument, TimeFrame, DateTime ascending with NULL times last."""
    return bars.orderBy(*bar_order())


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based global position in ``order`` without a single-task window.

    The rows are range-partitioned on the order (so a large series is split
    across tasks by time), sorted within partitions and frozen with a reliable
    checkpoint. Each row's position is its ordinal inside its partition plus
    the number of rows in all earlier partitions; the per-partition counts
    are one row per partition.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumns(
        {"_pid": F.spark_partition_id().cast("long"), "_mid": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ordinal = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    numbered = tagged.join(offsets, "_pid").withColumn(
        name, (F.col("_off") + ordinal + 1).cast("long")
    )
    return numbered.drop("_pid", "_mid", "_off")


def latest_n_bars(bars: DataFrame, n: int, series: Sequence[str] = SERIES) -> DataFrame:
    """The ``n`` newest bars of every series with ``rank`` 1 for the newest.

    The rank filter is planned as a partial WindowGroupLimit before the
    shuffle, so each map task forwards at most ``n`` rows per series.
    """
    w = Window.partitionBy(*series).orderBy(F.col("DateTime").desc())
    return bars.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def lookback_bars(bars: DataFrame, as_of: Column, period: str = "7 days") -> DataFrame:
    """Bars with ``as_of - period < DateTime <= as_of`` (wall-clock comparison).

    ``as_of`` may be a literal or a scalar subquery such as
    ``runs.select(F.max("as_of")).scalar()``; either way the bounds are
    constants for the scan, so Parquet min/max statistics can skip data.
    """
    start = as_of - F.expr(f"INTERVAL {period}")
    return bars.where((F.col("DateTime") > start) & (F.col("DateTime") <= as_of))

"""The hourly merge on a table partitioned by timeframe and month.

A bar's key fixes its partition (TimeFrame and the calendar month of its
DateTime), so merging a partition's stored rows with the landed bars of that
partition gives exactly the full merge restricted to it. Only partitions
that receive at least one landed bar are read (a filter on the partition
columns) and rewritten (dynamic partition overwrite); every other
partition's files stay untouched.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.plans.merge import merge_hourly
from barkeep.schema import BAR_COLUMNS, BAR_SCHEMA

PARTITIONS = ["TimeFrame", "month"]
#: Folder names cannot tell an empty text from a missing one, so TimeFrame also stays in the files.
FOLDERS = ["timeframe_folder", "month"]
TOMBSTONE = "_tombstone"


def spread(df: DataFrame) -> DataFrame:
    """Range-partition rows by partition, instrument and time before writing.

    Spark samples the range bounds, so a month holding a large share of the
    rows (or one instrument's large share of a month) is split over many
    writers, while small months stay in one file; each file holds a sorted
    key range, which keeps its min/max statistics selective.
    """
    return df.repartitionByRange(*PARTITIONS, "Instrument", "DateTime")


def month_of(c: str = "DateTime"):
    """Calendar month ``YYYY-MM`` of a wall-clock time, independent of the session zone."""
    return F.substring(F.col(c).cast("string"), 1, 7)


def write_partitioned(bars: DataFrame, path: str) -> None:
    """Store bars partitioned by TimeFrame and month; rows without DateTime share a folder per TimeFrame."""
    rows = bars.withColumns({"timeframe_folder": F.col("TimeFrame"), "month": month_of(), TOMBSTONE: F.lit(False)})
    spread(rows).write.partitionBy(*FOLDERS).parquet(path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows of a partitioned table (partition columns kept, tombstones dropped)."""
    schema = T.StructType([*BAR_SCHEMA.fields]).add("row_seq", T.LongType()).add(TOMBSTONE, T.BooleanType())
    for name in FOLDERS:  # declared, so that no text is taken for a number or date
        schema = schema.add(name, T.StringType())
    return spark.read.schema(schema).parquet(path).where(~F.col(TOMBSTONE)).drop(TOMBSTONE)


def in_partitions(touched: DataFrame) -> Column:
    """A filter on the partition columns alone, so that a scan lists only these partitions.

    ``touched`` is collected: one row per timeframe, with at most one month per calendar month of its bars.
    """
    months = touched.groupBy("TimeFrame").agg(F.collect_set("month").alias("months")).collect()
    return reduce(
        or_,
        [F.col("timeframe_folder").eqNullSafe(r.TimeFrame or None) & F.col("month").isin(r.months) for r in months],
        F.lit(False),
    )


def merge_into_partitions(spark: SparkSession, path: str, delta: DataFrame) -> None:
    """Rewrite only the partitions that receive landed bars, in place.

    ``delta`` must carry ``fetch_seq`` and ``pos``; the stored table must
    carry ``row_seq`` for line order. Partitions that receive only
    incomplete bars are still rewritten (their incomplete stored rows go).
    """
    delta = delta.where(F.col("DateTime").isNotNull()).withColumn("month", month_of())
    touched = delta.select(*PARTITIONS).distinct().checkpoint()
    stored = read_partitioned(spark, path).where(in_partitions(touched))
    merged = merge_hourly(stored.drop(*FOLDERS), delta.drop("month")).withColumns(
        {"month": month_of(), "row_seq": F.lit(None).cast("long"), TOMBSTONE: F.lit(False)}
    )
    columns = [*BAR_COLUMNS, "row_seq", "month", TOMBSTONE]
    # Materialize before overwriting: the rewrite reads the partitions it replaces.
    merged = merged.select(*columns).checkpoint()
    # A touched partition left without rows gets one tombstone row, so the
    # overwrite replaces its old files instead of leaving them in place.
    emptied = touched.join(merged.select(*PARTITIONS).distinct(), PARTITIONS, "left_anti")
    tombstones = emptied.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in BAR_SCHEMA.fields if f.name != "TimeFrame"],
        "TimeFrame", "month", F.lit(None).cast("long").alias("row_seq"), F.lit(True).alias(TOMBSTONE),
    )
    rewritten = merged.unionByName(tombstones.select(*columns)).withColumn("timeframe_folder", F.col("TimeFrame"))
    writer = spread(rewritten).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*FOLDERS).parquet(path)

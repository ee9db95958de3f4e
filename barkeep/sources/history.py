"""The stored bar table: reading and typing it.

The stored table is text on disk (CSV) or Parquet. Columns are taken by
name, never by position; extra columns pass through. ``row_seq`` carries line
order, which decides which of two stored copies of a key is the later one.
"""

from __future__ import annotations

import csv
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from barkeep.functions.timestamps import iso_datetime, mixed_datetime
from barkeep.operators.columns import enforce_bar_types
from barkeep.schema import BAR_COLUMNS

#: Where a scan found a line: its file, the start of its split, and its place among the lines of the scan.
SCAN = ["_file", "_block", "_line"]

# How the stored DateTime text is parsed.
#   mixed:  ISO (fraction kept) or month-first; other text gives NULL
#   strict: like mixed, but other text fails the job
#   whole:  ISO only, fraction cut to whole seconds; other text gives NULL
DATETIME_MODES = ("mixed", "strict", "whole")


def read_history(spark: SparkSession, path: str, fmt: str = "parquet", number_lines: bool = True) -> DataFrame:
    """Load the stored table; a missing path raises an error before any write.

    CSV is read with a header and all-text columns, then prices are cast
    strictly (bad price text fails the job) and empty fields become NULL.
    A CSV without ``row_seq`` gets one from its scan position, which a
    reader that does not merge can save with ``number_lines=False``.
    """
    if fmt == "csv":
        typed = enforce_bar_types(_read_by_header(spark, path))
        if "row_seq" not in typed.columns:
            return (with_line_order(typed) if number_lines else typed).drop(*SCAN)
        return typed.withColumn("row_seq", F.col("row_seq").cast("long")).drop(*SCAN)
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported history format {fmt!r}")


def _read_by_header(spark: SparkSession, path: str) -> DataFrame:
    """All files of a CSV table as text, each read by its own header, with the place of every line.

    Spark reads all files in the column order of one of them. So the headers are collected first, one for each
    order that occurs, and each file's cells are then taken by name. A column that a file lacks is NULL there.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
             F.monotonically_increasing_id().alias("_line")]
    lines = spark.read.text(path).select("value", *place).where("_block = 0")
    headers = lines.groupBy("_file").agg(F.min_by("value", "_line").alias("_header"))
    layouts = {row[0]: next(csv.reader([row[0]])) for row in headers.select("_header").distinct().collect()}
    names = list(dict.fromkeys(name for layout in layouts.values() for name in layout))
    if len(layouts) < 2:
        return spark.read.option("header", True).option("inferSchema", False).csv(path).select(*map(_quoted, names), *place)
    width = max(map(len, layouts.values()))
    cells = spark.read.schema(", ".join(f"_{i} string" for i in range(width))).csv(path).select("*", *place)

    def cell(name: str) -> Column:
        found = [F.when(F.col("_header") == header, F.col(f"_{layout.index(name)}"))
                 for header, layout in layouts.items() if name in layout]
        return F.coalesce(*found).alias(name)

    is_header = reduce(or_, [
        (F.col("_header") == header) & reduce(and_, [F.col(f"_{i}").eqNullSafe(name or None) for i, name in enumerate(layout)])
        for header, layout in layouts.items()
    ])
    return cells.join(headers, "_file").where(~is_header).select(*map(cell, names), *SCAN)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_line_order(scan: DataFrame) -> DataFrame:
    """Add ``row_seq``: the 1-based line position across all files of a text scan, which carries the ``SCAN`` columns.

    Files are ordered by path (Spark names the parts of one write in order),
    lines within a file by the start of their split and their ordinal in it.
    The ordinal comes from ``monotonically_increasing_id`` evaluated at the
    scan, and the positions from a range-partitioned numbering, so no single
    task sees the whole table.
    """
    from barkeep.operators.ordering import number_rows

    return number_rows(scan, [F.col(name) for name in SCAN], name="row_seq")


def import_history(history: DataFrame, mode: str = "mixed") -> DataFrame:
    """Type the DateTime text of the stored table; nothing is dropped or merged.

    Prices, Instrument, TimeFrame and Source pass through unchanged, and so do
    extra columns. See ``DATETIME_MODES`` for the parsing rules.
    """
    if mode not in DATETIME_MODES:
        raise ValueError(f"unknown DateTime mode {mode!r}")
    text = F.col("DateTime").cast("string")
    if isinstance(history.schema["DateTime"].dataType, TimestampNTZType):
        parsed = F.date_trunc("second", "DateTime").cast("timestamp_ntz") if mode == "whole" else F.col("DateTime")
    elif mode == "whole":
        parsed = iso_datetime(text, keep_fraction=False)
    else:
        parsed = mixed_datetime(text, strict=(mode == "strict"))
    typed = history.withColumn("DateTime", parsed)
    front = ["row_seq"] if "row_seq" in typed.columns else []
    rest = [c for c in typed.columns if c not in front and c not in BAR_COLUMNS]
    return typed.select(*front, *BAR_COLUMNS, *rest)

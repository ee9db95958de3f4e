"""Writers for the stored bar table.

A job never overwrites the table it reads: each result goes to a new folder,
and Spark's commit protocol marks it complete (``_SUCCESS``) only when every
task has committed. Rows written are counted with an observation on the
write itself, not with a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from barkeep.operators.ordering import bar_order
from barkeep.schema import BAR_COLUMNS

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_history(
    bars: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    sort: bool | None = None,
) -> int:
    """Write the table to a new folder and return the number of rows written.

    CSV gets a header, the stored column order, ``YYYY-MM-DD HH:MM:SS`` times
    and empty fields for missing values, and is written in stored order
    (range-partitioned, so a large series spreads over many files). Parquet
    is sorted by key within each task only: files stay key-ordered for
    min/max skipping, and no second full shuffle is spent on a global order
    that Parquet readers do not see. ``sort`` overrides the choice: True for
    global order, False for none.
    """
    columns = [c for c in BAR_COLUMNS if c in bars.columns] + [c for c in bars.columns if c not in BAR_COLUMNS]
    out = bars.select(*columns)
    if sort is True or (sort is None and fmt == "csv"):
        out = out.orderBy(*bar_order())
    elif sort is None and all(k in out.columns for k in ("Instrument", "TimeFrame", "DateTime")):
        out = out.sortWithinPartitions(*bar_order())
    obs = Observation("rows_written")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("timestampNTZFormat", CSV_TIME_FORMAT).option(
            "nullValue", ""
        ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return int(obs.get.get("rows", 0))

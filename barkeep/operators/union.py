"""UNION ALL by column name with a side tag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_bars(*frames: DataFrame, tag: str | None = "layer") -> DataFrame:
    """Stack frames by column name, keeping every row.

    Columns missing on one side become NULL there. With ``tag`` set, each
    frame's rows get its 0-based index in that column, which later orders
    "stored before landed".
    """
    tagged = [
        f.withColumn(tag, F.lit(i).cast("int")) if tag else f for i, f in enumerate(frames)
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)

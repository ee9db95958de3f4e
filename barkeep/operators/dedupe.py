"""Keyed deduplication that keeps the whole last-arrived row.

"Last" is an explicit order, never the physical row order. The plan is a
``row_number() = 1`` window over the key: Spark plans it as a partial
WindowGroupLimit before the shuffle and a final one after it, so each map
task already reduces its copies of a key to one row and a hot key does not
arrive whole at one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.schema import KEY


def dedupe_keep_last(df: DataFrame, order: Sequence[str], keys: Sequence[str] = KEY) -> DataFrame:
    """One row per key: the row greatest in ``order`` (NULL keys group together)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

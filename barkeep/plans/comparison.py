"""Two copies of the stored table side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.functions.prices import nan_to_null
from barkeep.operators.dedupe import dedupe_keep_last
from barkeep.schema import KEY, PRICES


def disagreements(table: DataFrame, csv: DataFrame) -> DataFrame:
    """Keys on which the last lines of the two copies differ, or that only one of them has.

    Both carry ``row_seq`` and typed times in whole seconds; lines without a time are left out. Missing values equal
    each other and nothing else.
    """

    def last(copy: DataFrame, name: str) -> DataFrame:
        rows = dedupe_keep_last(copy.where(F.col("DateTime").isNotNull()), ["row_seq"], KEY)
        prices = [nan_to_null(p).alias(f"{name}_{p.lower()}") for p in PRICES]
        return rows.select(*[F.col(k).alias(f"{name}_key_{k}") for k in KEY], *prices, F.col("Source").alias(f"{name}_source"), F.lit(True).alias(f"in_{name}"))

    both = last(table, "table").join(
        last(csv, "csv"), [F.col(f"table_key_{k}").eqNullSafe(F.col(f"csv_key_{k}")) for k in KEY], "full"
    )
    fields = [*map(str.lower, PRICES), "source"]
    same = F.lit(True)
    for field in fields:
        same &= F.col(f"table_{field}").eqNullSafe(F.col(f"csv_{field}"))
    status = (
        F.when(F.col("in_csv").isNull(), "only_table").when(F.col("in_table").isNull(), "only_csv").when(~same, "different")
    )
    key = [F.coalesce(f"table_key_{k}", f"csv_key_{k}").alias(k) for k in KEY]
    return both.select(
        *key, status.alias("status"), *[f"table_{field}" for field in fields], *[f"csv_{field}" for field in fields]
    ).where("status IS NOT NULL")

"""Embedding rows as integer vectors of one width."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def integer_vectors(rows: DataFrame, columns: list[Column], vector: str, scale: int, multiple: int) -> DataFrame:
    """Return `columns` and `values`, which holds floor(scale * x) for every component x of the vector.

    Rows whose vector is null or holds a null or non-finite component are left out. Shorter vectors are filled
    with zeros up to the longest one's length, and all of them up to a multiple of `multiple`.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    longest = rows.where(F.col(vector).isNotNull()).agg(F.max(F.size(vector))).first()[0] or 1
    width = -(-longest // multiple) * multiple
    filled = F.concat(scaled, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))
    return rows.where(F.col(vector).isNotNull() & finite).select(*columns, filled.alias("values"))


def matrix(column: pa.Array, dtype: type = np.int64) -> np.ndarray:
    """A list column whose lists all have one length as a matrix with a row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)

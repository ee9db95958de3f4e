"""Correlations between series of returns, worked out for two blocks of series at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Returns that differ by less count as equal.
STEADY = 1e-12
_RESULT = "instrument_a string, instrument_b string, hours long, correlation double"


def pair_correlations(returns: DataFrame, block: int = 64) -> DataFrame:
    """The Pearson correlation of every two instruments' returns over the hours that both have, if those are at least two.

    ``returns`` has one row for each Instrument and hour, with its ``change``. A task holds the returns of two blocks of
    about ``block`` instruments, so its size depends on the calendar and not on the number of instruments. The
    correlation is null where one of the two has the same return throughout.
    """
    hour = (F.unix_micros(F.col("hour").cast("timestamp")) / F.lit(3_600_000_000)).cast("int")
    series = returns.where("Instrument IS NOT NULL").groupBy("Instrument").agg(
        F.collect_list(F.struct(hour.alias("hour"), "change")).alias("returns")
    ).checkpoint()
    blocks = series.count() // block + 1
    own, all_blocks = F.pmod(F.hash("Instrument"), F.lit(blocks)), F.sequence(F.lit(0), F.lit(blocks - 1))
    dealt = series.select("Instrument", "returns.hour", "returns.change", own.alias("own"), F.explode(all_blocks).alias("other"))
    return dealt.groupBy(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).applyInArrow(
        _correlate, _RESULT
    )


def _correlate(key: tuple[pa.Scalar, pa.Scalar], series: pa.Table) -> pa.Table:
    """Sums over the common hours of all pairs are matrix products; pairs for which these are too coarse go singly."""
    hours = np.unique(series["hour"].combine_chunks().flatten().to_numpy())

    def grid(block: int) -> tuple[list[str], np.ndarray, np.ndarray]:
        rows = series.filter(pc.equal(series["own"], block))
        change, there = np.zeros((2, len(rows), len(hours)))
        for i, (at, values) in enumerate(zip(rows["hour"], rows["change"], strict=True)):
            places, values = np.searchsorted(hours, at.values.to_numpy()), values.values.to_numpy()
            change[i, places], there[i, places] = values - values.mean(), 1
        return rows["Instrument"].to_pylist(), change, there

    (names_a, a, in_a), (names_b, b, in_b) = (grid(block.as_py()) for block in key)
    n = in_a @ in_b.T
    sum_a, sum_b, squares_a, squares_b = a @ in_b.T, in_a @ b.T, a**2 @ in_b.T, in_a @ (b**2).T
    with np.errstate(all="ignore"):
        spread_a, spread_b = squares_a - sum_a**2 / n, squares_b - sum_b**2 / n
        found = (a @ b.T - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
    sound = (spread_a > 1e-4 * squares_a) & (spread_b > 1e-4 * squares_b) & (np.minimum(spread_a, spread_b) > n * STEADY**2)
    rows = []
    for i, j in np.argwhere(n >= 2):
        one, two = names_a[i], names_b[j]
        if one < two or key[0] != key[1]:
            value = found[i, j] if sound[i, j] else _correlation(*(x[(in_a[i] * in_b[j]) > 0] for x in (a[i], b[j])))
            rows.append((min(one, two), max(one, two), int(n[i, j]), None if value is None else min(1.0, max(-1.0, float(value)))))
    columns = zip(*rows) if rows else [()] * 4
    types = [pa.string(), pa.string(), pa.int64(), pa.float64()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["instrument_a", "instrument_b", "hours", "correlation"])


def _correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    if min(np.ptp(x), np.ptp(y)) < STEADY:
        return None
    x, y = x - x.mean(), y - y.mean()
    return (x @ y) / np.sqrt((x @ x) * (y @ y))

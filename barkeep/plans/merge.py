"""The three ways bars enter the stored table.

* :func:`seed_table` builds the table from scratch and keeps repeated keys.
* :func:`merge_hourly` drops incomplete rows on both sides, then the whole
  last-arrived row wins per key.
* :func:`merge_backfill` applies no completeness filter, so an incomplete
  landed bar replaces a good stored one.

"Last" is explicit: stored rows (by ``row_seq``) come before landed rows
(by ``fetch_seq, pos``). Each merge is one hash exchange on the key with a
partial top-1 per key before it (see :mod:`barkeep.operators.dedupe`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.operators.dedupe import dedupe_keep_last
from barkeep.operators.filters import drop_incomplete_bars, drop_missing_close
from barkeep.operators.union import union_bars
from barkeep.schema import BAR_COLUMNS, KEY

ARRIVAL = ["layer", "_seq", "_pos"]


def _extras(df: DataFrame, drop: tuple[str, ...]) -> list[str]:
    return [c for c in df.columns if c not in BAR_COLUMNS and c not in drop]


def stored_side(history: DataFrame) -> DataFrame:
    """Stored rows with their arrival order (``row_seq``) and extra columns."""
    extras = _extras(history, ("row_seq",))
    return history.select(
        *BAR_COLUMNS, *extras, F.col("row_seq").alias("_seq"), F.lit(0).cast("int").alias("_pos")
    )


def landed_side(delta: DataFrame) -> DataFrame:
    """Landed rows with their arrival order ``(fetch_seq, pos)``."""
    return delta.select(*BAR_COLUMNS, F.col("fetch_seq").alias("_seq"), F.col("pos").alias("_pos"))


def _merge(history: DataFrame, delta: DataFrame, complete_only: bool) -> DataFrame:
    both = union_bars(stored_side(history), landed_side(delta), tag="layer")
    if complete_only:
        both = drop_incomplete_bars(both)
    merged = dedupe_keep_last(both, ARRIVAL, KEY)
    keep = [c for c in merged.columns if c not in ARRIVAL]
    return merged.select(*keep)


def merge_hourly(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Hourly merge: complete bars only, then the last row per key wins whole.

    ``history`` must already have DateTime cut to whole seconds (rows whose
    text did not parse have a NULL DateTime and are dropped here), as must
    ``delta``. Extra stored columns are kept and are NULL on landed rows.
    """
    return _merge(history, delta, complete_only=True)


def merge_streamed(table: DataFrame, delta: DataFrame) -> DataFrame:
    """The hourly merge of bars from a stream, which come after all rows that no stream brought.

    Rows keep their place in the stream, so that bars merged later but landed earlier do not win.
    """
    absent = {name: F.lit(None).cast("long") for name in ("stream_seq", "stream_pos") if name not in table.columns}
    order = ["stream_seq", "stream_pos", "row_seq"]
    landed = delta.select(*BAR_COLUMNS, F.col("fetch_seq").alias("stream_seq"), F.col("pos").cast("long").alias("stream_pos"))
    both = union_bars(table.withColumns(absent).select(*BAR_COLUMNS, *order), landed, tag=None)
    return dedupe_keep_last(drop_incomplete_bars(both), order, KEY).drop("row_seq")


def merge_backfill(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Backfill merge: no completeness filter; NULL DateTime is one key value."""
    return _merge(history, delta, complete_only=False)


def seed_table(bars: DataFrame) -> DataFrame:
    """The seed result: bars with Close, DateTime and Open; repeated keys kept."""
    return drop_incomplete_bars(drop_missing_close(bars)).select(*BAR_COLUMNS)

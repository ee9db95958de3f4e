"""Merging what streams have logged into the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.plans.merge import merge_streamed
from barkeep.sources.history import import_history
from barkeep.sources.store import CLEAN, StoredTable


def merge_logged(store: StoredTable, log: DataFrame, job: str = "stream_upsert") -> int | None:
    """Merge all logged bars that no publication of the table includes yet, in one merge; return the table's size.

    ``log`` holds bars with the ``batch`` in which they were logged. Publications name the batches and runs whose
    bars they include, so no bar is merged twice, and a run that is registered late still brings its bars of earlier
    batches. Without a new bar nothing is written and the result is None.
    """
    done = store.publications().select(F.explode("merged").alias("of")).select("of.batch", "of.run_id")
    pending = log.select("batch", "run_id").distinct().join(done, ["batch", "run_id"], "left_anti").collect()
    if not pending:
        return None
    chosen = store.spark.createDataFrame(pending, "batch string, run_id long")  # one row for each run and batch
    bars = log.where(F.col("batch").isin(sorted({r.batch for r in pending}))).join(chosen, ["batch", "run_id"])
    rows = store.merge(
        bars, job, lambda stored, landed: merge_streamed(import_history(stored, "whole"), landed), CLEAN, pending
    )
    return rows and rows[1]

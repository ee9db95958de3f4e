"""The slot-wise replay against a run-by-run loop over whole tables.

The loop below applies each run to the entire table in pandas, exactly as
the merge rules read: an hourly run cuts every stored time to whole seconds,
drops rows lacking DateTime, Open or Close and keeps the last row per key; a
backfill run keeps the last row per key with no filter; the table is sorted
after every merge. It is slow but obviously right, and the small tables
keep it fast enough.
"""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barkeep import jobs
from barkeep.operators.filters import drop_incomplete_bars
from barkeep.plans import extract
from barkeep.schema import BAR_COLUMNS, KEY
from barkeep.sources.history import import_history
from barkeep.sources.landed import Landed
from tests.compare import norm_rows
from tests.conftest import data_dir


def _loop(table: pd.DataFrame, runs: pd.DataFrame, hourly: pd.DataFrame, backfill: pd.DataFrame) -> pd.DataFrame:
    for run in runs.sort_values(["as_of", "run_id"]).itertuples():
        source = hourly if run.kind == "hourly" else backfill
        bars = source[source["run_id"] == run.run_id].sort_values(["fetch_seq", "pos"])
        if bars.empty:
            continue
        if run.kind == "hourly":
            table = table.assign(DateTime=table["DateTime"].dt.floor("s"))
            both = pd.concat([table, bars[BAR_COLUMNS]], ignore_index=True)
            both = both.dropna(subset=["DateTime", "Open", "Close"])
        else:
            both = pd.concat([table, bars[BAR_COLUMNS]], ignore_index=True)
        both = both.drop_duplicates(subset=KEY, keep="last")
        table = both.sort_values(KEY, na_position="last").reset_index(drop=True)
    return table


def _inputs(spark, folder):
    L = Landed.at(spark, data_dir(folder))
    runs = L.fetch_runs.select("run_id", "kind", "as_of").toPandas()
    hourly = extract.hourly_bars(L).toPandas()
    backfill = extract.backfill_bars(L).toPandas()
    return L, runs, hourly, backfill


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_runs_equals_run_by_run_loop(spark, folder):
    L, runs, hourly, backfill = _inputs(spark, folder)
    start = import_history(L.bar_history, "mixed").toPandas().sort_values("row_seq")[BAR_COLUMNS]
    want = _loop(start, runs[runs["kind"].isin(["hourly", "backfill"])], hourly, backfill)
    got = jobs.replay_runs(spark, data_dir(folder))
    assert norm_rows(r for r in got.collect()) == norm_rows(want.itertuples(index=False))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebuild_from_seed_equals_run_by_run_loop(spark, folder):
    L, runs, hourly, backfill = _inputs(spark, folder)
    seed = drop_incomplete_bars(extract.seed_bars(L)).toPandas()
    seed = seed.sort_values([*KEY, "fetch_seq", "pos"])[BAR_COLUMNS]
    last_seed = runs.loc[runs["kind"] == "seed", "as_of"].max()
    later = runs[runs["kind"].isin(["hourly", "backfill"]) & (runs["as_of"] > last_seed)]
    want = _loop(seed, later, hourly, backfill)
    got = jobs.rebuild_from_seed(spark, data_dir(folder))
    assert norm_rows(r for r in got.collect()) == norm_rows(want.itertuples(index=False))


def test_replay_with_fractional_times_and_no_bars(spark):
    """Made-up rows: sub-second stored times collapse at the first hourly run; empty runs do nothing."""
    from barkeep.plans.replay import replay, stored_start

    hist = spark.createDataFrame(
        [
            (1, "2024-01-02 09:00:00.500", 1.0, 2.0, 0.5, 1.5, "AAA", "1h", "yfinance"),
            (2, "2024-01-02 09:00:00", 1.1, 2.1, 0.6, None, "AAA", "1h", "yfinance"),
            (3, "2024-01-02 10:00:00", 3.0, 3.0, 3.0, 3.0, "AAA", "1h", "yfinance"),
            (4, None, 4.0, 4.0, 4.0, 4.0, "AAA", "1h", "yfinance"),
        ],
        "row_seq long, DateTime string, Open double, High double, Low double, Close double, "
        "Instrument string, TimeFrame string, Source string",
    )
    start = stored_start(import_history(hist, "mixed"))
    runs = spark.createDataFrame(
        [(10, "backfill", "2024-01-03 00:00:00"), (11, "hourly", "2024-01-04 00:00:00"), (12, "hourly", "2024-01-05 00:00:00")],
        "run_id long, kind string, as_of string",
    ).withColumn("as_of", F.col("as_of").cast("timestamp_ntz"))
    bar_schema = "run_id long, fetch_seq long, pos int, DateTime timestamp_ntz, Open double, High double, Low double, " \
                 "Close double, Instrument string, TimeFrame string, Source string"
    backfill = spark.createDataFrame(
        [(10, 100, 0, None, None, 1.0, 1.0, 9.0, "AAA", "1h", "TwelveData")], bar_schema
    ).withColumn("DateTime", F.lit("2024-01-02 10:00:00").cast("timestamp_ntz"))
    hourly = spark.createDataFrame(
        [(11, 200, 0, None, 7.0, 7.0, 7.0, 7.0, "BBB", "1h", "TwelveData")], bar_schema
    ).withColumn("DateTime", F.lit("2024-01-02 11:00:00").cast("timestamp_ntz"))
    got = sorted((r.Instrument, str(r.DateTime), r.Open, r.Close) for r in replay(start, runs, hourly, backfill).collect())
    # Backfill replaces 10:00 with a bar lacking Open; the hourly run then drops it and the
    # NULL-time row, and collapses 09:00:00.500 and 09:00:00 into one complete bar.
    assert got == [("AAA", "2024-01-02 09:00:00", 1.0, 1.5), ("BBB", "2024-01-02 11:00:00", 7.0, 7.0)]

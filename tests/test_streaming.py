"""Streams over landed files equal the batch jobs, across stops and restarts.

The landed tables are split by fetch_seq (arrival order) into several files
that land in two waves; each wave is processed by a fresh available-now run
that resumes from the checkpoint, one file per micro-batch.
"""

from __future__ import annotations

import glob
import os
from datetime import datetime
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from barkeep import jobs
from barkeep.sources.landed import Landed
from barkeep.streaming.ingest import (
    RESPONSE_TABLES, StreamingLanded, current_counts, feed_count_log, hourly_delta_log, landed_bar_log,
    quarantine_log, read_delta_log, run_to_end,
)
from barkeep.plans import extract
from barkeep.schema import LANDED_SCHEMA
from barkeep.sources.store import StoredTable
from barkeep.streaming.table import merge_logged
from tests.compare import norm_rows
from tests.conftest import data_dir

FOLDER = "sf0.001"
PARTS = 4


@pytest.fixture(scope="module")
def landing(spark):
    src = data_dir(FOLDER)
    root = tempfile.mkdtemp(prefix="barkeep-landing-")
    seqs = sorted(
        r[0] for r in spark.read.parquet(f"{src}/series_payloads.parquet").select("fetch_seq")
        .unionByName(spark.read.parquet(f"{src}/quote_frames.parquet").select("fetch_seq"))
        .unionByName(spark.read.parquet(f"{src}/quote_blocks.parquet").select("fetch_seq"))
        .distinct().collect()
    )
    bounds = [seqs[(i * len(seqs)) // PARTS] for i in range(1, PARTS)]
    staged = {}
    for name in RESPONSE_TABLES:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        chunk = F.lit(0)
        for b in bounds:
            chunk = chunk + (F.col("fetch_seq") >= b).cast("int")
        for i in range(PARTS):
            out = f"{root}/staged/{name}/{i}"
            df.where(chunk == i).coalesce(1).write.parquet(out)
            staged[(name, i)] = sorted(glob.glob(f"{out}/*.parquet"))
        os.makedirs(f"{root}/landing/{name}")

    def land(parts):
        for name in RESPONSE_TABLES:
            for i in parts:
                for j, f in enumerate(staged[(name, i)]):
                    shutil.copy(f, f"{root}/landing/{name}/chunk{i:02d}-{j:02d}.parquet")

    return root, land


def _streams(spark, root):
    sources = {n: f"{root}/landing/{n}" for n in RESPONSE_TABLES}
    return StreamingLanded(spark, data_dir(FOLDER), sources=sources, max_files=1)


def test_bars_of_late_runs_and_stepped_clocks_reach_the_table(spark):
    """Bars made up for the test: the run registered last and the batch with the oldest clock both count."""
    out = tempfile.mkdtemp(prefix="barkeep-late-")
    columns = "DateTime timestamp_ntz, Open double, High double, Low double, Close double, Instrument string, TimeFrame string, Source string"
    at, later = datetime(2024, 1, 1, 9), datetime(2024, 1, 1, 10)

    def bar(when, price, batch, run, seq):
        return (when, price, price, price, price, "AAA", "1h", "yfinance", batch, run, seq, 0)

    rows = [bar(at, 3.0, "at-12", 1, 30), bar(at, 1.0, "at-12", 2, 10), bar(later, 2.0, "at-11", 1, 40)]
    log = spark.createDataFrame(rows, f"{columns}, batch string, run_id long, fetch_seq long, pos int")
    store = StoredTable(spark, out, spark.createDataFrame([], f"row_seq long, {columns}"))
    assert merge_logged(store, log.where("run_id = 1 AND fetch_seq = 30")) == 1
    assert merge_logged(store, log.where("run_id = 1")) == 2  # the clock stepped back between the batches
    assert merge_logged(store, log) == 2  # run 2 is registered only now, but its bar had arrived first
    assert merge_logged(store, log) is None
    assert {(r.DateTime, r.Close) for r in store.bars().collect()} == {(at, 3.0), (later, 2.0)}


def test_streams_survive_restarts_and_equal_batch(spark, landing):
    root, land = landing
    out = tempfile.mkdtemp(prefix="barkeep-streams-")
    L = Landed.at(spark, data_dir(FOLDER))
    store = StoredTable(spark, f"{out}/table", L.bar_history)

    def wave():
        S = _streams(spark, root)
        run_to_end(landed_bar_log(S, f"{out}/log", f"{out}/ck/log"))
        run_to_end(quarantine_log(S, f"{out}/quarantine", f"{out}/ck/quarantine"))
        run_to_end(feed_count_log(S, f"{out}/counts", f"{out}/ck/counts"))
        run_to_end(hourly_delta_log(S, f"{out}/delta", f"{out}/ck/delta"))
        merge_logged(store, read_delta_log(L, f"{out}/delta"))

    land(range(PARTS // 2))
    wave()
    land(range(PARTS // 2, PARTS))
    wave()
    wave()  # a restart with nothing new changes nothing

    d = data_dir(FOLDER)
    log = extract.with_run_kind(spark.read.parquet(f"{out}/log").select(*jobs.LANDED_COLUMNS), L)
    assert norm_rows(log.collect()) == norm_rows(
        jobs.landed_bars(spark, d).collect()
    )
    assert norm_rows(spark.read.parquet(f"{out}/quarantine").drop("body").collect()) == norm_rows(
        jobs.payload_quarantine(spark, d).collect()
    )
    assert norm_rows(current_counts(spark.read.parquet(f"{out}/counts"), L).collect()) == norm_rows(
        jobs.feed_counts(spark, d).collect()
    )
    assert norm_rows(store.bars().collect()) == norm_rows(jobs.hourly_upsert(spark, d).collect())
    assert store.publications().count() == 2  # one for each wave that brought bars


def test_a_further_call_reads_only_new_files_and_batch_jobs_share_the_table(spark, landing):
    root, land = landing
    for name in RESPONSE_TABLES:  # start with what landed first
        for file in glob.glob(f"{root}/landing/{name}/*"):
            os.remove(file)
    land(range(PARTS - 1))
    d, out = data_dir(FOLDER), tempfile.mkdtemp(prefix="barkeep-resume-")
    sources = {name: f"{root}/landing/{name}" for name in RESPONSE_TABLES}
    store = StoredTable(spark, out, Landed.at(spark, d).bar_history)
    jobs.stream_upsert(spark, d, store, sources)
    logged = set(glob.glob(f"{out}/stream/bars/batch=*"))
    first = store.newest()
    jobs.stream_upsert(spark, d, store, sources)
    assert store.newest() == first and set(glob.glob(f"{out}/stream/bars/batch=*")) == logged
    land([PARTS - 1])
    jobs.stream_upsert(spark, d, store, sources)
    added = spark.read.schema(LANDED_SCHEMA).parquet(*(set(glob.glob(f"{out}/stream/bars/batch=*")) - logged))
    before = {r[0] for f in logged for r in spark.read.parquet(f).select("fetch_seq").distinct().collect()}
    assert before.isdisjoint(r.fetch_seq for r in added.select("fetch_seq").distinct().collect())
    kept = {(p.folder, p.month) for p in first.parts} & {(p.folder, p.month) for p in store.newest().parts}
    assert kept, "months without new bars stay where they were"
    assert norm_rows(store.bars().collect()) == norm_rows(jobs.hourly_upsert(spark, d).collect())
    repaired = jobs.backfill_repair(spark, d, store)
    assert norm_rows(jobs.stream_upsert(spark, d, store, sources).collect()) == norm_rows(repaired.collect())


def test_stream_starts_on_an_empty_landing_folder_with_declared_schemas(spark):
    src = data_dir(FOLDER)
    root = tempfile.mkdtemp(prefix="barkeep-empty-landing-")
    schemas = {n: spark.read.parquet(f"{src}/{n}.parquet").schema for n in RESPONSE_TABLES}
    for n in RESPONSE_TABLES:
        os.makedirs(f"{root}/landing/{n}")
    S = StreamingLanded(spark, src, sources={n: f"{root}/landing/{n}" for n in RESPONSE_TABLES}, schemas=schemas)
    run_to_end(landed_bar_log(S, f"{root}/log", f"{root}/ck"))
    assert spark.read.schema("run_id long").parquet(f"{root}/log").count() == 0

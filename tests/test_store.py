"""Jobs that read and publish one stored table."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barkeep import jobs
from barkeep.plans import extract, merge
from barkeep.plans.partitioned import read_partitioned, write_partitioned
from barkeep.plans.versions import bar_versions
from barkeep.plans.weekly import refresh_weekly
from barkeep.schema import BAR_COLUMNS, BAR_SCHEMA
from barkeep.session import scratch_path
from barkeep.sources.history import import_history, read_history
from barkeep.sources.landed import Landed
from barkeep.sources.store import CLEAN, UNIQUE, StoredTable
from tests.compare import norm_rows
from tests.conftest import data_dir


def bar(time, open_, high, low, close, frame="1h", source="yfinance", name="A"):  # made-up bars
    return datetime.fromisoformat(time), open_, high, low, close, name, frame, source


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_job_builds_on_what_the_one_before_published(spark, folder):
    L = Landed.at(spark, data_dir(folder))
    store = StoredTable(spark, scratch_path(spark, "cycle"), L.bar_history)
    got = jobs.maintenance_cycle(spark, data_dir(folder), store)
    lines = Window.orderBy("Instrument", "TimeFrame", "DateTime", "fetch_seq", "pos")
    seed = merge.drop_incomplete_bars(extract.seed_bars(L)).withColumn("row_seq", F.row_number().over(lines))
    first = merge.merge_hourly(import_history(seed.select(*BAR_COLUMNS, "row_seq"), "whole"), extract.hourly_bars(L))
    second = merge.merge_backfill(first.withColumn("row_seq", F.lit(0)), extract.backfill_bars(L))
    in_time = second.withColumn("row_seq", F.unix_micros(F.col("DateTime").cast("timestamp")))
    want = merge.merge_hourly(import_history(in_time, "whole"), extract.hourly_bars(L)).select(*BAR_COLUMNS)
    assert norm_rows(got.collect()) == norm_rows(want.collect())
    assert [r.job for r in store.publications().orderBy("version").collect()] == [
        "seed_history", "hourly_upsert", "backfill_repair", "hourly_upsert",
    ]


def test_a_result_without_rows_leaves_the_table(spark, tmp_path):
    first = spark.createDataFrame([bar("2024-01-05", 1.0, 1.0, 1.0, 1.0)], BAR_SCHEMA).withColumn("row_seq", F.lit(1))
    store = StoredTable(spark, str(tmp_path), first)
    assert store.publish(first.limit(0), "seed", even_empty=False) == 0
    assert store.publications().isEmpty() and store.bars().count() == 1
    store.publish(first.unionByName(first), "hourly")
    again = StoredTable(spark, str(tmp_path), first)
    assert again.bars().count() == 2


def test_the_seed_creates_the_first_table(spark, tmp_path):
    d = data_dir("sf0.001")
    tables = ["feeds", "fetch_runs", "series_payloads", "quote_frames", "quote_blocks"]
    for name in tables:
        os.symlink(f"{d}/{name}.parquet", tmp_path / f"{name}.parquet")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.hourly_upsert(spark, str(tmp_path))
    store = StoredTable(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError, match="seed it first"):
        jobs.hourly_upsert(spark, str(tmp_path), store)
    seeded = jobs.seed_history(spark, str(tmp_path), store)
    assert norm_rows(seeded.collect()) == norm_rows(jobs.seed_history(spark, d).collect())
    L = Landed.at(spark, d)
    want = merge.merge_hourly(import_history(store.history(), "whole"), extract.hourly_bars(L)).select(*BAR_COLUMNS)
    want = norm_rows(want.collect())
    assert norm_rows(jobs.hourly_upsert(spark, str(tmp_path), store).collect()) == want


def test_merges_rewrite_only_what_they_have_to(spark, tmp_path):
    order = "fetch_seq long, pos int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BAR_SCHEMA)
    months = [bar(f"2024-0{m}-05 10:00:00", 1.0, 1.0, 1.0, 1.0) for m in (1, 2, 3)]
    first = spark.createDataFrame([*months, months[0]], BAR_SCHEMA).withColumn("row_seq", F.monotonically_increasing_id())
    store = StoredTable(spark, str(tmp_path), first)

    def hourly(stored, landed):
        return merge.merge_hourly(import_history(stored, "whole"), landed)

    def folders():
        return {p.month: p.folder for p in store.newest().parts}

    new = spark.createDataFrame([(1, 0, *bar("2024-02-05 10:00:00", 2.0, 2.0, 2.0, 2.0))], order)
    assert store.merge(new.limit(0), "hourly", hourly, CLEAN) is None and store.newest() is None
    assert store.merge(new, "hourly", hourly, CLEAN) == (4, 3)  # imported rows may repeat keys, so all are merged
    before = folders()
    assert store.merge(new, "hourly", hourly, CLEAN) == (3, 3)
    assert {m for m, folder in folders().items() if folder != before[m]} == {"2024-02"}
    incomplete = spark.createDataFrame([(2, 0, *bar("2024-03-05 10:00:00", None, 1.0, 1.0, 1.0))], order)
    store.merge(incomplete, "repair", merge.merge_backfill, UNIQUE)
    before = folders()
    assert store.merge(new, "hourly", hourly, CLEAN) == (3, 2)  # the repaired month is merged too and loses its last bar
    assert folders().keys() == {"2024-01", "2024-02"} and folders()["2024-01"] == before["2024-01"]


def test_csv_prices_are_numbers_or_fail(spark, tmp_path):
    head = ",".join(BAR_COLUMNS)
    for name, price in (("good", "NaN"), ("bad", "1.5d")):
        (tmp_path / f"{name}.csv").write_bytes(f"{head}\r\n2024-01-05 10:00:00,{price},,1,2, A ,1h,yfinance\r\n".encode())
    row = read_history(spark, str(tmp_path / "good.csv"), "csv").first()
    assert (row.Open, row.High, row.Low, row.Instrument, row.Source) == (None, None, 1.0, " A ", "yfinance")
    with pytest.raises(Exception, match="not a price"):
        read_history(spark, str(tmp_path / "bad.csv"), "csv").collect()


def test_partitioned_files_return_every_row_and_text(spark, tmp_path):
    frames = ["", "1", "2024-01-01", "a/b c=%", "1h", " "]
    rows = [bar("2024-01-05 10:00:00.500", 0.1, None, 1.0, 2.0, frame) for frame in frames]
    rows.append((None, *rows[0][1:]))
    write_partitioned(spark.createDataFrame(rows, BAR_SCHEMA), str(tmp_path / "t"))
    assert norm_rows(read_partitioned(spark, str(tmp_path / "t")).select(*BAR_COLUMNS).collect()) == norm_rows(rows)


def test_weekly_bars_due_are_derived(spark):
    rows = [
        bar("2024-01-01", 1.0, 1.0, 1.0, 1.0, "1wk"), bar("2024-01-09", 2.0, 2.0, 2.0, 2.0, "1wk"),
        bar("2024-01-02 10:00:00", 9.0, 9.0, 9.0, 9.0),
        bar("2024-01-08 00:00:00", 3.0, None, None, 4.0), bar("2024-01-14 23:00:00", 5.0, 7.0, 2.0, 6.0),
        bar("2024-01-15 00:00:00", 8.0, None, None, 8.5), bar("2024-01-03 05:00:00", 1.5, 2.5, 0.5, 2.0, name="B"),
    ]
    want = [
        rows[0], bar("2024-01-08", 3.0, 7.0, 2.0, 6.0, "1wk", "derived"), bar("2024-01-15", 8.0, None, None, 8.5, "1wk", "derived"),
        bar("2024-01-01", 1.5, 2.5, 0.5, 2.0, "1wk", "derived", "B"),
    ]
    assert norm_rows(refresh_weekly(spark.createDataFrame(rows, BAR_SCHEMA)).collect()) == norm_rows(want)


def test_versions_start_where_values_change(spark):
    at = "2024-01-05 10:00:00"
    closes = [(1, 0, 9.0), (1, 1, 1.0), (2, 0, 1.0), (3, 0, 2.0), (4, 0, None), (5, 0, 1.0)]
    rows = [(seq, pos, *bar(at, 1.0, None, 1.0, close)) for seq, pos, close in closes]
    bars = spark.createDataFrame(rows, "fetch_seq long, pos int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BAR_SCHEMA))
    arrivals = spark.range(1, 6).select(F.col("id").alias("fetch_seq"), F.timestamp_seconds("id").alias("landed_at"))
    got = bar_versions(bars, arrivals).select("version", "Close", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"))
    assert sorted(map(tuple, got.collect())) == [(1, 1.0, 1, 3), (2, 2.0, 3, 5), (3, 1.0, 5, None)]

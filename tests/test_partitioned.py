"""The partitioned hourly merge against the full merge, partition by partition."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from barkeep import jobs
from barkeep.plans import extract
from barkeep.plans.partitioned import month_of
from barkeep.schema import BAR_COLUMNS
from barkeep.sources.history import import_history
from barkeep.sources.landed import Landed
from tests.compare import norm_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_touched_partitions_equal_full_merge_and_others_unchanged(spark, folder):
    d = data_dir(folder)
    L = Landed.at(spark, d)
    part = ["TimeFrame", "month"]
    touched = (
        extract.hourly_bars(L).where(F.col("DateTime").isNotNull()).select("TimeFrame", month_of().alias("month")).distinct()
    )
    merged = jobs.hourly_upsert(spark, d).withColumn("month", month_of())
    stored = import_history(L.bar_history, "whole").where(F.col("DateTime").isNotNull()).withColumn("month", month_of())
    want = merged.join(touched, part, "left_semi").select(*BAR_COLUMNS).unionByName(
        stored.join(touched, part, "left_anti").select(*BAR_COLUMNS)
    )
    got = jobs.hourly_upsert_partitioned(spark, d)
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_partition_emptied_by_the_merge_loses_its_old_rows(spark, tmp_path):
    from barkeep.plans.partitioned import merge_into_partitions, read_partitioned, write_partitioned

    schema = ("row_seq long, DateTime timestamp_ntz, Open double, High double, Low double, Close double, "
              "Instrument string, TimeFrame string, Source string")
    # Made-up stored rows: January holds only a bar without Close; February a complete bar.
    stored = spark.createDataFrame(
        [(1, None, 1.0, 1.0, 1.0, None, "A", "1h", "yfinance"), (2, None, 2.0, 2.0, 2.0, 2.0, "A", "1h", "yfinance")],
        schema,
    ).withColumn("DateTime", F.when(F.col("row_seq") == 1, F.lit("2024-01-05 10:00:00")).otherwise(
        F.lit("2024-02-05 10:00:00")).cast("timestamp_ntz"))
    path = str(tmp_path / "table")
    write_partitioned(stored, path)
    delta = spark.createDataFrame(
        [(9, 0, None, None, 1.0, 1.0, 1.0, "A", "1h", "yfinance")],
        "fetch_seq long, pos int, DateTime timestamp_ntz, Open double, High double, Low double, Close double, "
        "Instrument string, TimeFrame string, Source string",
    ).withColumn("DateTime", F.lit("2024-01-06 10:00:00").cast("timestamp_ntz"))
    merge_into_partitions(spark, path, delta)
    left = [(str(r.DateTime), r.Close) for r in read_partitioned(spark, path).collect()]
    assert left == [("2024-02-05 10:00:00", 2.0)]


def test_only_touched_partitions_are_read_and_rewritten(spark, tmp_path):
    from barkeep.plans.partitioned import in_partitions, merge_into_partitions, read_partitioned, write_partitioned

    columns = "DateTime timestamp_ntz, Open double, High double, Low double, Close double, Instrument string, TimeFrame string, Source string"

    def bar(time, price):  # made-up bars
        return datetime.fromisoformat(time), price, price, price, price, "A", "1h", "yfinance"

    path = tmp_path / "table"
    stored = spark.createDataFrame([(1, *bar("2024-01-05", 1.0)), (2, *bar("2024-02-05", 2.0))], f"row_seq long, {columns}")
    write_partitioned(stored, str(path))
    before = {f: f.stat().st_mtime_ns for f in path.rglob("month=2024-01/*.parquet")}
    delta = spark.createDataFrame([(9, 0, *bar("2024-02-05", 3.0))], f"fetch_seq long, pos int, {columns}")
    merge_into_partitions(spark, str(path), delta)
    assert before == {f: f.stat().st_mtime_ns for f in path.rglob("month=2024-01/*.parquet")}
    table = read_partitioned(spark, str(path))
    assert sorted(r.Close for r in table.collect()) == [1.0, 3.0]
    chosen = table.where(in_partitions(spark.createDataFrame([("1h", "2024-02")], "TimeFrame string, month string")))
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "2024-02" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]

"""Hand-written cases for the merge and parsing rules, on small made-up rows."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from barkeep.functions.timestamps import iso_datetime, mixed_datetime, offset_minutes, strip_offset, utc_datetime
from barkeep.operators.ordering import bar_order, number_rows
from barkeep.plans.merge import merge_backfill, merge_hourly
from barkeep.schema import BAR_COLUMNS
from barkeep.sources.history import import_history, read_history
from barkeep.sources.payloads import parse_bodies, series_bars
from barkeep.sources.sinks import write_history

HIST = ("row_seq long, DateTime string, Open double, High double, Low double, Close double, "
        "Instrument string, TimeFrame string, Source string")
DELTA = ("fetch_seq long, pos int, DateTime string, Open double, High double, Low double, Close double, "
         "Instrument string, TimeFrame string, Source string")
T = "2024-01-02 09:00:00"


def hist(spark, rows, mode="whole"):
    return import_history(spark.createDataFrame(rows, HIST), mode)


def delta(spark, rows):
    df = spark.createDataFrame(rows, DELTA)
    return df.withColumn("DateTime", F.col("DateTime").cast("timestamp_ntz"))


def prices(df):
    return sorted(tuple(r[c] for c in ("Open", "High", "Low", "Close", "Source")) for r in df.collect())


def test_delta_row_wins_whole_even_with_missing_high(spark):
    h = hist(spark, [(1, T, 1.0, 3.0, 1.0, 2.0, "EURUSD", "1h", "TwelveData")])
    d = delta(spark, [(5, 0, T, 1.0, None, 1.0, 4.0, "EURUSD", "1h", "yfinance")])
    assert prices(merge_hourly(h, d)) == [(1.0, None, 1.0, 4.0, "yfinance")]
    assert prices(merge_backfill(hist(spark, [(1, T, 1.0, 3.0, 1.0, 2.0, "EURUSD", "1h", "TwelveData")], "mixed"), d)) == [
        (1.0, None, 1.0, 4.0, "yfinance")
    ]


def test_later_arrival_wins_within_delta(spark):
    h = hist(spark, [(1, T, 1.0, 3.0, 1.0, 2.0, "EURUSD", "1h", "TwelveData")])
    d = delta(spark, [(7, 0, T, 2.0, 2.0, 2.0, 2.0, "EURUSD", "1h", "TwelveData"),
                      (6, 3, T, 3.0, 3.0, 3.0, 3.0, "EURUSD", "1h", "TwelveData")])
    assert prices(merge_hourly(h, d)) == [(2.0, 2.0, 2.0, 2.0, "TwelveData")]


def test_incomplete_delta_cannot_displace_in_hourly_but_does_in_backfill(spark):
    rows = [(1, T, 1.0, 3.0, 1.0, 2.0, "XAUUSD", "1h", "yfinance")]
    d = delta(spark, [(5, 0, T, None, 3.0, 1.0, 4.0, "XAUUSD", "1h", "yfinance")])
    assert prices(merge_hourly(hist(spark, rows), d)) == [(1.0, 3.0, 1.0, 2.0, "yfinance")]
    assert prices(merge_backfill(hist(spark, rows, "mixed"), d)) == [(None, 3.0, 1.0, 4.0, "yfinance")]


def test_hourly_cuts_fractions_backfill_keeps_them(spark):
    rows = [(1, "2024-01-02 09:00:00.000", 1.0, 1.0, 1.0, 1.0, "EURUSD", "1h", "TwelveData")]
    d = delta(spark, [(5, 0, "2024-01-02 09:00:00.750", 2.0, 2.0, 2.0, 2.0, "EURUSD", "1h", "TwelveData")])
    cut = d.withColumn("DateTime", F.substring(F.col("DateTime").cast("string"), 1, 19).cast("timestamp_ntz"))
    assert merge_hourly(hist(spark, rows), cut).count() == 1
    assert merge_backfill(hist(spark, rows, "mixed"), d).count() == 2


def test_extra_stored_columns_survive_and_are_null_on_landed_rows(spark):
    h = hist(spark, [(1, T, 1.0, 1.0, 1.0, 1.0, "EURUSD", "1h", "TwelveData")]).withColumn("note", F.lit("kept"))
    d = delta(spark, [(5, 0, "2024-01-02 10:00:00", 2.0, 2.0, 2.0, 2.0, "EURUSD", "1h", "TwelveData")])
    notes = sorted((str(r.DateTime), r.note) for r in merge_hourly(h, d).collect())
    assert notes == [("2024-01-02 09:00:00", "kept"), ("2024-01-02 10:00:00", None)]


def test_same_time_in_two_timeframes_kept_and_ordered(spark):
    rows = [(1, T, 1.0, 1.0, 1.0, 1.0, "SPX", "1wk", "yfinance"), (2, T, 1.0, 1.0, 1.0, 1.0, "SPX", "1h", "yfinance")]
    out = number_rows(merge_hourly(hist(spark, rows), delta(spark, [])).select(*BAR_COLUMNS), bar_order())
    assert [r.TimeFrame for r in out.orderBy("position").collect()] == ["1h", "1wk"]


def test_prices_are_not_validated(spark):
    h = hist(spark, [(1, T, -1.0, 1.0, 5.0, 2.0, "SPX", "1h", "yfinance")])
    assert merge_hourly(h, delta(spark, [])).count() == 1


# Made-up vendor responses for the payload rules.
def _body(bars):
    return json.dumps({"meta": {"symbol": "EUR/USD"}, "values": bars, "status": "ok"})


def _bar(dt="2024-01-02 09:00:00", close="1.1"):
    return {"datetime": dt, "open": "1.0", "high": "1.2", "low": "0.9", "close": close}


def payloads(spark, bodies):
    return spark.createDataFrame([(i, 1, "EUR/USD", b) for i, b in enumerate(bodies)], "fetch_seq long, run_id long, ticker string, body string")


@pytest.mark.parametrize(
    "second, atomic, prefix",
    [
        (_bar(dt="2024-01-02 08:00:00", close="x"), [0, 1, 2], [0]),
        (_bar(dt="junk"), [], [0]),
        (_bar(dt="2024-01-02 08:00:00", close="NaN"), [0, 1, 2], [0, 1, 2]),
        ({"datetime": None, "open": "1", "high": "1", "low": "1", "close": "1"}, [0, 1, 2], [0, 1, 2]),
        ({"open": "1", "high": "1", "low": "1", "close": "1"}, [0, 1, 2], [0]),
        ({"datetime": "2024-01-02 08:00:00", "open": "1", "low": "1", "close": "1"}, [0, 1, 2], [0]),
    ],
)
def test_response_failure_rules(spark, second, atomic, prefix):
    p = payloads(spark, [_body([_bar(), second, _bar(dt="2024-01-02 07:00:00")])])
    assert sorted(r.pos for r in series_bars(p, "atomic").collect()) == atomic
    assert sorted(r.pos for r in series_bars(p, "prefix").collect()) == prefix


def test_bad_price_text_becomes_null_under_atomic_rules(spark):
    p = payloads(spark, [_body([_bar(), _bar(dt="2024-01-02 08:00:00", close="x")])])
    closes = sorted((r.pos, r.Close) for r in series_bars(p, "atomic").collect())
    assert closes == [(0, 1.1), (1, None)]


def test_body_classification(spark):
    bodies = ['{"status":"error","code":400}', '{"values":[]}', "<html>oops</html>", '{"values":[{"datetime"', _body([_bar()]),
              "null", "", "   "]
    got = [(r.status, r.n_values) for r in parse_bodies(payloads(spark, bodies)).orderBy("fetch_seq").collect()]
    assert got == [("no_values", 0), ("empty", 0), ("unparseable", 0), ("unparseable", 0), ("accepted", 1), ("no_values", 0),
                   ("unparseable", 0), ("unparseable", 0)]
    assert series_bars(payloads(spark, bodies[:4]), "prefix").count() == 0


def test_timestamp_parsers(spark):
    df = spark.createDataFrame(
        [("2024-01-02 09:00:00-05:00",), ("2024-11-03 01:00:00-04:00",), ("2024-01-02 09:00:00+05:30",)], "ts string"
    )
    got = [(str(r.w), r.o) for r in df.select(strip_offset("ts").alias("w"), offset_minutes("ts").alias("o")).collect()]
    assert got == [("2024-01-02 09:00:00", -300), ("2024-11-03 01:00:00", -240), ("2024-01-02 09:00:00", 330)]
    texts = spark.createDataFrame([("2024-01-02T09:00:00",), ("1/2/2024 9:00",), ("12/31/2024 23:59",), ("junk",), (None,)], "t string")
    parsed = [str(r.p) if r.p else None for r in texts.select(mixed_datetime("t").alias("p")).collect()]
    assert parsed == ["2024-01-02 09:00:00", "2024-01-02 09:00:00", "2024-12-31 23:59:00", None, None]
    iso = [str(r.p) if r.p else None for r in texts.select(iso_datetime("t", keep_fraction=False).alias("p")).collect()]
    assert iso == ["2024-01-02 09:00:00", None, None, None, None]


def test_strict_history_parse_fails_on_junk(spark):
    h = import_history(spark.createDataFrame([(1, "junk", 1.0, 1.0, 1.0, 1.0, "A", "1h", "yfinance")], HIST), "strict")
    with pytest.raises(Exception, match="unparseable DateTime"):
        h.collect()


def test_missing_history_path_fails(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_history(spark, "/nonexistent/barkeep/history", "parquet")


def test_csv_files_are_read_by_their_own_headers(spark, tmp_path):
    """Made-up files whose columns stand in different orders, one with a further column."""
    (tmp_path / "a.csv").write_text(",".join(BAR_COLUMNS) + "\n2024-01-02 09:00:00,1,2,3,4,A,1h,yfinance\n")
    swapped = ["DateTime", "Close", "High", "Low", "Open", "Note", *BAR_COLUMNS[5:]]
    (tmp_path / "b.csv").write_text(",".join(swapped) + "\r\n2024-01-02 10:00:00,4,2,3,1,new,B,1h,yfinance\r\n")
    (tmp_path / "c.csv").write_text(",".join(BAR_COLUMNS) + "\n2024-01-02 11:00:00,1,,3,4,C,1h,yfinance\n")
    rows = read_history(spark, str(tmp_path), "csv").orderBy("row_seq").collect()
    assert [(r.Instrument, r.Open, r.High, r.Low, r.Close, r.Note) for r in rows] == [
        ("A", 1, 2, 3, 4, None), ("B", 1, 2, 3, 4, "new"), ("C", 1, None, 3, 4, None),
    ]


@pytest.mark.parametrize("rest", ["}", "} trailing", ', "x": 1', " {}", "]"])
def test_text_after_a_body_makes_it_unparseable(spark, rest):
    good = '{"values": [{"datetime": "2024-01-02 09:00:00", "open": "1", "high": "1", "low": "1", "close": "1"}]}'
    found = parse_bodies(payloads(spark, [good, good + rest, "[1]", "null"])).orderBy("fetch_seq")
    assert [(r.status, r.n_values) for r in found.collect()] == [
        ("accepted", 1), ("unparseable", 0), ("no_values", 0), ("no_values", 0),
    ]


def test_prices_are_decimal_numbers(spark):
    texts = ["1.5", " -2 ", ".5", "3.", "1e3", "NaN", "0x1p3", "1.5d", "2f", "", "1 2", "+-1", "1_000"]
    from barkeep.functions import is_numeric_text

    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_numeric_text(F.col("t")).alias("ok"))
    assert [r.t for r in rows.collect() if r.ok] == texts[:6]


def test_csv_round_trip_keeps_nulls_and_format(spark):
    h = hist(spark, [(1, T, 1.0, None, 1e-05, 2.0, "A", "1h", "yfinance"),
                     (2, "2024-01-02 10:00:00", None, 1.0, 1.0, 1.0, "A", "1h", "yfinance")]).select(*BAR_COLUMNS)
    path = tempfile.mkdtemp(prefix="barkeep-csv-") + "/out"
    assert write_history(h, path, fmt="csv") == 2
    lines = spark.read.text(path).collect()
    assert lines[0].value == ",".join(BAR_COLUMNS)
    assert lines[1].value.startswith("2024-01-02 09:00:00,1.0,,")
    back = import_history(read_history(spark, path, "csv"), "mixed").select(*BAR_COLUMNS)
    assert sorted(back.collect()) == sorted(h.collect())


def test_column_transforms(spark):
    from barkeep.operators.columns import (
        canonical_timestamps, coerce_prices, enforce_bar_types, parse_timestamps, project_bars, strip_timezone,
        tag_provenance,
    )

    raw = spark.createDataFrame(
        [("2024-01-02T09:00:00.500", "1.5", "x", "NaN", "2", "extra")],
        "DateTime string, Open string, High string, Low string, Close string, Volume string",
    )
    tagged = tag_provenance(raw, "EURUSD", "1h", "TwelveData")
    assert project_bars(tagged).columns == BAR_COLUMNS
    r = coerce_prices(tagged).first()
    assert (r.Open, r.High, r.Low, r.Close) == (1.5, None, None, 2.0)
    with pytest.raises(Exception, match="not a price"):
        enforce_bar_types(tagged).collect()
    assert str(parse_timestamps(raw, keep_fraction=False).first().DateTime) == "2024-01-02 09:00:00"
    assert parse_timestamps(raw.withColumn("DateTime", F.lit("junk")), errors="coerce").first().DateTime is None
    with pytest.raises(Exception, match="unparseable DateTime"):
        parse_timestamps(raw.withColumn("DateTime", F.lit("junk"))).collect()
    assert canonical_timestamps(raw).first().DateTime == "2024-01-02 09:00:00"
    zoned = raw.withColumn("DateTime", F.lit("2024-10-14 09:00:00-04:00"))
    assert str(strip_timezone(zoned).first().DateTime) == "2024-10-14 09:00:00"


def test_csv_import_recovers_line_order_across_files_and_splits(spark):
    # Made-up stored rows: one key repeated with a marker in Close giving its line number.
    rows = [(i, T, 1.0, 1.0, 1.0, float(i), "A", "1h", "yfinance") for i in range(60)]
    h = spark.createDataFrame(rows, HIST).drop("row_seq")
    path = tempfile.mkdtemp(prefix="barkeep-lines-") + "/csv"
    h.coalesce(1).orderBy("Close").repartitionByRange(3, "Close").sortWithinPartitions("Close").write.option(
        "header", True
    ).csv(path)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        back = read_history(spark, path, "csv")
        order = [r.Close for r in back.orderBy("row_seq").collect()]
        last = merge_hourly(import_history(back, "whole"), delta(spark, [])).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert order == [float(i) for i in range(60)]
    assert last.Close == 59.0


def test_utc_of_times_with_and_without_offset(spark):
    texts = {
        "2024-10-14 09:00:00-04:00": "2024-10-14 13:00:00", "2024-10-14T00:10:00.5+0530": "2024-10-13 18:40:00.500000",
        "2024-10-14 09:00:00Z": "2024-10-14 09:00:00", "2024-10-14 09:00:00": "2024-10-14 09:00:00",
        "2024-10-14 09:00:00+19:00": "2024-10-13 14:00:00", "2024-10-14 09:00:00+01:00+02:00": "None", "2024-02-30 09:00:00Z": "None",
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", utc_datetime("t").alias("utc")).collect()
    assert {r.t: str(r.utc) for r in rows} == texts

"""Small odd inputs, all made up for the tests, with their expected results written out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barkeep.functions.prices import price_from_text
from barkeep.plans.reports import dst_key_collisions
from barkeep.session import configure
from barkeep.sources.payloads import parse_bodies
from barkeep.sources.quotes import flatten_quote_columns, select_ticker_block, standardize_names


def test_numbers_with_type_suffixes_are_no_prices(spark):
    texts = ["1.5", "1.5d", "2f", " 3 ", "1e2", "x", "NaN"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(price_from_text(F.col("t")).alias("p")).collect()
    assert [r.p for r in rows] == [1.5, None, None, 3.0, 100.0, None, None]


def test_text_after_the_json_value_makes_a_body_unparseable(spark):
    bodies = ['{"values":[{"close":"1"}]}', '{"values":[{"close":"1"}]} trailing', '{"values":[]}', '{"code":4}', "null", "<html>", "", None]
    frame = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = [r.status for r in parse_bodies(frame).select("status").collect()]
    assert found == ["accepted", "unparseable", "empty", "no_values", "no_values", "unparseable", "unparseable", "unparseable"]


def test_prices_come_from_the_member_of_the_ticker(spark):
    frame = spark.sql("SELECT struct(1.0 AS `GC=F`, 2.0 AS `ES=F`) AS Close, 'kept' AS other")
    assert flatten_quote_columns(frame, "ES=F").first().asDict() == {"Close": 2.0, "other": "kept"}
    for ticker in ("XX=F", None):
        with pytest.raises(ValueError):
            flatten_quote_columns(frame, ticker)
    block = spark.sql("SELECT struct(1.0 AS Open, 2.0 AS High, 3.0 AS Low, 4.0 AS Close) AS `ES=F`")
    row = select_ticker_block(block, "ES=F").first()
    assert (row.Open, row.High, row.Low, row.Close) == (1.0, 2.0, 3.0, 4.0)


def test_lower_case_names_become_canonical(spark):
    assert standardize_names(spark.sql("SELECT 1 AS datetime, 2 AS close, 3 AS extra")).columns == ["DateTime", "Close", "extra"]


def test_a_missing_offset_is_no_second_offset(spark):
    rows = [("A", "1h", "2024-01-01 09:00:00"), ("A", "1h", "2024-01-01 09:00:00-05:00"), ("B", "1h", "2024-01-01 09:00:00-05:00"), ("B", "1h", "2024-01-01 09:00:00-04:00")]
    found = dst_key_collisions(spark.createDataFrame(rows, "ticker string, timeframe string, ts string")).collect()
    assert [r.ticker for r in found] == ["B"]


def test_sessions_are_strict_about_bad_numbers(spark):
    assert configure(spark).conf.get("spark.sql.ansi.enabled") == "true"

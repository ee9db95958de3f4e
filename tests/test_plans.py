"""Plan shapes the jobs rely on at scale, checked with explain()."""

from __future__ import annotations

import contextlib
import io

from barkeep import jobs
from barkeep.plans import extract, merge, reports
from barkeep.sources.history import import_history
from barkeep.sources.landed import Landed
from tests.conftest import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_keep_last_reduces_before_the_shuffle(spark):
    L = Landed.at(spark, data_dir("sf0.001"))
    text = plan(merge.merge_hourly(import_history(L.bar_history, "whole"), extract.hourly_bars(L)))
    assert "WindowGroupLimit" in text and "Partial" in text and "Final" in text


def test_json_body_is_never_parsed_inside_a_filter(spark):
    L = Landed.at(spark, data_dir("sf0.001"))
    text = plan(extract.landed_bars(L))
    filters = [line for line in text.splitlines() if line.strip().startswith("Condition")]
    assert not any("from_json" in line for line in filters)


def test_extraction_and_counts_stay_in_the_jvm(spark):
    L = Landed.at(spark, data_dir("sf0.001"))
    text = plan(reports.feed_counts(extract.bars_by_kind(L)))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_counts_read_each_landed_table_once(spark):
    text = plan(jobs.feed_counts(spark, data_dir("sf0.001")))
    for name in ("series_payloads", "quote_frames", "quote_blocks"):
        assert text.count(f"{name}.parquet]") == 1

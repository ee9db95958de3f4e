"""Jobs that need the same landed bars several times extract them once."""

from __future__ import annotations

from barkeep import jobs
from barkeep.plans import extract, replay
from tests.conftest import data_dir
from tests.test_plans import plan


def test_rebuild_parses_seed_responses_once(spark, monkeypatch):
    starts = []
    monkeypatch.setattr(replay, "replay", lambda start, *others: starts.append(start) or start.drop("odt", "ord1", "ord2"))
    jobs.rebuild_from_seed(spark, data_dir("sf0.001"))
    assert "from_json" not in plan(starts[0]) and "parquet" not in plan(starts[0])


def test_cycle_extracts_hourly_bars_once(spark, monkeypatch):
    calls, whole = [], extract.hourly_bars
    monkeypatch.setattr(extract, "hourly_bars", lambda *given: calls.append(given) or whole(*given))
    assert jobs.maintenance_cycle(spark, data_dir("sf0.001")).count() and len(calls) == 1

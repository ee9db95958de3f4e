"""Weekly context, comparison of two copies and onboarding, on small made-up tables and the landed ones."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barkeep import jobs
from barkeep.operators.filters import drop_incomplete_bars
from barkeep.plans import extract
from barkeep.plans.comparison import disagreements
from barkeep.plans.timelines import return_correlations
from barkeep.reference_sql import RETURN_CORRELATIONS
from barkeep.schema import BAR_COLUMNS, BAR_SCHEMA
from barkeep.session import scratch_path
from barkeep.sources.history import import_history
from barkeep.sources.landed import Landed
from barkeep.sources.store import StoredTable
from tests.compare import duckdb_rows, norm_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weekly_context_never_looks_ahead(spark, folder):
    d = data_dir(folder)
    store = StoredTable(spark, scratch_path(spark, "context"), Landed.at(spark, d).bar_history)
    got = jobs.weekly_context(spark, d, store)
    weekly: dict[str, list] = {}
    for row in store.bars().where("TimeFrame = '1wk' AND DateTime IS NOT NULL").orderBy("DateTime").collect():
        monday = datetime.combine(row.DateTime.date() - timedelta(row.DateTime.weekday()), datetime.min.time())
        weekly.setdefault(row.Instrument, []).append((monday + timedelta(7), row))
    want = []
    for row in store.bars().where("TimeFrame = '1h'").collect():
        finished = [bar for end, bar in weekly.get(row.Instrument, []) if end <= row.DateTime]
        week = finished[-1][:5] if finished else (None,) * 5
        want.append((row.Instrument, *row[:5], *week))
    assert norm_rows(got.collect()) == norm_rows(want)
    assert any(row[-5] for row in want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_correlations_match_reference_sql(spark, folder):
    names, want = duckdb_rows(RETURN_CORRELATIONS, data_dir(folder))
    got = jobs.return_correlations(spark, data_dir(folder))
    assert got.columns == names
    assert {tuple(r[:3]): r[3] for r in got.collect()} == pytest.approx({r[:3]: r[3] for r in want}, abs=1e-9)
    assert want


def test_returns_need_neighbouring_hours_and_sound_prices(spark):
    def bars(name, closes):  # hour: Close
        return [(datetime(2024, 1, 1, hour), 1.0, 1.0, 1.0, close, name, "1h", "v", hour, 0) for hour, close in closes.items()]

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BAR_SCHEMA) + ", fetch_seq long, pos int"
    rows = bars("A", {1: 1.0, 2: 2.0, 3: 1.0, 4: 3.0, 6: 9.0}) + bars("B", {1: 7.0, 2: 14.0, 3: 7.0, 4: 21.0, 5: 1.0, 6: 2.0})
    rows += bars("C", {1: 1.0, 2: 2.0, 3: 4.0, 4: 8.0}) + bars("D", {1: 1.0, 2: 2.0, 3: -1.0, 4: float("inf")})
    found = {(r.instrument_a, r.instrument_b): (r.hours, r.correlation) for r in return_correlations(spark.createDataFrame(rows, columns)).collect()}
    assert found == {("A", "B"): (3, pytest.approx(1.0)), ("A", "C"): (3, None), ("B", "C"): (3, None)}


def test_copies_disagree_by_their_last_lines(spark):
    def copy(*rows):
        columns = "row_seq long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BAR_SCHEMA)
        return spark.createDataFrame([(seq, datetime(2024, 1, day) if day else None, 1.0, high, 1.0, close, name, "1h", "v")
                                      for seq, day, high, close, name in rows], columns)

    nan = float("nan")
    table = copy((1, 1, 2.0, 9.0, "A"), (2, 1, 2.0, 1.0, "A"), (3, 2, None, 1.0, "A"), (4, 3, 2.0, 1.0, "A"), (5, None, 1.0, 1.0, "A"), (6, 1, 1.0, 1.0, None))
    csv = copy((1, 1, 2.0, 1.0, "A"), (2, 2, nan, 1.0, "A"), (3, 3, None, 1.0, "A"), (4, 4, 2.0, 1.0, "A"), (5, 1, 1.0, 1.0, None))
    found = disagreements(table, csv).orderBy("DateTime").collect()
    assert [(r.DateTime.day, r.status, r.table_high, r.csv_high) for r in found] == [(3, "different", 2.0, None), (4, "only_csv", None, 2.0)]


def test_new_series_are_added_beside_the_stored_ones(spark):
    d = data_dir("sf0.001")
    L = Landed.at(spark, d)
    indices = [r[0] for r in L.feeds.where("asset_class = 'index'").select("instrument").distinct().collect()]
    first = L.bar_history.where(~F.col("Instrument").isin(indices))
    store = StoredTable(spark, scratch_path(spark, "onboard"), first)
    got = norm_rows(jobs.onboard_instruments(spark, d, store).collect())
    stored = {(r.Instrument, r.TimeFrame) for r in first.select("Instrument", "TimeFrame").distinct().collect()}
    seed = drop_incomplete_bars(extract.seed_bars(L)).select(*BAR_COLUMNS).collect()
    new = [row for row in seed if (row.Instrument, row.TimeFrame) not in stored]
    assert new and got == norm_rows(import_history(first, "mixed").select(*BAR_COLUMNS).collect()) + norm_rows(new)
    before, after = (r.parts for r in store.publications().orderBy("version").collect())
    assert {p.folder for p in before} < {p.folder for p in after}
    newest = store.newest()
    assert norm_rows(jobs.onboard_instruments(spark, d, store).collect()) == got and store.newest() == newest

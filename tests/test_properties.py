"""Properties of the merges on the small tables: unique keys, idempotence, partition independence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barkeep.plans import extract
from barkeep.plans.merge import merge_backfill, merge_hourly
from barkeep.schema import BAR_COLUMNS, KEY
from barkeep.sources.history import import_history
from barkeep.sources.landed import Landed
from tests.compare import norm_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark):
    L = Landed.at(spark, data_dir(request.param))
    return {
        "hourly_history": import_history(L.bar_history, "whole"),
        "hourly_delta": extract.hourly_bars(L),
        "backfill_history": import_history(L.bar_history, "mixed"),
        "backfill_delta": extract.backfill_bars(L),
    }


def _as_history(table):
    return table.select(*BAR_COLUMNS).withColumn("row_seq", F.lit(0).cast("long"))


@pytest.mark.parametrize("kind,merge", [("hourly", merge_hourly), ("backfill", merge_backfill)])
def test_merged_keys_are_unique(inputs, kind, merge):
    out = merge(inputs[f"{kind}_history"], inputs[f"{kind}_delta"])
    assert out.groupBy(*KEY).count().where("count > 1").count() == 0


@pytest.mark.parametrize("kind,merge", [("hourly", merge_hourly), ("backfill", merge_backfill)])
def test_applying_a_delta_twice_equals_once(inputs, kind, merge):
    once = merge(inputs[f"{kind}_history"], inputs[f"{kind}_delta"]).select(*BAR_COLUMNS)
    twice = merge(_as_history(once), inputs[f"{kind}_delta"]).select(*BAR_COLUMNS)
    assert norm_rows(once.collect()) == norm_rows(twice.collect())


@pytest.mark.parametrize("kind,merge", [("hourly", merge_hourly), ("backfill", merge_backfill)])
def test_repartitioning_inputs_changes_nothing(inputs, kind, merge):
    base = merge(inputs[f"{kind}_history"], inputs[f"{kind}_delta"]).select(*BAR_COLUMNS)
    shuffled = merge(
        inputs[f"{kind}_history"].repartition(7), inputs[f"{kind}_delta"].repartition(3, "pos")
    ).select(*BAR_COLUMNS)
    assert norm_rows(base.collect()) == norm_rows(shuffled.collect())


def test_hourly_merge_in_two_deltas_equals_one(inputs):
    delta = inputs["hourly_delta"]
    cut = delta.agg(F.percentile_approx("fetch_seq", 0.5)).first()[0]
    first, second = delta.where(F.col("fetch_seq") <= cut), delta.where(F.col("fetch_seq") > cut)
    stepwise = merge_hourly(_as_history(merge_hourly(inputs["hourly_history"], first)), second).select(*BAR_COLUMNS)
    at_once = merge_hourly(inputs["hourly_history"], delta).select(*BAR_COLUMNS)
    assert norm_rows(stepwise.collect()) == norm_rows(at_once.collect())

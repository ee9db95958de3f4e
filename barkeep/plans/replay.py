"""Replaying runs in order: the table after every hourly and backfill merge.

Applying runs one after another would be one full-table shuffle per run.
Instead, the replay exploits that every merge is local to a *slot*
(instrument, timeframe and DateTime cut to whole seconds): two rows can only
ever compete for a key inside one slot. What crosses slots is small: which
runs yielded bars at all (a run without bars changes nothing), their order,
and their kind, because an hourly merge anywhere cuts every stored time to
whole seconds and drops every incomplete stored row.

The plan:

1. Number the effective runs (those with at least one bar) by
   ``(as_of, run_id)``; for each, note the next hourly step after it. This is
   one row per run.
2. Reduce landed bars to the last bar per (key, run) with a partial top-1 per
   key before the shuffle, and write that once; incomplete hourly bars are
   kept apart so that a run with only such bars still counts.
3. Per slot, decide the survivor with grouped aggregates when every time in
   the slot is a whole second (one key: the last usable landed bar wins, or
   what the first merge keeps of the stored rows, and it is removed only if
   incomplete with an hourly step after it). Slots with sub-second times,
   whose keys collapse at the next hourly step, are folded in step order as
   one sorted array each; a slot holds at most a couple of rows per run that
   re-sent the bar, however large the tables grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.timestamps import whole_seconds
from barkeep.operators.dedupe import dedupe_keep_last
from barkeep.operators.filters import drop_incomplete_bars, present
from barkeep.schema import BAR_COLUMNS, HOURLY_RUN, KEY

NO_STEP = 2**31 - 1
HOURLY_KIND = "H"
BACKFILL_KIND = "B"

_FOLD_INPUT = [
    "slot_dt", "step", "kind", "h_after", "odt", "ord1", "ord2",
    *BAR_COLUMNS,
]


def effective_steps(runs: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Runs with at least one bar, numbered 1.. by (as_of, run_id), with the next hourly step.

    ``runs`` has run_id, kind and as_of; ``run_ids`` lists the runs that
    yielded bars. The result has run_id, step, kind ('H' or 'B') and h_after
    (the first hourly step after this one, or a large sentinel). One row per
    run, so the ordering window is small.
    """
    active = runs.join(run_ids, "run_id", "left_semi")
    order = Window.orderBy("as_of", "run_id")
    steps = active.select(
        "run_id",
        F.row_number().over(order).alias("step"),
        F.when(F.col("kind") == HOURLY_RUN, F.lit(HOURLY_KIND)).otherwise(F.lit(BACKFILL_KIND)).alias("kind"),
    )
    following = Window.orderBy("step").rowsBetween(1, Window.unboundedFollowing)
    next_h = F.min(F.when(F.col("kind") == HOURLY_KIND, F.col("step"))).over(following)
    return steps.withColumn("h_after", F.coalesce(next_h, F.lit(NO_STEP)))


def reduce_landed(hourly: DataFrame, backfill: DataFrame) -> DataFrame:
    """Landed bars reduced to the last bar per (key, run), written once.

    An hourly run ignores its incomplete bars, but such a run still counts as
    a run with bars, so incomplete hourly bars are kept apart (``usable``
    false) rather than dropped. The result is a reliable checkpoint: it is
    read three times (runs with bars, the step summary, the fold input).
    """
    complete = present("DateTime") & present("Open") & present("Close")
    bars = hourly.withColumn("usable", complete).unionByName(backfill.withColumn("usable", F.lit(True)))
    last = dedupe_keep_last(bars, ["fetch_seq", "pos"], [*KEY, "run_id", "usable"])
    return last.checkpoint(eager=True)


def _slot(df: DataFrame) -> DataFrame:
    return df.withColumn("slot_dt", whole_seconds("DateTime"))


def _start_rows(start: DataFrame) -> DataFrame:
    """Starting rows in fold layout (step 0), with their slot."""
    return _slot(start).withColumns(
        {"step": F.lit(0), "kind": F.lit(None).cast("string"), "h_after": F.lit(None).cast("int")}
    ).select(*_FOLD_INPUT)


def _reduce_start(rows: DataFrame) -> DataFrame:
    """Starting rows reduced to what the first merge can still pick.

    A first backfill step keeps the last row per key; a first hourly step
    keeps the last complete row per slot. Only the (rare) slots that take the
    full fold are reduced this way; a row that is both appears twice, which
    the fold tolerates.
    """
    order = ["odt", "ord1", "ord2"]
    last_per_key = dedupe_keep_last(rows, order, KEY)
    last_complete = dedupe_keep_last(drop_incomplete_bars(rows), order, ["Instrument", "TimeFrame", "slot_dt"])
    return last_per_key.unionByName(last_complete)


def _landed_rows(reduced: DataFrame, steps: DataFrame) -> DataFrame:
    """Usable landed bars of effective runs (already one per key and run)."""
    last = reduced.where("usable").join(steps, "run_id")
    return _slot(last).select(
        *BAR_COLUMNS, "slot_dt", "step", "kind", "h_after",
        F.lit(None).cast("timestamp_ntz").alias("odt"),
        F.col("fetch_seq").alias("ord1"), F.col("pos").cast("long").alias("ord2"),
    )


def _complete(bar: Column) -> Column:
    return bar.getField("DateTime").isNotNull() & bar.getField("Open").isNotNull() & bar.getField("Close").isNotNull()


def _collapse(bars: Column) -> Column:
    """What an hourly merge leaves of a slot: its last complete bar, cut to whole seconds."""
    last = F.slice(F.reverse(F.filter(bars, _complete)), 1, 1)
    return F.transform(last, lambda bar: bar.withField("DateTime", whole_seconds(bar.getField("DateTime"))))


def _put(bars: Column, bar: Column) -> Column:
    """What a backfill merge makes of one more bar: it replaces the one of its time, in stored order."""
    others = F.filter(bars, lambda b: ~b.getField("DateTime").eqNullSafe(bar.getField("DateTime")))
    return F.array_sort(F.concat(others, F.array(bar)))


def _fold(rows: DataFrame, m: int, first_kind: str, first_h: int) -> DataFrame:
    """Apply the steps to slots with sub-second times, row by row in step order.

    ``m`` is the number of effective steps, the first of kind ``first_kind``. Steps that bring a slot no bar still
    act on it: the first merge of all reduces its starting rows, and any hourly merge collapses it. Merging the rows
    of one step one after another gives the same as merging them together.
    """
    bar = F.struct(F.col("DateTime").isNull().alias("timeless"), *BAR_COLUMNS)  # without a time a bar sorts last
    order = ["step", "odt", "ord1", "ord2"]
    slots = rows.groupBy("Instrument", "TimeFrame", "slot_dt").agg(
        F.array_sort(F.collect_list(F.struct(*order, "kind", "h_after", bar.alias("bar")))).alias("rows")
    )
    none = F.slice(F.transform("rows", lambda r: r.getField("bar")), 1, 0)
    start = F.transform(F.filter("rows", lambda r: r.getField("step") == 0), lambda r: r.getField("bar"))

    def state(bars: Column, merged: Column, step: Column, h_after: Column) -> Column:
        return F.struct(bars.alias("bars"), merged.alias("merged"), step.alias("step"), h_after.alias("h_after"))

    def skip_to(now: Column, step: Column) -> Column:
        """The bars after the steps between the last one and ``step``."""
        bars = now.getField("bars")
        first = _collapse(bars) if first_kind == HOURLY_KIND else F.aggregate(bars, none, _put)
        merged = F.when(now.getField("merged"), bars).otherwise(first)
        passed = F.when(now.getField("h_after") < step, _collapse(merged)).otherwise(merged)
        return F.when(now.getField("step") + 1 < step, passed).otherwise(bars)

    def apply(now: Column, row: Column) -> Column:
        bars, new = skip_to(now, row.getField("step")), row.getField("bar")
        hourly = row.getField("kind") == HOURLY_KIND
        after = F.when(hourly, _collapse(F.concat(bars, F.array(new)))).otherwise(_put(F.aggregate(bars, none, _put), new))
        return state(after, F.lit(True), row.getField("step"), row.getField("h_after"))

    left = F.aggregate(
        F.filter("rows", lambda r: r.getField("step") > 0),
        state(start, F.lit(False), F.lit(0), F.lit(first_h)), apply, lambda now: skip_to(now, F.lit(m + 1)),
    )
    return slots.select(F.explode(left).alias("bar")).select(*[F.col("bar").getField(c).alias(c) for c in BAR_COLUMNS])


def replay(start: DataFrame, runs: DataFrame, hourly: DataFrame, backfill: DataFrame) -> DataFrame:
    """The table after applying every run in ``runs`` to ``start`` in (as_of, run_id) order.

    ``start`` has the bar columns plus its row order in ``odt``, ``ord1`` and
    ``ord2`` (for a stored table: NULL, row_seq, 0). ``hourly`` and
    ``backfill`` are the runs' bars as extracted under each kind's rules,
    with run_id, fetch_seq and pos. Hourly runs filter and cut times to whole
    seconds; backfill runs filter nothing and treat a NULL DateTime as one
    key value.
    """
    reduced = reduce_landed(hourly, backfill)
    steps = effective_steps(runs, reduced.select("run_id").distinct()).cache()
    summary = steps.agg(
        F.count(F.lit(1)).alias("m"),
        F.min_by("kind", "step").alias("first_kind"),
        F.min(F.when(F.col("kind") == HOURLY_KIND, F.col("step"))).alias("first_h"),
    ).first()
    m = int(summary["m"])
    if m == 0:
        steps.unpersist()
        return start.select(*BAR_COLUMNS)
    first_h = int(summary["first_h"]) if summary["first_h"] is not None else NO_STEP
    first_kind = summary["first_kind"]
    slot = ["Instrument", "TimeFrame", "slot_dt"]
    start_rows = _start_rows(start.select(*BAR_COLUMNS, "odt", "ord1", "ord2"))
    landed_rows = _landed_rows(reduced, steps).select(*_FOLD_INPUT)
    rows = start_rows.unionByName(landed_rows)
    # Whole-second slots: one grouped aggregate, combined map-side, over the
    # full tables. This is the only shuffle of the stored table.
    outcome = _single_key_outcome(rows, first_kind, first_h)
    simple = outcome.where(~F.col("fractional") & F.col("survives")).select("row.*")
    # Slots with sub-second times are found with a filter, reduced and folded.
    sub_second = ~F.col("DateTime").eqNullSafe(F.col("slot_dt"))
    mixed_slots = rows.where(sub_second).select(*slot).distinct()
    mixed = _reduce_start(start_rows.join(mixed_slots, slot, "left_semi")).unionByName(
        landed_rows.join(mixed_slots, slot, "left_semi")
    )
    folded = _fold(mixed, m, first_kind, first_h)
    return simple.select(*BAR_COLUMNS).unionByName(folded)


def _single_key_outcome(rows: DataFrame, first_kind: str, first_h: int) -> DataFrame:
    """Per slot, the surviving row when every time in the slot is a whole second.

    Such a slot holds a single key, so the replay reduces to: the last usable
    landed bar wins (or, without one, what the first merge keeps of the
    starting rows), and it is removed only when it is incomplete and an
    hourly step follows. ``fractional`` marks slots with sub-second times,
    whose keys can still collapse; those take the full fold. Every value is
    a grouped aggregate, combined map-side.
    """
    bar = F.struct(*BAR_COLUMNS)
    order = F.struct("step", "odt", "ord1", "ord2")
    landed = F.col("step") > 0
    complete_row = present("DateTime") & present("Open") & present("Close")
    agg = rows.groupBy("Instrument", "TimeFrame", "slot_dt").agg(
        F.max_by(F.when(landed, bar), F.when(landed, order)).alias("last_landed"),
        F.max_by(F.when(landed, F.col("h_after")), F.when(landed, order)).alias("h_after_last"),
        F.max_by(F.when(~landed, bar), F.when(~landed, order)).alias("start_last"),
        F.max_by(F.when(~landed & complete_row, bar), F.when(~landed & complete_row, order)).alias("start_complete"),
        F.max(~F.col("DateTime").eqNullSafe(F.col("slot_dt"))).alias("fractional"),
    )

    if first_kind == HOURLY_KIND:
        start_pick, start_survives = F.col("start_complete"), F.col("start_complete").isNotNull()
    else:
        start_pick = F.col("start_last")
        start_survives = start_pick.isNotNull() & (_complete(F.col("start_last")) | F.lit(first_h == NO_STEP))
    has_landed = F.col("last_landed").isNotNull()
    landed_survives = _complete(F.col("last_landed")) | (F.col("h_after_last") == NO_STEP)
    return agg.select(
        "Instrument", "TimeFrame", "slot_dt", "fractional",
        F.when(has_landed, F.col("last_landed")).otherwise(start_pick).alias("row"),
        F.when(has_landed, landed_survives).otherwise(start_survives).alias("survives"),
    )


def stored_start(history: DataFrame) -> DataFrame:
    """A stored table as replay start: its order is row_seq."""
    return history.withColumns(
        {"odt": F.lit(None).cast("timestamp_ntz"), "ord1": F.col("row_seq"), "ord2": F.lit(0).cast("long")}
    )


def seed_start(seed: DataFrame) -> DataFrame:
    """A seed result as replay start: stored order is key, then arrival."""
    return seed.withColumns({"odt": F.col("DateTime"), "ord1": F.col("fetch_seq"), "ord2": F.col("pos").cast("long")})


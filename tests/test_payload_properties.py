"""Generated series bodies against a plain-Python reading of the payload rules.

Every body, bar and malformation here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barkeep.sources.payloads import series_bars

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$")

times = st.sampled_from(
    ["2024-01-02 09:00:00", "2024-01-02T10:00:00", "2024-01-02 11:00:00.500", "junk", "2024-13-01 00:00:00", None, "<absent>"]
)
prices = st.sampled_from(["1.5", "0.82966", "108.4", "NaN", "x", "", None, "<absent>"])


def _bar(draw_time, o, h, low, c):
    bar = {}
    for key, value in (("datetime", draw_time), ("open", o), ("high", h), ("low", low), ("close", c)):
        if value != "<absent>":
            bar[key] = value
    return bar


bars = st.builds(_bar, times, prices, prices, prices, prices)
bodies = st.lists(st.lists(bars, min_size=1, max_size=6), min_size=5, max_size=25)


def _is_iso(text) -> bool:
    if text is None or not ISO.match(text):
        return False
    try:
        dt.datetime.fromisoformat(text.replace("T", " "))
        return True
    except ValueError:
        return False


def _number(text):
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None, False
    return (None if value != value else value), True


def _expected(all_bars, mode):
    out = []
    for seq, values in enumerate(all_bars):
        if mode == "atomic" and any(b.get("datetime") is not None and not _is_iso(b["datetime"]) for b in values):
            continue
        for pos, b in enumerate(values):
            if mode == "prefix":
                bad = "datetime" not in b or (b["datetime"] is not None and not _is_iso(b["datetime"]))
                bad = bad or any(not _number(b.get(k))[1] for k in ("open", "high", "low", "close"))
                if bad:
                    break
            when = None
            if b.get("datetime") is not None and _is_iso(b["datetime"]):
                when = dt.datetime.fromisoformat(b["datetime"].replace("T", " "))
            out.append((seq, pos, when, *[_number(b.get(k))[0] for k in ("open", "high", "low", "close")]))
    return sorted(out, key=lambda r: (r[0], r[1]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies)
def test_series_rules_match_plain_reading(spark, all_bars):
    rows = [(i, 1, "EUR/USD", json.dumps({"values": v})) for i, v in enumerate(all_bars)]
    payloads = spark.createDataFrame(rows, "fetch_seq long, run_id long, ticker string, body string")
    for mode in ("atomic", "prefix"):
        got = sorted(
            (r.fetch_seq, r.pos, r.DateTime, r.Open, r.High, r.Low, r.Close)
            for r in series_bars(payloads, mode).collect()
        )
        assert got == _expected(all_bars, mode), mode

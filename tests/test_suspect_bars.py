"""Price rules on hand-written bars."""

from __future__ import annotations

from datetime import datetime

from barkeep.plans.reports import suspect_bars


def test_every_broken_rule_is_listed_in_order(spark):
    inf = float("inf")
    # Made-up bars: hour, Open, High, Low, Close, instrument.
    bars = [
        (0, 10.0, 11.0, 9.0, 10.0, "A"),
        (1, 10.0, 25.0, 9.0, 20.0, "A"),  # exactly twice the close before it
        (2, 20.0, 45.0, 9.0, 41.0, "A"),
        (3, 20.0, 15.0, 16.0, 20.5, "A"),  # exactly half of 41 is no jump
        (4, None, None, None, 20.0, "A"),
        (5, 20.0, inf, -1.0, 20.0, "A"),
        (6, 1.0, 1.0, 1.0, 1.0, "B"),  # the first bar of its series
        (7, 1.0, 1.0, 1.0, 0.0, "B"),
        (8, 5.0, 5.0, 5.0, 5.0, "B"),  # no jump from a close of 0
    ]
    rows = [(datetime(2024, 1, 1, h), *prices, name, "1h", "yfinance") for h, *prices, name in bars]
    schema = ("DateTime timestamp_ntz, Open double, High double, Low double, Close double, "
              "Instrument string, TimeFrame string, Source string")
    found = {r.DateTime.hour: r.reasons for r in suspect_bars(spark.createDataFrame(rows, schema)).collect()}
    assert found == {2: ["jump"], 3: ["high", "low"], 5: ["infinite", "not_positive"], 7: ["not_positive", "low"]}

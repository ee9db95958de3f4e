"""Correlations of pairs, on made-up returns."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from barkeep.plans.correlations import pair_correlations


@pytest.mark.parametrize("block", [2, 64])
def test_pairs_within_and_across_blocks(spark, block):
    dice = np.random.default_rng(5)
    returns = {f"I{i}": {int(h): float(v) for h, v in zip(dice.permutation(60)[:40], dice.normal(0, 0.01, 40))} for i in range(6)}
    returns["far"] = {h: 1e6 if h == 59 else 1e-3 * (h % 7) for h in range(60)}  # one huge value that few pairs share
    returns["flat"] = dict.fromkeys(range(50), 0.25)
    returns["once"] = {3: 1.0}
    start = datetime(2024, 1, 1)
    rows = [(name, start + timedelta(hours=h), v) for name, series in returns.items() for h, v in series.items()]
    frame = spark.createDataFrame(rows, "Instrument string, hour timestamp_ntz, change double")
    found = {(r[0], r[1]): (r[2], r[3]) for r in pair_correlations(frame, block).collect()}
    want = {}
    for a in returns:
        for b in returns:
            common = sorted(returns[a].keys() & returns[b].keys())
            if a < b and len(common) >= 2:
                value = None if "flat" in (a, b) else pytest.approx(np.corrcoef(*([returns[x][h] for h in common] for x in (a, b)))[0, 1], abs=1e-9)
                want[a, b] = len(common), value
    assert found == want and len(found) == 28

"""Operators on embeddings against brute force, over small odd tables that the tests make up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from barkeep.llm.hard_negatives import Seekers, _encode, hard_negatives
from barkeep.llm.part_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up(size: int, width: int) -> list[tuple]:
    """Clustered vectors with copies, missing and unusable values, and missing labels and keys."""
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(6, width))
    rows = [(i, (centres[i % 6] + rng.normal(size=width) * 0.7).tolist(), i % 4) for i in range(size)]
    rows += [(size + i, rows[7][1], i % 4) for i in range(12)]
    rows += [
        (1000, None, 1), (1001, [None] * width, 1), (1002, [float("nan")] * width, 1), (1003, [float("inf")] * width, 1),
        (1004, [0.0] * width, None), (None, rows[3][1], 2), (1005, [0.0] * width, 3), (1006, [0.5] * (width // 2), 3),
    ]
    return rows


def usable(rows, width, scale):
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    filled = np.array([np.pad(np.array(r[1], np.float32).astype(float), (0, width - len(r[1]))) for r in kept])
    return kept, np.floor(filled * scale).astype(np.int64)


@pytest.mark.parametrize("width", [64, 20])
def test_hard_negatives_equal_brute_force(spark, width):
    rows = made_up(150, width)
    kept, values = usable(rows, width, 256)
    ids = [r[0] for r in kept]
    expected = []
    for a, (anchor, _, label) in enumerate(kept):
        if anchor is None or label is None or anchor % 10:
            continue
        order = sorted(
            (int(-values[a] @ values[j]), ids[j], j) for j in range(len(kept)) if ids[j] is not None and kept[j][2] is not None
        )
        same = [(-s, i) for s, i, j in order if kept[j][2] == label and j != a][:5]
        for positive, other in same:
            fits = [(-s, i) for s, i, j in order if kept[j][2] != label and 50 * positive <= -100 * s <= 95 * positive][:3]
            expected += [(anchor, other, rank, i, positive, s) for rank, (s, i) in enumerate(fits, 1)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({n: F.lit("other") for n in ("key", "values", "score", "is_anchor")})
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert expected
    assert hard_negatives(frame.where("vec_id < 0"), F.lit(True)).count() == 0


def test_intervals_hold_the_exact_scores():
    import pyarrow as pa

    values = np.random.default_rng(1).integers(-300, 300, (40, 192))
    coded = next(_encode(iter([pa.record_batch([pa.array(values.tolist())], names=["values"])])))
    seekers = Seekers.of([{"key": i, "label": "a", "values": row} for i, row in enumerate(values[:9].tolist())])
    codes = np.frombuffer(b"".join(coded.column("code").to_pylist()), np.uint64).reshape(40, -1)
    low, high = seekers.intervals(codes, coded.column("alignment").to_numpy(), coded.column("length").to_numpy())
    exact = values[:9] @ values.T
    assert (low <= exact).all() and (exact <= high).all()
    assert (high - low).mean() < 2 * np.sqrt((values[:9] ** 2).sum(1).mean() * (values**2).sum(1).mean())


@pytest.mark.parametrize("size, width", [(150, 64), (150, 20), (3, 64)])
def test_vector_codes_equal_brute_force(spark, size, width):
    rows = made_up(size, width) if size > 10 else made_up(20, width)[:size]
    padded = -(-width // 8) * 8
    kept, values = usable(rows, padded, 4096)
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0]))
    kept, parts = [kept[i] for i in order], values[order].reshape(len(kept), 8, -1)
    books = parts[:16].swapaxes(0, 1).copy()

    def assigned():
        away = ((parts[:, :, None] - books[None]) ** 2).sum(-1)
        return away.argmin(2), away.min(2).sum(1)

    for _ in range(6):
        nearest, _ = assigned()
        for part in range(8):
            for entry in set(nearest[:, part].tolist()):
                books[part, entry] = parts[nearest[:, part] == entry, part].sum(0) // (nearest[:, part] == entry).sum()
    nearest, errors = assigned()
    totals = {label: sum(int(e) for r, e in zip(kept, errors) if r[2] == label) for label in {r[2] for r in kept}}
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    expected = [
        (r[0], "".join(f"{i:02x}" for i in code), int(e), totals[r[2]], digest) for r, code, e in zip(kept, nearest, errors)
    ]
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({n: F.lit("other") for n in ("key", "values", "code", "error", "of")})
    found = compress_vectors(frame).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert compress_vectors(frame.where("vec_id < 0")).count() == 0

"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.llm.components import written
from barkeep.llm.vectors import integer_vectors, matrix
from barkeep.session import scratch_path

#: Anchors compared with all rows in one pass, and rows compared with them at a time.
ANCHORS = 2048
ROWS = 512
#: Pairs whose exact scores are computed at a time.
PAIRS = 100_000

CODED = "key long, label string, is_anchor boolean, values array<long>, code binary, alignment double, length double"
BEST = "place int, key long, score long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
    scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A row's score is its inner product with the anchor, over components floor(scale * x); higher scores come first,
    and smaller keys among equal ones. An anchor (a row where `anchors` is true) takes its first `positives` other
    rows of its label, and for each of them the first `negatives` rows of other labels whose score lies within
    `percent` of the positive's.

    Vectors are rotated by random signs and a Hadamard matrix, which keeps integers. A row stores the signs of its
    rotated vector and their alignment with it. Popcounts give an anchor's product with those signs, and the
    Cauchy-Schwarz inequality bounds what the rest of both vectors can add. Only pairs whose interval can still
    matter are scored, in integers. All rows are read twice for every 2,048 anchors, and each task keeps only the
    best of its own.

    Rows without key, label or usable vector take no part; see `integer_vectors` for vectors of different lengths.
    Rows that repeat a key are rows of their own but never each other's positives. Components are expected below
    2^20 in size. Other columns are ignored.
    """
    spark = rows.sparkSession
    columns = [
        F.col(key).alias("key"), F.col(label).cast("string").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    ]
    vectors = integer_vectors(rows.where(F.col(key).isNotNull() & F.col(label).isNotNull()), columns, vector, scale, 64)
    coded = written(vectors.mapInArrow(_encode, CODED), "sign-codes")
    path = scratch_path(spark, "hard-negatives")
    spark.createDataFrame([], FOUND).write.parquet(path)
    chosen = coded.where("is_anchor").select("key", "label", "values").toLocalIterator()
    for block in batched(chosen, ANCHORS):
        seekers = Seekers.of(block)
        best = _first(coded.mapInArrow(_nearest_positives(seekers, positives), BEST), positives)
        wanted = [(r.place, r.key, r.score) for r in best.collect()]  # `positives` for each anchor of the block
        if not wanted:
            continue
        pairs = [(i, int(seekers.keys[place]), other, score) for i, (place, other, score) in enumerate(wanted)]
        pairs = spark.createDataFrame(pairs, "place int, anchor_id long, positive_id long, positive_score long")
        found = _first(coded.mapInArrow(_best_negatives(seekers, wanted, negatives, percent), BEST), negatives)
        found = found.withColumnsRenamed({"key": "negative_id", "score": "negative_score"}).join(pairs, "place")
        columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        found.select(*columns).write.mode("append").parquet(path)
    return spark.read.schema(FOUND).parquet(path)


@dataclass
class Seekers:
    """A block of anchors, ready to be compared with coded rows."""

    keys: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    planes: np.ndarray  # bit p of every rotated component plus `shift`, packed like a row's signs
    shift: int
    sums: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block) -> Seekers:
        values = np.array([row["values"] for row in block], np.int64)
        turned = rotate(values)
        bits = int(np.abs(turned).max(initial=0)).bit_length()
        raised = turned + (1 << bits)
        planes = np.stack([pack(raised >> p & 1) for p in range(bits + 1)])
        return cls(
            np.array([row["key"] for row in block]), np.array([row["label"] for row in block], object), values,
            planes, 1 << bits, turned.sum(1), (turned.astype(float) ** 2).sum(1),
        )

    def intervals(self, codes: np.ndarray, alignment: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the score of every anchor (rows) with every coded row (columns)."""
        width = self.values.shape[1]
        positive = np.zeros((len(self.keys), len(codes)), np.int64)
        for p, plane in enumerate(self.planes):
            for word in range(codes.shape[1]):
                positive += np.bitwise_count(plane[:, None, word] & codes[None, :, word]).astype(np.int64) << p
        positive -= self.shift * np.bitwise_count(codes).sum(1, dtype=np.int64)
        estimate = (2 * positive - self.sums[:, None]).astype(float)
        rest = np.maximum(self.lengths[:, None] - estimate**2 / width, 0) * np.maximum(length - alignment**2 / width, 0)
        spread = np.sqrt(rest) + 1e-9 * np.sqrt(self.lengths[:, None] * length) + 1e-6
        middle = estimate * (alignment / width)
        gain = _block(width)
        return (middle - spread) / gain, (middle + spread) / gain

    def scores(self, places: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of an anchor's place and a row's vector."""
        return np.einsum("ij,ij->i", self.values[places], values)


def rotate(values: np.ndarray) -> np.ndarray:
    """Flip random signs and apply a Hadamard matrix to blocks of components; inner products grow by the block size."""
    rows, width = values.shape
    block = _block(width)
    out = values * np.random.default_rng(64).choice([-1, 1], width)
    step = 1
    while step < block:
        pairs = out.reshape(rows, -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
        step *= 2
    return out.reshape(rows, width)


def _block(width: int) -> int:
    """The largest power of two that divides the width."""
    return width & -width


def pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    return np.packbits(bits.astype(bool), axis=1).view(np.uint64)


def _first(candidates: DataFrame, count: int) -> DataFrame:
    """The `count` best of each place, ranked from 1."""
    order = Window.partitionBy("place").orderBy(F.desc("score"), "key")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the signs of the rotated vector, their alignment with it and its squared length."""
    for batch in batches:
        if not batch.num_rows:
            continue
        turned = rotate(matrix(batch.column("values")))
        codes = pa.array([row.tobytes() for row in pack(turned >= 0)], pa.binary())
        alignment, length = np.abs(turned).sum(1).astype(float), (turned.astype(float) ** 2).sum(1)
        yield pa.record_batch(
            [*batch.columns, codes, pa.array(alignment), pa.array(length)],
            names=[*batch.schema.names, "code", "alignment", "length"],
        )


@dataclass
class Best:
    """The best rows seen so far for each of a number of places."""

    places: int
    count: int

    def __post_init__(self):
        self.place, self.key, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(self.places, -np.inf)  # a lower score can no longer enter

    def add(self, place: np.ndarray, key: np.ndarray, score: np.ndarray) -> None:
        place, key, score = (np.concatenate(pair) for pair in ((self.place, place), (self.key, key), (self.score, score)))
        order = np.lexsort((key, -score, place))
        place, key, score = place[order], key[order], score[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        kept = rank < self.count
        last = rank == self.count - 1
        self.least[place[last]] = score[last]
        self.place, self.key, self.score = place[kept], key[kept], score[kept]

    def batch(self) -> pa.RecordBatch:
        return pa.record_batch([pa.array(self.place, pa.int32()), pa.array(self.key), pa.array(self.score)], names=["place", "key", "score"])


def _blocks(batches: Iterator[pa.RecordBatch], seekers: Seekers):
    """Coded rows, a few at a time, with the intervals of their scores."""
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS):
            batch = whole.slice(start, ROWS)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            low, high = seekers.intervals(codes, batch.column("alignment").to_numpy(), batch.column("length").to_numpy())
            same = seekers.labels[:, None] == np.array(batch.column("label").to_pylist(), object)
            yield batch.column("key").to_numpy(), matrix(batch.column("values")), same, low, high


def _scored(seekers: Seekers, possible: np.ndarray, values: np.ndarray):
    """Exact scores of the marked pairs, some at a time: anchors' places, rows' places, scores."""
    places, rows = np.nonzero(possible)
    for start in range(0, len(places), PAIRS):
        at, row = places[start : start + PAIRS], rows[start : start + PAIRS]
        yield at, row, seekers.scores(at, values[row])


def _nearest_positives(seekers: Seekers, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(seekers.keys), count)
        for keys, values, same, _, high in _blocks(batches, seekers):
            possible = same & (seekers.keys[:, None] != keys) & (high >= best.least[:, None])
            for at, row, score in _scored(seekers, possible, values):
                best.add(at, keys[row], score)
        yield best.batch()

    return run


def _best_negatives(seekers: Seekers, wanted: list[tuple[int, int, int]], count: int, percent: tuple[int, int]):
    """`wanted` lists the positives as (anchor's place, key, score); results are placed by it."""
    anchor, _, positive = np.array(wanted, np.int64).T
    order = np.argsort(anchor, kind="stable")
    first, last = (np.searchsorted(anchor[order], np.arange(len(seekers.keys)), side) for side in ("left", "right"))
    least, most = positive * percent[0], positive * percent[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(wanted), count)
        for keys, values, same, low, high in _blocks(batches, seekers):
            floor, ceiling = np.full(len(seekers.keys), np.inf), np.full(len(seekers.keys), -np.inf)
            np.minimum.at(floor, anchor, np.maximum(least / 100, best.least))
            np.maximum.at(ceiling, anchor, most / 100)
            possible = ~same & (high >= floor[:, None]) & (low <= ceiling[:, None])
            for at, row, score in _scored(seekers, possible, values):
                for turn in range(int((last - first).max())):
                    has = first[at] + turn < last[at]
                    place, other, points = order[first[at[has]] + turn], row[has], score[has]
                    fits = (100 * points >= least[place]) & (100 * points <= most[place]) & (points >= best.least[place])
                    best.add(place[fits], keys[other[fits]], points[fits])
        yield best.batch()

    return run

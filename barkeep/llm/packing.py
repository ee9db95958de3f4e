"""Packing token pieces into fixed-length training sequences by best-fit decreasing."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.llm.tokenizing import encoder
from barkeep.llm.words import small_batches

SEQUENCE_TOKENS = 2048
#: The id appended to every document.
END_ID = 0
_SEQUENCES_PER_TASK = 2**40


class OpenBins:
    """Bins by the room left in them, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._held = [0] * (2 * self._leaves)  # bins below each node

    def put(self, room: int, bin_id: int) -> None:
        self._bins[room].append(bin_id)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) of the fullest bin with at least `length` left, if there is one."""
        node = length + self._leaves
        if not self._held[node]:
            while node > 1 and (node & 1 or not self._held[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._held[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return room, self._bins[room].pop()

    def _add(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._held[node] += change
            node >>= 1


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text, append END_ID and cut what is longer than `capacity`.

    Returns (key, piece, start, length, ids): `ids` holds little-endian unsigned 32-bit numbers, `start` the
    document's ids before the piece. Only the first piece of a cut document may be shorter than `capacity`.
    A null or empty text is one piece with END_ID alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.asarray([END_ID], "<u4").tobytes()
        for batch in small_batches(batches, "body"):
            rows, pieces, starts, bodies = [], [], [], []
            for row, ids in enumerate(encoder(tokenizer).ids(batch.column("body").to_pylist())):
                ids += end
                size = len(ids) // 4
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                for piece, (begin, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(begin)
                    bodies.append(ids[4 * begin : 4 * stop])
            yield pa.record_batch(
                [
                    batch.column("key").take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array([len(b) // 4 for b in bodies], pa.int64()),
                    pa.array(bodies, pa.binary()),
                ],
                names=["key", "piece", "start", "length", "ids"],
            )

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids binary")
    return out.withColumnRenamed("key", key)


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """Place every row into a sequence of at most `capacity` and add (sequence_id, offset).

    Rows are dealt evenly over the shuffle partitions by a hash of all columns, whatever document they come
    from. Each partition places its rows from the longest down, each into the fullest sequence that still has
    room, and holds only the open sequences in memory. A partition leaves about one sequence part-filled, so the
    result stays near the fewest possible as long as partitions hold thousands of rows. Rows of equal
    length are placed in the order of the other columns. Lengths must lie between 1 and `capacity`.
    """
    names = [c for c in pieces.columns if c != length]
    dealt = pieces.repartition(*pieces.columns).sortWithinPartitions(F.desc(length), *names)
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity)
        last = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK - 1
        for batch in batches:
            sequences, offsets = [], []
            for size in batch.column(length).to_pylist():
                if not 1 <= size <= capacity:
                    raise ValueError(f"a piece of length {size} does not fit a sequence of {capacity}")
                found = bins.take(size)
                if found is None:
                    last += 1
                    found = capacity, last
                room, sequence = found
                bins.put(room - size, sequence)
                sequences.append(sequence)
                offsets.append(capacity - room)
            yield pa.record_batch(
                [*batch.columns, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    return dealt.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into 2,048-token sequences, with a CRC-32 of each piece's ids."""
    return packed_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies: (doc_id, piece, start, length, ids_crc32, sequence_id, offset)."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))

"""Words of whole Arrow text columns as numpy arrays: boundaries and 64-bit hashes.

A word is a run of bytes other than space and 0x09-0x0D, so UTF-8 text needs no decoding. All functions
work on a column at a time; callers cut their batches with `small_batches` to bound memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; one longer text is still handled whole.
CHUNK_BYTES = 300_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@dataclass
class Words:
    """Words of a text column: byte ranges in `data`, hashes, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray  # text i owns words firsts[i] to firsts[i + 1]


def small_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about CHUNK_BYTES of the given text column."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes.astype(np.int64)) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)
        pa.default_memory_pool().release_unused()


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's start in them (one more entry than texts); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all of them."""
    x = x ^ (x >> np.uint64(32))
    x = x * _STEP
    x ^= x >> np.uint64(32)
    x *= _STEP
    x ^= x >> np.uint64(32)
    return x


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text. `lower` folds A-Z before hashing."""
    data, offsets = text_buffer(texts)
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], solid])
    after = np.concatenate([solid, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    up, down = _power("up", len(data) + 1), _power("down", len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] if lower else data).astype(np.uint64) * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words, also of runs that cross from one text to the next."""
    total = max(0, len(hashes) - size + 1)
    out = np.zeros(total, np.uint64)
    for k in range(size):
        out *= _STEP
        out += hashes[k : k + total]
    return mix(out)


def _power(way: str, size: int) -> np.ndarray:
    if len(_powers[way]) < size:
        base = _BASE if way == "up" else pow(_BASE, -1, 2**64)
        factors = np.full(max(size, CHUNK_BYTES * 2), base, np.uint64)
        factors[0] = 1
        _powers[way] = np.multiply.accumulate(factors)
    return _powers[way]

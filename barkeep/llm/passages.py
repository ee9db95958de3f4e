"""Bringing together the places where documents may share a passage, without comparing all documents.

Of every `window` consecutive words, the run of `gram` words with the least hash is the anchor, so equal windows
have equal anchors. Windows with the same anchor form a fragment, and fragments travel to a bucket chosen by their
anchor. A fragment holds one byte per word, enough to align texts, and optionally a 32-bit check of every window,
which tells windows apart that differ in a single word.
Fragments are packed into one binary per bucket and map task, and equal fragments of a task travel once, so a
passage that sits in a third of all documents does not load the task that handles it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.llm.words import gram_hashes, mix, small_batches, split_words

#: Fragments gathered in a task before they are packed.
FRAGMENTS_PER_PACK = 400_000
#: Buckets per shuffle partition; a task holds one bucket at a time.
BUCKETS_PER_PARTITION = 4

SPANS_SCHEMA = "doc_id long, version long, start int, end int, other_id long"


@dataclass
class Fragments:
    """Rows of fragments. `words` holds a byte (1 to 255) per word, padded with 0."""

    doc: np.ndarray  # document id
    version: np.ndarray  # checksum of the text, which tells rows with the same id apart
    start: np.ndarray  # first word in the document
    size: np.ndarray  # words
    anchor: np.ndarray  # place of the anchor in the fragment
    tag: np.ndarray  # hash of the anchor
    words: np.ndarray
    checks: np.ndarray  # hash of each window, padded with 0; no columns when not asked for

    def take(self, rows: np.ndarray) -> Fragments:
        return Fragments(*(getattr(self, f.name)[rows] for f in fields(self)))

    def keys(self) -> np.ndarray:
        """A hash of each fragment's words, window checks and anchor."""
        width = -self.words.shape[1] % 8
        blocks = np.pad(self.words, ((0, 0), (0, width))).view(np.uint64)
        out = self.tag + self.anchor.astype(np.uint64)
        for column in [*blocks.T, *self.checks.T]:
            out = mix(out) + column
        return mix(out)


@dataclass
class Spans:
    """Word ranges of documents that also occur in the document `other`."""

    doc: np.ndarray
    version: np.ndarray
    start: np.ndarray
    end: np.ndarray
    other: np.ndarray


_KINDS = {"doc": "<i8", "version": "<u4", "start": "<i4", "size": "u1", "anchor": "u1", "tag": "<u4"}


def text_version(text: Column) -> Column:
    """The checksum that spans carry for a text; null counts as empty."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def shared_spans(
    docs: DataFrame, window: int, gram: int, resolve: Callable[[Fragments], Spans], checked: bool, first_too: bool
) -> DataFrame:
    """Return (doc_id, version, start, end, other_id): what `resolve` finds among fragments with equal anchors.

    `resolve` gets the fragments of one bucket whose anchors occur in two or more documents. Of fragments that
    are equal in one map task, only those of the smallest document id reach it; the others are spans
    at once, and with `first_too` so is the one that travels on. `checked` asks for window checks. Rows without an
    id take no part.
    """
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    rows = rows.select(F.col("doc_id").cast("long"), text_version(F.col("text")).alias("version"), "text")

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Fragments] = []
        for batch in small_batches(batches, "text"):
            held.append(_cut(batch, window, gram, checked))
            if sum(len(h.doc) for h in held) >= FRAGMENTS_PER_PACK:
                yield from _pack(join_rows(held), buckets, window, first_too)
                held = []
        if held:
            yield from _pack(join_rows(held), buckets, window, first_too)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed in by_bucket(batches):
            spans = [_unpack_spans(packed)]
            fragments = _in_several_documents(_unpack(packed, window, gram, checked))
            if len(fragments.doc):
                spans.append(resolve(fragments))
            columns = [getattr(join_rows(spans), f.name) for f in fields(Spans)]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
            names = ["doc_id", "version", "start", "end", "other_id"]
            yield pa.record_batch([pa.array(c).cast(k) for c, k in zip(columns, kinds)], names=names)

    schema = ", ".join(["bucket int", "spans binary", *(f"`{name}` binary" for name in [*_KINDS, "words", "checks"])])
    packs = rows.mapInArrow(scatter, schema).repartition("bucket").sortWithinPartitions("bucket")
    return packs.mapInArrow(gather, SPANS_SCHEMA)


def _cut(batch: pa.RecordBatch, window: int, gram: int, checked: bool) -> Fragments:
    """All fragments of a batch of texts."""
    words = split_words(batch.column("text"))
    grams = gram_hashes(words.hashes, gram)
    counts = np.diff(words.firsts)
    doc = np.repeat(np.arange(len(counts)), counts)
    reach = window - gram + 1
    total = max(0, len(doc) - window + 1)
    # The place stands in the low bits, so the least value also names the leftmost least gram.
    ranked = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    least, have = ranked, 1
    while have < reach:
        step = min(have, reach - have)
        least = np.minimum(least[: len(least) - step], least[step:])
        have += step
    anchors = (least[:total] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = doc[:total] == doc[window - 1 :] if total else np.zeros(0, bool)
    new = np.ones(total, bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | ~whole[:-1] | (doc[1:total] != doc[: total - 1])
    first = np.flatnonzero(new & whole)
    ends = np.flatnonzero(np.append(new | ~whole, True))
    sizes = ends[np.searchsorted(ends, first, side="right")] - first + window - 1
    marks = (words.hashes % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    columns = np.arange(2 * window - gram)
    body = np.append(marks, np.zeros(len(columns), np.uint8))[first[:, None] + columns]
    body[columns >= sizes[:, None]] = 0
    places = np.arange(reach if checked else 0)
    hashes = gram_hashes(words.hashes, window) if checked else np.zeros(0, np.uint64)
    checks = np.append((hashes >> np.uint64(32)).astype(np.uint32), np.zeros(reach, np.uint32))[first[:, None] + places]
    checks[places > (sizes - window)[:, None]] = 0
    owner = doc[first] if len(doc) else first
    return Fragments(
        batch.column("doc_id").to_numpy()[owner],
        batch.column("version").to_numpy()[owner].astype(np.uint32),
        (first - words.firsts[owner]).astype(np.int32),
        sizes.astype(np.uint8),
        (anchors[first] - first).astype(np.uint8),
        (grams[anchors[first]] >> np.uint64(32)).astype(np.uint32),
        body,
        checks,
    )


def _pack(rows: Fragments, buckets: int, window: int, first_too: bool) -> Iterator[pa.RecordBatch]:
    """One row per bucket, after setting apart the copies that are equal within the task."""
    later, earliest, latest = repeats(rows.keys(), rows.doc)
    spans = whole_fragments(rows, later, earliest)
    if first_too:
        spans = join_rows([spans, whole_fragments(rows, ~later & (latest > earliest), latest)])
    spans = merge_spans(spans)
    rows = rows.take(np.flatnonzero(~later))
    bucket = (mix(rows.tag.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    rows = rows.take(order := np.argsort(bucket, kind="stable"))
    used, begins = np.unique(bucket[order], return_index=True)
    ends = np.append(begins[1:], len(order))
    columns = {name: [getattr(rows, name)[a:b].astype(kind).tobytes() for a, b in zip(begins, ends)] for name, kind in _KINDS.items()}
    filled = rows.words != 0
    columns["words"] = [rows.words[a:b][filled[a:b]].tobytes() for a, b in zip(begins, ends)]
    windows = np.arange(rows.checks.shape[1]) < (rows.size.astype(int) - window + 1)[:, None]
    columns["checks"] = [rows.checks[a:b][windows[a:b]].tobytes() for a, b in zip(begins, ends)]
    found = [b""] * len(used)
    if len(spans.doc):
        share = np.array_split(np.arange(len(spans.doc)), max(1, len(used)))
        body = np.stack([getattr(spans, f.name).astype(np.int64) for f in fields(Spans)], axis=1)
        found = [body[part].tobytes() for part in share]
    names = ["bucket", "spans", *columns]
    yield pa.record_batch([pa.array(used), pa.array(found, pa.binary()), *(pa.array(c, pa.binary()) for c in columns.values())], names=names)


def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by bucket, one bucket at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        bucket = batch.column("bucket").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
        for a, b in zip(cuts, cuts[1:]):
            if held and b > a and held[-1].column("bucket")[0].as_py() != bucket[a]:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _unpack(packed: pa.Table, window: int, gram: int, checked: bool) -> Fragments:
    columns = {name: np.frombuffer(_bytes(packed, name), kind) for name, kind in _KINDS.items()}
    size = columns["size"].astype(int)[:, None]
    words = np.zeros((len(size), 2 * window - gram), np.uint8)
    words[np.arange(words.shape[1]) < size] = np.frombuffer(_bytes(packed, "words"), np.uint8)
    checks = np.zeros((len(size), window - gram + 1 if checked else 0), np.uint32)
    checks[np.arange(checks.shape[1]) <= size - window] = np.frombuffer(_bytes(packed, "checks"), np.uint32)
    return Fragments(**columns, words=words, checks=checks)


def _unpack_spans(packed: pa.Table) -> Spans:
    return Spans(*np.frombuffer(_bytes(packed, "spans"), np.int64).reshape(-1, len(fields(Spans))).T)


def _bytes(packed: pa.Table, name: str) -> bytes:
    return b"".join(packed.column(name).to_pylist())


def join_rows(parts: list) -> Fragments | Spans:
    """Stack the rows of several Fragments, or of several Spans."""
    kind = type(parts[0])
    return kind(*(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(kind)))


def _in_several_documents(rows: Fragments) -> Fragments:
    """Fragments whose anchor occurs in two or more documents, in the order of anchor and document."""
    order = np.lexsort((rows.doc, rows.tag))
    tag, doc = rows.tag[order], rows.doc[order]
    begins = np.flatnonzero(np.append(True, tag[1:] != tag[:-1])) if len(tag) else np.zeros(0, int)
    ends = np.append(begins[1:], len(tag))
    several = doc[begins] != doc[ends - 1] if len(tag) else np.zeros(0, bool)
    return rows.take(order[np.repeat(several, ends - begins)])


def repeats(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether an equal key stands in a smaller document, and the smallest and largest document of each key."""
    if not len(keys):
        return np.zeros(0, bool), doc, doc
    order = np.lexsort((doc, keys))
    ordered = keys[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    ends = np.append(begins[1:], len(keys))
    earliest, latest = np.empty_like(doc), np.empty_like(doc)
    earliest[order] = np.repeat(doc[order][begins], ends - begins)
    latest[order] = np.repeat(doc[order][ends - 1], ends - begins)
    return doc > earliest, earliest, latest


def whole_fragments(rows: Fragments, which: np.ndarray, other: np.ndarray) -> Spans:
    """The selected fragments as spans shared with the documents `other`."""
    start = rows.start[which]
    return Spans(rows.doc[which], rows.version[which], start, start + rows.size[which], other[which])


def merge_spans(spans: Spans) -> Spans:
    """Join spans of a document that overlap or touch; the smallest other document stays."""
    if not len(spans.doc):
        return spans
    order = np.lexsort((spans.start, spans.version, spans.doc))
    doc, version, start, end, other = (getattr(spans, f.name)[order] for f in fields(Spans))
    row = np.cumsum(np.append(False, (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])))
    reach = np.maximum.accumulate(row * 2**32 + end)  # the furthest end so far in the same document
    new = np.append(True, row[1:] * 2**32 + start[1:] > reach[:-1])
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(new)) - 1
    return Spans(doc[begins], version[begins], start[begins], reach[ends] % 2**32, np.minimum.reduceat(other, begins))

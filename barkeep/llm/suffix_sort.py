"""Long passages that documents share, found in sparse suffix arrays.

Only suffixes that start at an anchor (see `passages`) are kept. Each bucket sorts them by the words from the anchor
on and, in a second array, by the words before it. Suffixes that agree over a number of words stand side by side in
such an array, so the places of a window in both arrays tell all documents that have it, however many there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.passages import Fragments, Spans, merge_spans, repeats, shared_spans
from barkeep.llm.words import mix

#: Words that a shared passage has at least.
PASSAGE = 50
_GRAM = 8


def shared_windows(rows: Fragments) -> Spans:
    """The part of each fragment whose windows of PASSAGE words other documents also have.

    All windows of a fragment hold its anchor, so those that are shared make up one span.
    """
    width = rows.words.shape[1]
    columns = np.arange(width)
    padded = np.pad(rows.words, ((0, 0), (width, width)))
    at = np.arange(len(rows.doc))[:, None]
    anchor = rows.anchor.astype(np.int64)
    onward = SuffixArray(rows.tag, padded[at, anchor[:, None] + width + columns])
    back = SuffixArray(rows.tag, padded[at, anchor[:, None] + width - 1 - columns])
    first, last = np.full(len(anchor), width), np.full(len(anchor), -1)
    other = np.full(len(anchor), np.iinfo(np.int64).max)
    for before in range(PASSAGE - _GRAM + 1):
        place = anchor - before
        has = np.flatnonzero((place >= 0) & (place + PASSAGE <= rows.size))
        place, doc = place[has], rows.doc[has]
        same = onward.groups(PASSAGE - before)[has] << np.uint64(32) | back.groups(before)[has]
        # One byte per word leaves some different words equal; the window's hash tells them apart.
        later, earliest, latest = repeats(mix(same) + rows.checks[has, place], doc)
        shared = earliest < latest
        has, place, partner = has[shared], place[shared], np.where(later, earliest, latest)[shared]
        first[has], last[has] = np.minimum(first[has], place), np.maximum(last[has], place)
        other[has] = np.minimum(other[has], partner)
    found = np.flatnonzero(last >= 0)
    start = rows.start[found]
    spans = Spans(rows.doc[found], rows.version[found], start + first[found], start + last[found] + PASSAGE, other[found])
    return merge_spans(spans)


class SuffixArray:
    """The order of zero-padded suffixes within their tags, with the words that each shares with the one before."""

    def __init__(self, tags: np.ndarray, suffixes: np.ndarray) -> None:
        keys = np.hstack([tags.astype(">u4").view(np.uint8).reshape(-1, 4), suffixes])
        self._order = np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")
        ordered, tags = suffixes[self._order], tags[self._order]
        self._common = np.where(tags[1:] == tags[:-1], _common(ordered[1:], ordered[:-1]), -1)

    def groups(self, size: int) -> np.ndarray:
        """A number for each suffix, equal for those with the same tag and the same first `size` words."""
        out = np.zeros(len(self._order), np.uint64)
        out[self._order[1:]] = np.cumsum(self._common < size)
        return out


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each pair of zero-padded rows."""
    differs = (a != b) | (a == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def shared_passages(docs: DataFrame) -> DataFrame:
    """Return (doc_id, start, end, other_id) for passages of PASSAGE words or more that another document also has.

    `start` and `end` count words; overlapping finds of a document are one passage, and `other_id` is a
    document that shares part of it. Every document that holds the passage is reported, the first
    included. Rows without a doc_id or text hold none; rows that share a doc_id are not compared.
    """
    spans = shared_spans(docs, PASSAGE, _GRAM, shared_windows, checked=True, first_too=True)
    spans = spans.groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(F.struct("start", "end", "other_id"))).alias("spans"))
    none = F.array().cast("array<struct<start:int,end:int,other_id:bigint>>")

    def add(done, span):
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(
            last["start"].alias("start"),
            F.greatest(last["end"], span["end"]).alias("end"),
            F.least(last["other_id"], span["other_id"]).alias("other_id"),
        )
        touches = (F.size(done) > 0) & (span["start"] <= last["end"])
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(
            F.concat(done, F.array(span))
        )

    merged = spans.select("doc_id", F.explode(F.aggregate("spans", none, add)).alias("span"))
    return merged.select("doc_id", "span.start", "span.end", "span.other_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long passages that documents share with others."""
    return shared_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))

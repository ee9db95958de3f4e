"""Removing passages that an earlier document already has, by suffix automata.

The reference text is cut into shards of fragments that share an anchor (see `passages`). Each shard's suffix
automaton takes the fragments in document order; before a document's fragments enter it, they stream through it and
their matching statistics show which windows an earlier document has; window hashes confirm them. The shards reach the documents
by a shuffle instead of a broadcast, because the reference is the corpus itself and has no size bound.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.llm.passages import Fragments, Spans, join_rows, repeats, shared_spans, text_version, whole_fragments
from barkeep.llm.words import small_batches

#: Words of a passage that is removed when an earlier document has it.
WINDOW = 13
_GRAM = 5
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class SuffixAutomaton:
    """All substrings of the byte strings added so far."""

    def __init__(self) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._size = [0]

    def add(self, word: bytes) -> None:
        last = 0
        for letter in word:
            last = self._extend(last, letter)

    def matches(self, word: bytes, least: int) -> list[int]:
        """Starts of the runs of `least` letters of `word` that the automaton holds."""
        found = []
        state = matched = 0
        for at, letter in enumerate(word):
            while state and letter not in self._next[state]:
                state = self._link[state]
                matched = self._size[state]
            if letter in self._next[state]:
                state = self._next[state][letter]
                matched += 1
            if matched >= least:
                found.append(at - least + 1)
        return found

    def _extend(self, last: int, letter: int) -> int:
        """The state of the string that ends in `last` and `letter`."""
        known = self._next[last].get(letter)
        if known is not None:
            return known if self._size[known] == self._size[last] + 1 else self._split(last, letter, known)
        new = self._state({}, 0, self._size[last] + 1)
        while last >= 0 and letter not in self._next[last]:
            self._next[last][letter] = new
            last = self._link[last]
        if last >= 0:
            known = self._next[last][letter]
            fits = self._size[known] == self._size[last] + 1
            self._link[new] = known if fits else self._split(last, letter, known)
        return new

    def _split(self, last: int, letter: int, known: int) -> int:
        """Set apart the shorter strings of a state, which now also end elsewhere."""
        part = self._state(dict(self._next[known]), self._link[known], self._size[last] + 1)
        self._link[known] = part
        while last >= 0 and self._next[last].get(letter) == known:
            self._next[last][letter] = part
            last = self._link[last]
        return part

    def _state(self, following: dict[int, int], link: int, size: int) -> int:
        self._next.append(following)
        self._link.append(link)
        self._size.append(size)
        return len(self._size) - 1


def earlier_windows(rows: Fragments) -> Spans:
    """Spans of the windows that also start in a smaller document, for fragments ordered by anchor and document."""
    keys = rows.keys()
    later, earliest, _ = repeats(keys, rows.doc)
    copies = whole_fragments(rows, later, earliest)
    # What is left stands in the first document that has the fragment; other fragments may still cover parts of it.
    left = np.flatnonzero(~later)
    tags = rows.tag[left]
    varied = np.repeat(*_runs_with_several(tags, keys[left]))
    left = left[varied]
    found: list[tuple[int, int]] = []
    width = rows.words.shape[1]
    body, sizes = rows.words[left].tobytes(), rows.size[left].tolist()
    texts = [body[i * width : i * width + size] for i, size in enumerate(sizes)]
    places = zip(rows.tag[left].tolist(), rows.doc[left].tolist(), left.tolist(), texts, rows.checks[left].tolist())
    for _, shard in groupby(places, key=lambda x: x[0]):
        automaton = SuffixAutomaton()
        known: set[int] = set()
        for _, own in groupby(shard, key=lambda x: x[1]):
            own = list(own)
            for _, _, row, text, checks in own:
                found += [(row, start) for start in automaton.matches(text, WINDOW) if checks[start] in known]
            for _, _, _, text, checks in own:
                automaton.add(text)
                known.update(checks[: len(text) - WINDOW + 1])
    row, start = np.array(found, np.int64).reshape(-1, 2).T
    begin = rows.start[row] + start
    parts = Spans(rows.doc[row], rows.version[row], begin, begin + WINDOW, rows.doc[row])
    return join_rows([copies, parts])


def _runs_with_several(groups: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of equal groups: whether it has different keys, and its length."""
    if not len(groups):
        return np.zeros(0, bool), np.zeros(0, int)
    begins = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    low, high = np.minimum.reduceat(keys, begins), np.maximum.reduceat(keys, begins)
    return low != high, np.diff(np.append(begins, len(groups)))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_words, n_removed, text, rest) for every row, without words that an earlier document has.

    A word goes when it lies in a run of WINDOW words that also starts in a document with a smaller doc_id; runs
    are judged on the input. `text` is the original with those words cut out, and unchanged when none go. Words are
    runs of characters other than space and 0x09-0x0D. Null texts have no words. Rows without a doc_id stay whole,
    and rows that share one are never compared with each other. `rest` holds the other columns of `docs`.
    """
    spans = shared_spans(docs, WINDOW, _GRAM, earlier_windows, checked=True, first_too=False)
    spans = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    rows = docs.select(
        F.col("doc_id").cast("long"),
        text_version(F.col("text")).alias("version"),
        "text",
        F.struct(*others or [F.lit(None).cast("int").alias("none")]).alias("rest"),
    )
    joined = rows.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans", "rest")
    schema = T.StructType().add("doc_id", "long").add("n_words", "long").add("n_removed", "long").add("text", "string")
    return joined.mapInArrow(_remove, schema.add("rest", rows.schema["rest"].dataType))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        counts, removed, texts = [], [], []
        bounds = batch.column("spans")
        inner = bounds.flatten()
        starts, ends = inner.field("start").to_numpy(), inner.field("end").to_numpy()
        sizes = [0 if n is None else n for n in pa.compute.list_value_length(bounds).to_pylist()]
        at = 0
        for text, size in zip(batch.column("text").to_pylist(), sizes):
            words = [word.span() for word in _WORD.finditer(text or "")]
            counts.append(len(words))
            gone = np.zeros(0, int)
            if size:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, starts[at : at + size], 1)
                np.add.at(change, ends[at : at + size], -1)
                gone = np.flatnonzero(np.cumsum(change[:-1]))
            at += size
            removed.append(len(gone))
            texts.append(_without(text, words, gone) if len(gone) else text)
        columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
        yield pa.record_batch([*columns, batch.column("rest")], names=["doc_id", "n_words", "n_removed", "text", "rest"])


def _without(text: str, words: list[tuple[int, int]], gone: np.ndarray) -> str:
    """Cut words out of a text. Of the white space on both sides of a cut, the one with more line feeds stays."""
    parts, at = [], 0
    for run in np.split(gone, np.flatnonzero(np.diff(gone) > 1) + 1):
        first, last = int(run[0]), int(run[-1])
        begin, end = words[first][0], words[last][1]
        before = words[first - 1][1] if first else 0
        after = words[last + 1][0] if last + 1 < len(words) else len(text)
        spaces = text[before:begin], text[end:after]
        parts += [text[at:before], spaces[0] if spaces[0].count("\n") > spaces[1].count("\n") or not first else spaces[1]]
        at = after
    return "".join([*parts, text[at:]])


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go, and a digest of those that stay, joined by single spaces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = remove_repeated_passages(docs)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))

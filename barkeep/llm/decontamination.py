"""Benchmark items that reappear in documents, found through exact pieces and confirmed by edit distance.

An item with at most k edited words still holds one of its k + 1 pieces unchanged. Documents are searched for all
pieces at once, and around each hit Myers' bit-parallel algorithm measures the distance to the whole item.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.words import small_batches

#: Edited words allowed per word of an item.
ERROR_RATE = 0.1
#: Shorter items count only where they occur unchanged.
LEAST_EDITED_WORDS = 8
#: Items searched in one pass over the documents, which bounds what is sent to every task.
ITEMS_PER_PASS = 20_000

_WORD = re.compile(r"\w+")


def plain_words(text: str | None) -> list[str]:
    """Lower-cased words without punctuation."""
    return _WORD.findall((text or "").lower())


@dataclass
class Item:
    """A benchmark item ready for the search."""

    item_id: int
    words: list[str]
    budget: int
    masks: dict[str, int]


class ItemIndex:
    """The pieces of a set of items in one Aho-Corasick automaton."""

    def __init__(self, rows: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        self._items: list[Item] = []
        owners: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in rows:
            words = plain_words(text)
            if not words:
                continue
            budget = int(error_rate * len(words)) if len(words) >= LEAST_EDITED_WORDS else 0
            masks: dict[str, int] = {}
            for i, word in enumerate(words):
                masks[word] = masks.get(word, 0) | 1 << i
            item = Item(item_id, words, budget, masks)
            cuts = [len(words) * i // (item.budget + 1) for i in range(item.budget + 2)]
            for begin, end in zip(cuts, cuts[1:]):
                owners.setdefault(f" {' '.join(words[begin:end])} ", []).append((len(self._items), begin))
            self._items.append(item)
        self._pieces = ahocorasick.Automaton()
        for piece, places in owners.items():
            self._pieces.add_word(piece, (len(piece), places))
        if owners:
            self._pieces.make_automaton()

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """(item id, edited words, word the match ends before) for the best match of each item in a text."""
        if not self._items:
            return []
        words = plain_words(text)
        joined = f" {' '.join(words)} "
        hits = [(end - size + 1, places) for end, (size, places) in self._pieces.iter(joined)]
        if not hits:
            return []
        starts, at = [], 0
        for word in words:
            starts.append(at)
            at += len(word) + 1
        best: dict[int, tuple[int, int]] = {}
        seen = set()
        for where, places in hits:
            for index, offset in places:
                first = bisect_right(starts, where) - 1 - offset
                if (index, first) in seen:
                    continue
                seen.add((index, first))
                item = self._items[index]
                begin = max(0, first - item.budget)
                distance, size = least_distance(item, words[begin : first + len(item.words) + item.budget])
                if distance <= item.budget:
                    found = (distance, begin + size)
                    best[index] = min(best.get(index, found), found)
        return [(self._items[index].item_id, *found) for index, found in sorted(best.items())]


def least_distance(item: Item, words: list[str]) -> tuple[int, int]:
    """The fewest edits that turn the item into some run of `words`, and where the first such run ends."""
    size = len(item.words)
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = full, 0, size
    best = (size, 0)
    for at, word in enumerate(words, 1):
        equal = item.masks.get(word, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up = (minus | ~(across | plus)) & full
        down = plus & across
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        equal |= minus
        plus = (down | ~(equal | up)) & full
        minus = up & equal
        best = min(best, (score, at))
    return best


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Return (doc_id, item_id, distance, end_word) for every benchmark item that a document contains.

    An item is contained when at most `error_rate` of its words are edited; `distance` counts the edits and
    `end_word` the document's words up to the end of the match. Null and empty texts contain nothing; items of
    fewer than LEAST_EDITED_WORDS words must occur unchanged. Repeated rows of documents are reported each. The items go
    to the tasks in passes of about ITEMS_PER_PASS, however many there are.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = None
    for items in _item_blocks(benchmark):
        part = rows.mapInArrow(_searching(items, error_rate), "doc_id long, item_id long, distance int, end_word long")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The rows of `docs` that contain no benchmark item, with all their columns."""

    def clean(items: list[tuple[int, str]]):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items, error_rate)
            for batch in small_batches(batches, "text"):
                yield batch.filter(pa.array([not index.search(t) for t in batch.column("text").to_pylist()], pa.bool_()))

        return keep

    for items in _item_blocks(benchmark):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in blocks of about ITEMS_PER_PASS; at least one block."""
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    for k in range(passes):
        yield sorted((row.item_id, row.text) for row in items.where(block == k).collect())


def _searching(rows: list[tuple[int, str]], error_rate: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(rows, error_rate)
        names = ["doc_id", "item_id", "distance", "end_word"]
        for batch in small_batches(batches, "text"):
            found = [
                (doc_id, *match)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for match in index.search(text)
            ]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = list(zip(*found)) or [()] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return search


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edits."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_benchmark_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

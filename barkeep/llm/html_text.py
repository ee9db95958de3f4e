"""Main text of HTML pages: text blocks judged by a decision tree that sees each block and its neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.html_blocks import Block, read_blocks
from barkeep.llm.words import small_batches

#: Labelled blocks of sample pages, in page order: words, link density, in furniture, in article, main text.
LABELLED_PAGES = (
    ((6, 1.0, 1, 0, 0), (9, 0.0, 1, 0, 0), (7, 0.0, 0, 1, 1), (60, 0.0, 0, 1, 1), (1, 0.0, 0, 1, 1), (9, 0.1, 1, 0, 0)),
    ((4, 1.0, 1, 0, 0), (5, 0.0, 0, 1, 1), (2, 0.0, 0, 1, 1), (90, 0.1, 0, 1, 1), (12, 0.0, 1, 1, 0), (40, 0.0, 1, 1, 0)),
    ((3, 0.0, 0, 0, 0), (8, 0.0, 0, 1, 1), (45, 0.3, 0, 1, 1), (3, 1.0, 0, 1, 1), (30, 0.0, 0, 1, 1), (25, 0.0, 0, 0, 0)),
    ((70, 0.0, 1, 0, 0), (6, 0.0, 0, 1, 1), (1, 0.0, 0, 1, 1), (35, 0.0, 0, 0, 0), (5, 0.8, 0, 0, 0), (8, 0.0, 1, 0, 0)),
    ((5, 1.0, 0, 0, 0), (4, 1.0, 0, 0, 0), (8, 0.0, 0, 0, 1), (55, 0.0, 0, 0, 1), (80, 0.1, 0, 0, 1), (3, 1.0, 0, 0, 0)),
    ((2, 1.0, 0, 0, 0), (9, 0.0, 0, 0, 1), (40, 0.0, 0, 0, 1), (3, 0.0, 0, 0, 1), (60, 0.2, 0, 0, 1), (7, 0.6, 0, 0, 0)),
    ((30, 0.0, 1, 0, 0), (50, 0.0, 0, 0, 1), (65, 0.0, 0, 0, 1), (20, 0.9, 0, 0, 0), (15, 0.7, 0, 0, 0), (11, 0.0, 1, 0, 0)),
    ((12, 0.5, 1, 0, 0), (1, 0.0, 0, 0, 1), (25, 0.0, 0, 0, 1), (2, 0.0, 0, 0, 1), (33, 0.0, 1, 0, 0), (6, 1.0, 1, 0, 0)),
    ((1, 1.0, 0, 0, 0), (2, 1.0, 0, 0, 0), (50, 0.0, 0, 1, 1), (80, 0.0, 0, 1, 1), (60, 0.0, 0, 0, 0), (1, 1.0, 0, 0, 0)),
    ((1, 1.0, 0, 0, 0), (1, 0.0, 0, 0, 1), (45, 0.0, 0, 0, 1), (30, 0.1, 0, 0, 1), (1, 1.0, 0, 0, 0), (2, 1.0, 0, 0, 0)),
    ((2, 0.0, 0, 0, 1), (9, 0.0, 0, 0, 1), (4, 0.0, 0, 0, 1), (12, 0.1, 0, 0, 1), (6, 0.0, 0, 0, 1), (3, 0.0, 0, 0, 1)),
    ((1, 0.0, 0, 0, 1),),
    ((5, 1.0, 0, 0, 0), (9, 0.0, 0, 1, 1), (4, 1.0, 0, 1, 1), (6, 1.0, 0, 1, 1), (3, 0.9, 0, 1, 1), (7, 1.0, 1, 1, 0)),
)


def features(blocks: list[Block]) -> np.ndarray:
    """Per block: own words and link density, those of both neighbours, in furniture, outside and inside the article."""
    own = np.array([(b.n_words, b.link_density) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    has_article = any(b.in_article and not b.in_furniture for b in blocks)
    places = [(b.in_furniture, has_article and not b.in_article, b.in_article and not b.in_furniture) for b in blocks]
    places = np.array(places, float).reshape(-1, 3)
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], places])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> tuple | bool:
    """A classification tree by least Gini impurity: a verdict, or (feature, threshold, low side, high side)."""
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            high = rows[:, feature] > threshold
            impurity = sum(side.sum() * (1 - side.mean()) for side in (labels[high], labels[~high]))
            best = min(best, (round(float(impurity), 9), feature, float(threshold)))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold = best
    high = rows[:, feature] > threshold
    return feature, threshold, grow_tree(rows[~high], labels[~high], depth - 1), grow_tree(rows[high], labels[high], depth - 1)


@cache
def main_text_tree() -> tuple | bool:
    """The tree grown on LABELLED_PAGES."""
    pages = [[Block("", words, density, bool(f), bool(a)) for words, density, f, a, _ in p] for p in LABELLED_PAGES]
    labels = np.array([row[-1] for page in LABELLED_PAGES for row in page], float)
    return grow_tree(np.vstack([features(page) for page in pages]), labels)


def is_main(tree: tuple | bool, row: np.ndarray) -> bool:
    """Walk the tree with one block's features."""
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = high if row[feature] > threshold else low
    return tree


def main_text(page: str) -> str:
    """The page's main blocks, each with single spaces, joined by one space."""
    blocks = read_blocks(page)
    tree = main_text_tree()
    return " ".join(b.text for b, row in zip(blocks, features(blocks)) if is_main(tree, row))


def extract_text(pages: DataFrame, key: str = "page_id", page: str = "html") -> DataFrame:
    """Add `text` and its length `n_chars` to (key, url); a null or empty page has an empty text.

    Every row is kept, also with a null or repeated key. Character references are decoded; columns other than
    key, url and the page are ignored.
    """
    rows = pages.select(F.col(key).alias("key"), "url", F.coalesce(F.col(page), F.lit("")).alias("page"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "page"):
            texts = [main_text(p) for p in batch.column("page").to_pylist()]
            texts = [t.encode("utf-8", "replace").decode() for t in texts]  # a reference may name half a character
            columns = [batch.column("key"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.record_batch(columns, names=["key", "url", "text"])

    kind = rows.schema["key"].dataType.simpleString()
    texts = rows.mapInArrow(extract, f"key {kind}, url string, text string").withColumnRenamed("key", key)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))

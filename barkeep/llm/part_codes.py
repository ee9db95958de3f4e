"""Vectors compressed to one small codebook index for each of their parts, with exact integer arithmetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.components import written
from barkeep.llm.vectors import integer_vectors, matrix

#: Fixed points of each part's space whose distances to all parts are stored.
PIVOTS = 4


def compress_vectors(
    rows: DataFrame, scale: int = 4096, parts: int = 8, entries: int = 16, rounds: int = 6,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Return (key, code, error, label_error, codebooks_sha256) for every row with a finite vector.

    Components become floor(scale * x). Each part position has its own codebook, which starts as that part of the
    `entries` rows with the smallest keys and is refined in `rounds` rounds of k-means with floored means. `code`
    holds two hex digits for each part, `error` is the vector's squared distance to what its code stands for, and
    `label_error` adds it up over equal labels, null being one.

    The distances of every part to a few pivots are computed once. A round compares them with the pivots' distances
    to the codebook entries: by the triangle inequality their difference bounds the distance from below, so entries
    are tried in the order of their bounds until the bound exceeds the best exact distance.

    Rows without a usable vector are left out; see `integer_vectors` for vectors of different lengths. Repeated
    rows are coded alike, ties go to the lower entry, and null keys sort last. With fewer rows than entries the
    codebooks are smaller. Other columns are ignored.
    """
    columns = [F.col(key).alias("key"), F.col(label).alias("label")]
    vectors = written(integer_vectors(rows, columns, vector, scale, parts), "vectors")
    first = vectors.orderBy(F.asc_nulls_last("key"), "values").limit(entries).collect()
    if not first:
        return _named(vectors.select(
            "key", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
            F.lit(0).cast("long").alias("label_error"), F.lit("").alias("books")), key)
    books = np.array([row["values"] for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    pivots = _spread_out(books)
    table = written(vectors.mapInArrow(_pivot_distances(pivots), _with(vectors, "distances array<float>")), "parts")
    for _ in range(rounds):
        books = _refined(table, books, pivots)
    coded = written(table.mapInArrow(_codes(books, pivots), _with(table, "code string, error long", 2)), "codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return _named(joined.withColumn("books", F.lit(digest)), key)


def nearest_entries(
    values: np.ndarray, distances: np.ndarray, book: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest codebook entry and its squared distance; `distances` are the rows' to the pivots."""
    between = np.sqrt(((book[:, None] - pivots[None]) ** 2).sum(-1).astype(float))
    bounds = np.zeros((len(values), len(book)))
    for pivot in range(len(pivots)):
        np.maximum(bounds, np.abs(distances[:, pivot, None] - between[None, :, pivot]), out=bounds)
    # Stored distances are rounded to single precision, so a bound may be too high by that much.
    bounds -= 1e-6 * (distances.max(1, initial=0)[:, None] + between.max(initial=0))
    order = np.argsort(bounds, axis=1, kind="stable")
    best = np.full(len(values), np.iinfo(np.int64).max)
    entry = np.zeros(len(values), np.int64)
    open_rows = np.arange(len(values))
    for turn in range(len(book)):
        tried = order[open_rows, turn]
        bound = np.maximum(bounds[open_rows, tried], 0)
        going = bound * bound <= best[open_rows]
        open_rows, tried = open_rows[going], tried[going]
        if not len(open_rows):
            break
        exact = ((values[open_rows] - book[tried]) ** 2).sum(1)
        old, held = best[open_rows], entry[open_rows]
        better = (exact < old) | ((exact == old) & (tried < held))
        best[open_rows[better]], entry[open_rows[better]] = exact[better], tried[better]
    return entry, best


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings."""
    return compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def _named(coded: DataFrame, key: str) -> DataFrame:
    return coded.select(
        F.col("key").alias(key), "code", "error", "label_error", F.col("books").alias("codebooks_sha256")
    )


def _with(table: DataFrame, columns: str, dropped: int = 0) -> str:
    """The table's schema as text without its last columns, and with others added."""
    kept = table.schema.fields[: len(table.schema.fields) - dropped]
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), columns])


def _spread_out(books: np.ndarray) -> np.ndarray:
    """For each part, the first entry and then always the one farthest from those chosen."""
    chosen = []
    for book in books:
        picks = [0]
        while len(picks) < min(PIVOTS, len(book)):
            away = ((book[:, None] - book[picks][None]) ** 2).sum(-1).min(1)
            picks.append(int(away.argmax()))
        chosen.append(book[picks])
    return np.array(chosen)


def _pivot_distances(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = matrix(batch.column("values")).reshape(batch.num_rows, len(pivots), 1, -1)
            away = np.sqrt(((values - pivots[None]) ** 2).sum(-1).astype(float)).astype(np.float32)
            size = pivots.shape[0] * pivots.shape[1]
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * size
            yield pa.record_batch(
                [*batch.columns, pa.ListArray.from_arrays(offsets, away.ravel())], names=[*batch.schema.names, "distances"]
            )

    return run


def _assigned(batch: pa.RecordBatch, books: np.ndarray, pivots: np.ndarray):
    """Per part: its values, the rows' entries and the squared distances."""
    values = matrix(batch.column("values")).reshape(batch.num_rows, len(books), -1)
    distances = matrix(batch.column("distances"), float).reshape(batch.num_rows, len(books), -1)
    for part, book in enumerate(books):
        yield values[:, part], *nearest_entries(values[:, part], distances[:, part], book, pivots[part])


def _refined(table: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts nearest to them; unused entries stay."""
    n_parts, n_entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                for part, (values, entry, _) in enumerate(_assigned(batch, books, pivots)):
                    np.add.at(sums[part], entry, values)
                    counts[part] += np.bincount(entry, minlength=n_entries)
        place = np.arange(n_parts * n_entries)
        used = counts.ravel() > 0
        rows = [pa.array(row) for row in sums.reshape(len(place), width)[used].tolist()]
        for at, row, count in zip(place[used].tolist(), rows, counts.ravel()[used].tolist()):
            yield pa.record_batch(
                [pa.array([at] * width), pa.array(range(width)), row, pa.array([count] * width)],
                names=["entry", "position", "total", "n"],
            )

    shares = table.mapInArrow(add_up, "entry long, position long, total long, n long")
    totals = shares.groupBy("entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
    refined = books.copy().reshape(-1, width)
    for row in totals:  # one for each component of the codebooks
        refined[row.entry, row.position] = row.total // row.n
    return refined.reshape(books.shape)


def _codes(books: np.ndarray, pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            entries, errors = zip(*[(entry, error) for _, entry, error in _assigned(batch, books, pivots)])
            digits = np.stack(entries, 1).astype(np.uint8)
            codes = [row.tobytes().hex() for row in digits]
            yield pa.record_batch(
                [batch.column("key"), batch.column("label"), pa.array(codes), pa.array(np.sum(errors, 0))],
                names=["key", "label", "code", "error"],
            )

    return run

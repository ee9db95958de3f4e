"""An n-gram language model of a corpus, learned and applied without ever being in one place.

Texts are gathered into chunks of about a million words. A chunk asks for each of its distinct words once, then for
each of its distinct word pairs, then for its distinct triples. What it asks for goes, with the chunk's own counts, to
the task that owns the context. That task adds up the counts of all chunks, stores them as a compact trie level
(`trie.Level`), looks up what every chunk asked and answers with two bytes for each n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barkeep.llm.components import written
from barkeep.llm.trie import Level, probability
from barkeep.llm.words import mix, small_batches

#: Words of a chunk; longer texts are spread over several chunks.
CHUNK_WORDS = 1_000_000
#: N-grams of one task that owns contexts; a context that occurs more often is spread over several tasks.
SHARD_GRAMS = 2_000_000
#: A context that occurred less often tells little, and the next shorter one takes its place.
LEAST_CONTEXT = 2
#: The end of a text and, as a context, its beginning. No word is empty.
END = ""

_PIECE = "rows array<long>, keys array<{key}>, learned array<boolean>, sizes array<long>, contexts array<long>"


def score_texts(
    docs: DataFrame, learned: Column, priors: tuple[float, ...] = (300.0, 20.0), key: str = "doc_id", text: str = "text",
    chunk_words: int = CHUNK_WORDS, shard_grams: int = SHARD_GRAMS,
) -> DataFrame:
    """Return (key, learned, n_tokens, n_known, train_tokens, base_score, score) for every row of `docs`.

    Tokens are a text's words, with A-Z lower-cased, and one end. The model learns from the rows where `learned` is
    true. `n_known` counts tokens that occur there, `train_tokens` is the number of all tokens there. `base_score` is
    the log10 probability of the text by its single tokens, with one added to each count. `score` is that by n-grams:
    the relative frequency of a word after its context is smoothed with the prediction of the next shorter context,
    which counts for as many occurrences as `priors` says (for one word of context, then for two, which is the limit).

    A null text counts as empty, a null `learned` as false. Null and repeated keys keep their rows. Without rows to
    learn from, every token has probability one. Other columns are ignored. `chunk_words` and `shard_grams` bound the
    work of a task and do not change the result.
    """
    columns = [F.col(key).alias("key"), F.coalesce(learned, F.lit(False)).alias("learned"), F.col(text).alias("text")]
    pieces = _PIECE.format(key=dict(docs.dtypes)[key])
    chunks = docs.select(*columns).mapInArrow(
        _chunks(len(priors), chunk_words), f"chunk long, {pieces}, tokens binary, words array<string>, counts array<long>"
    )
    chunks = written(chunks, "text-chunks")
    words = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word")).select(
        "chunk", "place", F.col("word.words").alias("word"), F.col("word.counts").alias("n")
    )
    vocabulary = _numbered(words.where("n > 0").groupBy("word").agg(F.sum("n").alias("total")))
    size = vocabulary.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    known = words.select("chunk", "place", "word").join(vocabulary, "word").groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("place", "id", "total"))).alias("known")
    )
    known = written(known.mapInArrow(_packed_words, "chunk long, ids binary, totals binary"), "chunk-words")
    state = chunks.drop("words", "counts").join(known, "chunk", "left")
    asked = chunks.select(F.explode("sizes").alias("size")).agg(F.sum("size")).first()[0] or 0
    owners = Owners(asked // shard_grams + 1, shard_grams)
    for length in range(2, len(priors) + 2):
        questions = state.mapInArrow(_questions(priors[: length - 1], owners), QUESTION)
        answers = questions.groupBy("shard").applyInArrow(_answers(priors[length - 2]), "chunk long, shard int, codes binary")
        answers = answers.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("shard", "codes"))).alias("codes"))
        answers = answers.select("chunk", F.col("codes.codes").alias(f"codes{length}"))
        state = state.join(written(answers, "answers") if length <= len(priors) else answers, "chunk", "left")
    sums = "row long, key {key}, learned boolean, n_tokens long, n_known long, base_score double, score double"
    scores = state.mapInArrow(
        _scores(priors, owners, size.tokens, size.words), sums.format(key=dict(docs.dtypes)[key])
    )
    totals = [F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")]
    return scores.groupBy("row").agg(F.first("key").alias(key), F.first("learned").alias("learned"), *totals).select(
        key, "learned", "n_tokens", "n_known", F.lit(size.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them, chosen by a checksum of their number."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def packed(values: np.ndarray) -> bytes:
    """Integers compressed byte by byte, which suits small ones."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(body: bytes, dtype: type) -> np.ndarray:
    """What `packed` was given."""
    width, size = np.dtype(dtype).itemsize, int.from_bytes(body[:8], "little")
    planes = np.frombuffer(pa.decompress(body[8:], size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(dtype).ravel()


def _numbered(counts: DataFrame) -> DataFrame:
    """Number words from 1, frequent ones first, so that most numbers are small."""
    order = [F.desc("total"), F.col("word")]
    placed = counts.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.select("word", "total", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    placed = written(placed, "vocabulary")
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.col("before") + F.col("at") - F.shiftleft(F.col("part").cast("long"), 33) + 1
    # Beyond four billion words the rarest share a number.
    return placed.join(F.broadcast(before), "part").select("word", "total", F.least(number, F.lit(2**32 - 1)).alias("id"))


def _chunks(context: int, chunk_words: int):
    """Texts as runs of words numbered within their chunk.

    A piece starts with its context (the end before the text, or `context` words of the piece before), which is not
    scored again, and closes with the text's end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serial = TaskContext.get().partitionId() << 33
        row, pending, size = serial, [], 0
        for batch in small_batches(batches, "text"):
            lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(batch.column("text"), "")))
            solid = pc.not_equal(lists.flatten(), "")
            ends = np.concatenate([[0], np.cumsum(solid.to_numpy(zero_copy_only=False))])
            ends = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
            words, lengths = lists.flatten().filter(solid), np.diff(ends)
            parts = np.maximum(-(-lengths // chunk_words), 1)
            owner = np.repeat(np.arange(len(lengths)), parts)
            turn = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = ends[owner] + turn * chunk_words
            stop = np.minimum(start + chunk_words, ends[owner + 1])
            first, last = turn == 0, turn == parts[owner] - 1
            groups = np.flatnonzero(np.diff(np.cumsum(stop - start) // chunk_words)) + 1
            for a, b in zip([0, *groups], [*groups, len(owner)]):
                kept = owner[a:b]
                pieces = {
                    "rows": row + kept, "keys": batch.column("key").take(pa.array(kept)),
                    "learned": batch.column("learned").take(pa.array(kept)),
                    "first": first[a:b], "last": last[a:b], "lengths": stop[a:b] - start[a:b] + ~first[a:b] * context,
                }
                if first[a:b].all():
                    held = words.slice(start[a], stop[b - 1] - start[a])
                else:  # pieces of a long text overlap
                    held = pa.concat_arrays([
                        words.slice(s - (0 if f else context), e - s + (0 if f else context))
                        for s, e, f in zip(start[a:b], stop[a:b], first[a:b])
                    ])
                pending.append((pieces, held))
                size += len(held)
                if size >= chunk_words:
                    yield _chunk(serial, pending, context)
                    serial, pending, size = serial + 1, [], 0
            row += batch.num_rows
        if pending:
            yield _chunk(serial, pending, context)

    return run


def _chunk(serial: int, pending: list, context: int) -> pa.RecordBatch:
    coded = pa.concat_arrays([words for _, words in pending]).dictionary_encode()
    first, last, lengths = (np.concatenate([p[name] for p, _ in pending]) for name in ("first", "last", "lengths"))
    sizes, contexts = lengths + first + last, np.where(first, 1, context)
    stops = np.cumsum(sizes)
    tokens = np.full(stops[-1], len(coded.dictionary), np.uint32)
    inner = np.ones(len(tokens), bool)
    inner[(stops - sizes)[first]] = False
    inner[(stops - 1)[last]] = False
    tokens[inner] = coded.indices.to_numpy()
    learned = pa.concat_arrays([p["learned"] for p, _ in pending])
    counted = np.repeat(learned.to_numpy(zero_copy_only=False), sizes) & (_offsets(sizes) >= np.repeat(contexts, sizes))
    words = pa.concat_arrays([coded.dictionary, pa.array([END])])
    lists = [
        np.concatenate([p["rows"] for p, _ in pending]), pa.concat_arrays([p["keys"] for p, _ in pending]), learned,
        sizes, contexts,
    ]
    counts = np.bincount(tokens[counted], minlength=len(words))
    return pa.record_batch(
        [pa.array([serial]), *map(_one_list, lists), pa.array([packed(tokens)]), _one_list(words), _one_list(counts)],
        names=["chunk", "rows", "keys", "learned", "sizes", "contexts", "tokens", "words", "counts"],
    )


def _one_list(values) -> pa.ListArray:
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    """The place of every token in its piece."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _packed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's words as two dense arrays: number in the vocabulary (0 if unknown) and total count."""
    for batch in batches:
        for at in range(batch.num_rows):
            known = batch.column("known").slice(at, 1).flatten()
            place = known.field("place").to_numpy()
            columns = []
            for name, dtype in (("id", np.uint32), ("total", np.uint64)):
                dense = np.zeros(place.max() + 1, dtype)
                dense[place] = known.field(name).to_numpy()
                columns.append(pa.array([packed(dense)]))
            yield pa.record_batch([batch.column("chunk").slice(at, 1), *columns], names=["chunk", "ids", "totals"])


@dataclass(frozen=True)
class Owners:
    """The tasks that own contexts; one that occurs more than `grams` times is spread over several."""

    count: int
    grams: int


class _Chunk:
    """A chunk's tokens with what is known about them so far."""

    def __init__(self, row: dict, priors: tuple[float, ...], owners: Owners):
        self.sizes, self.contexts = np.array(row["sizes"]), np.array(row["contexts"])
        self.offsets = _offsets(self.sizes)
        self.scored = self.offsets >= np.repeat(self.contexts, self.sizes)
        self.learned = np.repeat(np.array(row["learned"], bool), self.sizes) & self.scored
        self.owners = owners
        tokens = unpacked(row["tokens"], np.uint32)
        self.ids, self.seen = np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64)
        if row["ids"] is not None:
            ids, totals = unpacked(row["ids"], np.uint32), unpacked(row["totals"], np.uint64)
            told = tokens < len(ids)
            self.ids[told], self.seen[told] = ids[tokens[told]], totals[tokens[told]]
        self.totals = self.seen
        # Of the n-gram that ends at each token: its place among the chunk's, and how often it was seen.
        self.place, self.keys = self.ids, None
        self.extend()
        self.shares = []
        for length, prior in enumerate(priors, 2):
            codes = row.get(f"codes{length}")
            if f"codes{length}" not in row:
                break
            found = np.zeros(len(self.grams), np.uint16)
            if codes is not None:
                found[self.order] = np.concatenate([unpacked(part, np.uint16) for part in codes])
            weight = self.context_seen + prior
            share = np.zeros(len(tokens))
            share[self.at] = probability(found)[self.inverse]
            self.shares.append((self.valid, prior / weight, share))
            seen = np.rint(share * weight).astype(np.int64)
            place = np.full(len(tokens), -1)
            place[self.at] = self.inverse
            self.place, self.seen, self.keys = place, seen, self.context_keys << np.uint64(32) | self.followers
            if length <= len(priors):
                self.extend()

    def extend(self) -> None:
        """Find the distinct n-grams one word longer than the last ones, and the task that owns each."""
        before = np.maximum(np.arange(len(self.ids)) - 1, 0)
        self.context_seen = self.seen[before]
        self.valid = (self.offsets > 0) & (self.place[before] >= 0) & (self.context_seen >= LEAST_CONTEXT)
        self.at = np.flatnonzero(self.valid & (self.ids > 0))
        pairs = self.place[self.at - 1] << 32 | self.ids[self.at]
        self.grams, self.inverse = np.unique(pairs, return_inverse=True)
        context = self.grams >> 32
        self.context_keys = context.astype(np.uint64) if self.keys is None else self.keys[context]
        self.followers = (self.grams & 0xFFFFFFFF).astype(np.uint64)
        self.weights = np.zeros(len(self.grams), np.int64)
        self.weights[self.inverse] = self.context_seen[self.at]
        spread = mix(self.followers) % (self.weights // self.owners.grams + 1).astype(np.uint64)
        self.owner = (mix(mix(self.context_keys) + spread) % np.uint64(self.owners.count)).astype(np.int64)
        self.order = np.argsort(self.owner, kind="stable")


QUESTION = "shard int, chunk long, contexts binary, weights binary, sizes binary, words binary, counts binary"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1)
            yield row, row.drop_columns(["keys", "rows"]).to_pylist()[0]


def _questions(priors: tuple[float, ...], owners: Owners):
    """Each chunk's distinct n-grams with its own counts, one row for each task that owns some of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, row in _rows(batches):
            chunk = _Chunk(row, priors, owners)
            counts = np.bincount(chunk.inverse[chunk.learned[chunk.at]], minlength=len(chunk.grams))
            owner, contexts, words, weights, counts = (
                values[chunk.order] for values in (chunk.owner, chunk.context_keys, chunk.followers, chunk.weights, counts)
            )
            cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1), len(owner)] if len(owner) else []
            for a, b in zip(cuts, cuts[1:]):
                new = np.flatnonzero(np.concatenate([[True], np.diff(contexts[a:b]) != 0]))
                sizes = np.diff(np.append(new, b - a))
                columns = [
                    contexts[a:b][new], weights[a:b][new], sizes.astype(np.uint32), words[a:b].astype(np.uint32),
                    counts[a:b].astype(np.uint32),
                ]
                yield pa.record_batch(
                    [pa.array([owner[a]], pa.int32()), pa.array([row["chunk"]]), *[pa.array([packed(c)]) for c in columns]],
                    names=["shard", "chunk", "contexts", "weights", "sizes", "words", "counts"],
                )

    return run


def _answers(prior: float):
    """Learn a trie level from what all chunks counted and look up every chunk's n-grams in it."""

    def run(table: pa.Table) -> pa.Table:
        def all_of(name: str, dtype: type) -> list[np.ndarray]:
            return [unpacked(body, dtype) for body in table.column(name).to_pylist()]

        sizes, words = np.concatenate(all_of("sizes", np.uint32)), all_of("words", np.uint32)
        contexts, place = np.unique(np.concatenate(all_of("contexts", np.uint64)), return_inverse=True)
        weights = np.zeros(len(contexts))
        weights[place] = np.concatenate(all_of("weights", np.int64))
        pairs = np.repeat(place, sizes) << 32 | np.concatenate(words)
        counts = np.concatenate(all_of("counts", np.uint32))
        grams, inverse = np.unique(pairs[counts > 0], return_inverse=True)
        totals = np.bincount(inverse, counts[counts > 0], len(grams))
        context = grams >> 32
        level = Level(contexts[context], grams & 0xFFFFFFFF, totals / (weights[context] + prior))
        places, codes, at = level.contexts.find(contexts), [], 0
        for asked in words:
            part = pairs[at : at + len(asked)]
            codes.append(packed(level.find(places[part >> 32], part & 0xFFFFFFFF)))
            at += len(asked)
        return pa.table({"chunk": table.column("chunk"), "shard": table.column("shard"), "codes": pa.array(codes, pa.binary())})

    return run


def _scores(priors: tuple[float, ...], owners: Owners, train_tokens: int, train_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row in _rows(batches):
            chunk = _Chunk(row, priors, owners)
            chance = (chunk.totals + 1) / (train_tokens + train_words + 1)
            base = np.log10(chance)
            for valid, rest, share in chunk.shares:
                chance = np.where(valid, share + rest * chance, chance)
            starts = np.cumsum(chunk.sizes) - chunk.sizes
            sums = [
                np.add.reduceat(np.where(chunk.scored, values, 0), starts)
                for values in (1, chunk.totals > 0, base, np.log10(chance))
            ]
            yield pa.record_batch(
                [*[batch.column(name).flatten() for name in ("rows", "keys", "learned")], *[pa.array(s) for s in sums]],
                names=["row", "key", "learned", "n_tokens", "n_known", "base_score", "score"],
            )

    return run

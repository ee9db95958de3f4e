"""Documents linked by the Jaccard similarity of their word shingles, exactly and without comparing all pairs.

Two similar sets share a token among the first few of each, whatever common order the tokens are put in. The first
order, rare tokens first, serves as an index. Sets of about equal size must even share many of these tokens, which few
sets do by chance. Pairs that do, and whose sketches allow a link, must also share a first token under the other orders
before their sets are compared. Whole sets are read and sent around only for pairs that pass the sketches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.components import connected_components, intermediate, written
from barkeep.llm.passages import BUCKETS_PER_PARTITION, by_bucket
from barkeep.llm.words import gram_hashes, mix, small_batches, split_words

SHINGLE = 5
#: Sets are linked when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Token orders; the first is the index, the others filter its pairs.
ORDERS = 3
#: Tokens that this share of documents or more has come last in every order. At most the mean set size divided by this
#: share of tokens can be so frequent, which bounds the table that every task gets.
FREQUENT = 0.001
_DOCS_PER_COUNT = 4_000
_TOKENS_PER_PACK = 800_000
#: Bytes that Spark hands to a Python worker at a time; sets and their texts come in large rows.
_BATCH_BYTES = "8m"
#: Up to so many document ids (8 bytes each) are sent to every task; beyond that, texts and ids are shuffled.
BROADCAST_NODES = 500_000
#: Columns of a set's parity sketch, 64 bits each. Every token flips one bit, so two sketches never differ in more bits
#: than their sets differ in tokens.
_SKETCH_NAMES = [f"s{k}" for k in range(8)]
#: Identifies a row by its doc_id and text.
_ROW = "_doc_and_text"
_SKETCH_FIELDS = ", ".join(f"{name} long" for name in _SKETCH_NAMES)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer than SHINGLE words is one shingle."""
    words = split_words(texts, lower=True)
    grams = gram_hashes(words.hashes, SHINGLE)
    sets = []
    for begin, end in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist()):
        if end - begin >= SHINGLE:
            sets.append(np.unique(grams[begin : end - SHINGLE + 1]))
        else:
            sets.append(gram_hashes(np.append(words.hashes[begin:end], np.uint64(end - begin)), end - begin + 1)[: end > begin])
    return sets


def prefix_size(size: int) -> int:
    """How many first tokens of a set must hold one of any linked set's first tokens."""
    return size - -(-PERCENT * size // 100) + 1


def ranks(tokens: np.ndarray, frequent: np.ndarray, order: int) -> np.ndarray:
    """Places of tokens in one of the orders: frequent tokens last, the others by hash."""
    place = mix(tokens + np.uint64(order)) >> np.uint64(1)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        place |= (frequent[at] == tokens).astype(np.uint64) << np.uint64(63)
    return place


def first_tokens(tokens: np.ndarray, frequent: np.ndarray, order: int) -> np.ndarray:
    size = prefix_size(len(tokens))
    return tokens[np.argpartition(ranks(tokens, frequent, order), size - 1)[:size]]


def link_similar(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row.

    Texts are lower-cased (A-Z) and cut into words at space and 0x09-0x0D. `component_id` is the smallest doc_id
    that links reach. Null, empty and blank texts have no shingles and are linked with nothing. Rows that share a
    doc_id count as one document when links are followed; rows without one stay alone, with a null component.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    schema = f"doc_id long, n_shingles int, digest binary, parity binary, frequent binary, {_SKETCH_FIELDS}"
    spark = docs.sparkSession
    with intermediate(spark):
        profiles = written(rows.mapInArrow(_profile, schema), "profiles")
        frequent = _frequent_tokens(profiles)
        known = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
        same = {"size": "n_shingles", "parity": "parity"} | {name: name for name in _SKETCH_NAMES}
        nodes = known.groupBy("digest").agg(F.min("doc_id").alias("node"), *[F.first(c).alias(name) for name, c in same.items()])
        nodes = written(nodes, "nodes", keep=True)
        profiles = profiles.where("n_shingles >= 0").join(nodes.select("digest", "node"), "digest", "left")
        profiles = written(profiles.select("doc_id", "n_shingles", "node"), "classes", keep=True)

    rows = rows.where("doc_id IS NOT NULL")
    with intermediate(spark):
        index = written(_prefix_index(rows, frequent), "index", keep=True)
    with intermediate(spark):
        links = _verified(_stars(index), nodes, rows, frequent)
        same_id = profiles.where("node IS NOT NULL AND doc_id != node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
        same_id = same_id.join(nodes.select(F.col("node").alias("a")), "a", "left_semi")
        links = written(links.unionByName(same_id), "links", keep=True)
    with intermediate(spark):
        more = _verified(_pairs_across(index, nodes, connected_components(links)), nodes, rows, frequent)
        more = written(more, "links", keep=True)
    component = connected_components(links.unionByName(more)).withColumnRenamed("component", "component_id")
    smallest = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "node", "doc_id"))
    return profiles.join(component, "node", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), smallest.alias("component_id")
    )


def parity_bits(tokens: np.ndarray) -> bytes:
    """A bit string of about twice the set's size in which every token flips one bit."""
    width = 1 << max(6, (2 * len(tokens)).bit_length())
    bits = np.bincount((tokens >> np.uint64(7)).astype(np.int64) % width, minlength=width) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """Tokens by which the sets behind two parity strings differ at least; the longer string is folded first."""
    a, b = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    b = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)
    return int(np.bitwise_count(a ^ b).sum())


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of every set. Now and then a row also carries the tokens that are frequent among those before it."""
    held: list[np.ndarray] = []
    for batch in small_batches(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        held += sets
        frequent = [b""] * len(sets)
        if len(held) >= _DOCS_PER_COUNT:
            frequent[-1] = _count(held)
            held = []
        yield _profile_rows(batch.column("doc_id"), sets, frequent)
    if held:
        yield _profile_rows(pa.array([None], pa.int64()), [np.zeros(0, np.uint64)], [_count(held)], [-1])


def _profile_rows(ids: pa.Array, sets: list, frequent: list, sizes: list | None = None) -> pa.RecordBatch:
    digests = [hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() for tokens in sets]
    bodies = [digests, [parity_bits(tokens) for tokens in sets], frequent]
    columns = [ids, pa.array(sizes or [len(s) for s in sets], pa.int32()), *(pa.array(body, pa.binary()) for body in bodies)]
    width = 64 * len(_SKETCH_NAMES)
    bits = [np.bincount((s >> np.uint64(7)).astype(np.int64) % width, minlength=width) & 1 for s in sets]
    sketch = np.packbits(np.array(bits, np.uint8).reshape(-1, width), axis=1).view(np.int64)
    columns += [pa.array(np.ascontiguousarray(column)) for column in sketch.T]
    return pa.record_batch(columns, names=["doc_id", "n_shingles", "digest", "parity", "frequent", *_SKETCH_NAMES])


def _count(sets: list[np.ndarray]) -> bytes:
    tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
    often = counts >= max(2, FREQUENT * len(sets))
    return np.stack([tokens[often], counts[often].astype(np.uint64)]).T.tobytes()


def _frequent_tokens(profiles: DataFrame) -> np.ndarray:
    """Tokens in at least the share FREQUENT of all documents, sorted."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column("frequent").to_pylist()), np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["token", "n"])

    least = FREQUENT * profiles.where("n_shingles >= 0").count()
    counted = profiles.where(F.length("frequent") > 0).select("frequent").mapInArrow(unpack, "token long, n long")
    often = counted.groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("token").toArrow()
    return np.sort(often.column("token").to_numpy().astype(np.int64).view(np.uint64))


def _prefix_index(rows: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(token, node, size, holders) for first tokens that two or more different sets of similar size have.

    Equal sets of a task travel once, under their smallest document.
    """
    buckets = BUCKETS_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["token", "node", "digest", "size"]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[int, int, np.ndarray]] = {}
        count = 0
        for batch in small_batches(batches, "text"):
            for doc, tokens in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"))):
                if not len(tokens):
                    continue
                digest = hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()
                if digest in held:
                    other, size, first = held[digest]
                    held[digest] = min(doc, other), size, first
                    continue
                first = first_tokens(tokens, frequent, 0)
                held[digest] = doc, len(tokens), first
                count += len(first)
            if count >= _TOKENS_PER_PACK:
                yield pack(held)
                held, count = {}, 0
        if held:
            yield pack(held)

    def pack(held: dict[bytes, tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        nodes, sizes, firsts = zip(*held.values())
        counts = [len(first) for first in firsts]
        token = np.concatenate(firsts)
        digest = np.array([int.from_bytes(d[:8], "little") for d in held], np.uint64)
        columns = [token, *(np.repeat(np.array(c), counts) for c in (nodes, digest, np.array(sizes, np.int32)))]
        bucket = (mix(token) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        used, begins = np.unique(bucket[order], return_index=True)
        ends = np.append(begins[1:], len(order))
        packed = [pa.array([column[order[a:b]].tobytes() for a, b in zip(begins, ends)]) for column in columns]
        return pa.record_batch([pa.array(used), *packed], names=["bucket", *names])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [np.uint64, np.int64, np.uint64, np.int32]
        for packed in by_bucket(batches):
            columns = [np.frombuffer(b"".join(packed.column(n).to_pylist()), k) for n, k in zip(names, kinds)]
            order = np.lexsort((columns[1], columns[2], columns[0]))
            token, node, digest, size = (c[order] for c in columns)
            new = np.append(True, token[1:] != token[:-1])
            keep = new | np.append(True, digest[1:] != digest[:-1])  # the smallest document of each set
            token, node, size = token[keep], node[keep], size[keep]
            token, node, size = (c[np.lexsort((size, token))] for c in (token, node, size))
            near = (token[1:] == token[:-1]) & (100 * size[:-1].astype(np.int64) >= PERCENT * size[1:].astype(np.int64))
            near = np.append(False, near) | np.append(near, False)
            token, node, size = token[near], node[near], size[near]
            _, holders = np.unique(token, return_counts=True)
            found = [token.view(np.int64), node, size, np.repeat(holders, holders).astype(np.int32)]
            yield pa.record_batch([pa.array(c) for c in found], names=["token", "node", "size", "holders"])

    schema = "bucket int, token binary, node binary, digest binary, size binary"
    packs = rows.mapInArrow(scatter, schema).repartition("bucket").sortWithinPartitions("bucket")
    return packs.mapInArrow(gather, "token long, node long, size int, holders int")


def _sets(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, tokens) of some documents."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = pa.array([tokens.tobytes() for tokens in shingle_sets(batch.column("text"))], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), sets], names=["node", "tokens"])

    nodes = nodes.withColumnRenamed("node", "doc_id")
    if nodes.count() <= BROADCAST_NODES:
        nodes = F.broadcast(nodes)
    chosen = rows.join(nodes, "doc_id", "left_semi")
    return chosen.mapInArrow(describe, "node long, tokens binary").where(F.length("tokens") > 0)


def _stars(index: DataFrame) -> DataFrame:
    """Pairs of each document with the best connected holder of each of its tokens, instead of all pairs of holders."""
    weight = index.groupBy("node").agg(F.sum("holders").alias("weight"))
    best = F.max(F.struct("weight", -F.col("node"), "size"))
    centre = index.join(weight, "node").groupBy("token").agg(best.alias("best"))
    centre = centre.select("token", (-F.col("best")["col2"]).alias("node"), "best.size")
    pairs = index.alias("x").join(centre.alias("y"), "token").where("x.node != y.node")
    # Some of the tokens that a document shares with its best centre may have another one, so half of them are enough.
    return _sharing(pairs, 0.5)


def shared_first_tokens(small: Column, large: Column) -> Column:
    """How many of their first tokens two linked sets of these sizes share at least.

    Up to the k-th token that both have, a set has at most k such tokens and all those that the other lacks.
    """
    common = F.ceil(PERCENT * (small + large) / (100 + PERCENT))
    return common - F.ceil(PERCENT * large / 100) + 1


def _sharing(pairs: DataFrame, share: float = 1) -> DataFrame:
    """The pairs (a, b) among rows x and y of the index that have enough first tokens in common."""
    nodes, sizes = ([F.col(f"{side}.{name}").cast("long") for side in "xy"] for name in ("node", "size"))
    columns = {"a": F.least(*nodes), "b": F.greatest(*nodes), "small": F.least(*sizes), "large": F.greatest(*sizes)}
    counted = pairs.groupBy(*[column.alias(name) for name, column in columns.items()]).count()
    enough = F.col("count") >= share * shared_first_tokens(F.col("small"), F.col("large"))
    return counted.where(enough).select("a", "b").distinct()


def _may_link(a: str, b: str):
    """Whether sizes and sketches of two sets allow a link."""
    col = lambda side, name: F.col(f"{side}.{name}")
    differing = sum((F.bit_count(col(a, name).bitwiseXOR(col(b, name))) for name in _SKETCH_NAMES), F.lit(0))
    small, large = F.least(col(a, "size"), col(b, "size")), F.greatest(col(a, "size"), col(b, "size"))
    # A link needs an intersection of PERCENT / (100 + PERCENT) of both sizes together; the rest of both may differ.
    return (100 * small >= PERCENT * large) & (
        (100 + PERCENT) * differing <= (100 - PERCENT) * (col(a, "size") + col(b, "size"))
    )


def _pairs_across(index: DataFrame, nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Every pair with enough common first tokens that lies in two components and may be linked."""
    labelled = index.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = labelled.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = labelled.drop("holders").join(split.select("token"), "token").join(nodes.select("node", *_SKETCH_NAMES), "node")
    open_ = written(open_, "open")
    apart = (F.col("x.token") == F.col("y.token")) & (F.col("x.component") < F.col("y.component"))
    return _sharing(open_.alias("x").join(open_.alias("y"), apart & _may_link("x", "y")))


def _verified(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough. Only the texts of pairs that pass all sketches are read again."""

    def beside(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            own = table.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])
            pairs = pairs.join(own, side)
        return pairs

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(*([np.frombuffer(x.as_py(), np.uint64) for x in batch.column(name)] for name in ("tokens_a", "tokens_b")))
            linked = [_share_in_all_orders(a, b, frequent) and _similar(a, b) for a, b in sets]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    with intermediate(rows.sparkSession):
        sketches = nodes.drop("parity", "digest")
        likely = pairs.join(sketches.alias("x"), F.col("a") == F.col("x.node")).join(sketches.alias("y"), F.col("b") == F.col("y.node"))
        likely = written(likely.where(_may_link("x", "y")).select("a", "b").distinct(), "likely")
        near = beside(likely, nodes, "size", "parity").mapInArrow(_near, "a long, b long")
        near = written(near.distinct(), "near", keep=True)
    chosen = written(near.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "chosen")
    sets = written(_sets(rows, chosen), "sets")
    return beside(near, sets, "tokens").mapInArrow(compare, "a long, b long")


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose parity strings allow a link."""
    for batch in batches:
        rows = zip(*(batch.column(name).to_pylist() for name in ("size_a", "size_b", "parity_a", "parity_b")))
        near = [(100 + PERCENT) * least_difference(x, y) <= (100 - PERCENT) * (m + n) for m, n, x, y in rows]
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _share_in_all_orders(a: np.ndarray, b: np.ndarray, frequent: np.ndarray) -> bool:
    firsts = ([first_tokens(tokens, frequent, order) for tokens in (a, b)] for order in range(1, ORDERS))
    return all(len(np.intersect1d(x, y, assume_unique=True)) for x, y in firsts)


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near duplicates: of each component the row with the smallest doc_id stays.

    Rows that share a doc_id but not their text are documents of their own; of rows equal in both one stays. Rows
    without a doc_id all stay.
    """
    docs = docs.withColumn(_ROW, F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    linked = link_similar(docs.select(F.col(_ROW).alias("doc_id"), "text")).where("doc_id IS NOT NULL")
    linked = linked.select(F.col("doc_id").alias(_ROW), "component_id")
    own = docs.where("doc_id IS NOT NULL").select(_ROW, "doc_id").join(linked.distinct(), _ROW)
    best = own.groupBy("component_id").agg(F.min(F.struct("doc_id", _ROW)).getField(_ROW).alias("best"))
    others = linked.join(best, "component_id").where(F.col(_ROW) != F.col("best")).select(_ROW).distinct()
    repeated = linked.groupBy(_ROW).count().where("count > 1").select(_ROW).join(others, _ROW, "left_anti")
    rest = docs.join(written(others.unionByName(repeated), "dropped"), _ROW, "left_anti")
    return rest.unionByName(docs.join(repeated, _ROW, "left_semi").dropDuplicates([_ROW])).drop(_ROW)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return link_similar(spark.read.parquet(f"{tables_dir}/documents.parquet"))

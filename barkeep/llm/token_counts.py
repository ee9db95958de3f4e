"""Token counts of whole texts, kept in a cache by content digest and tokenizer digest."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.tokenizing import encoder
from barkeep.llm.words import small_batches
from barkeep.session import scratch_path

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def count_tokens(
    docs: DataFrame, tokenizer: str, cache: str | None = None, limit: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return (key, n_bytes, n_tokens, over_limit) for every row of `docs`.

    Texts are joined to the cache by the SHA-256 of their content and of the tokenizer file; only distinct
    texts that it lacks are encoded, and their counts are appended to it. `cache` names a Parquet table
    (new or existing) on storage that all executors share; without it the counts go to a new table in the
    scratch folder. `tokenizer` is a file that every executor can read.

    A null text counts as empty (0 bytes). Null and repeated keys keep their rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    version = file_digest(tokenizer)
    path = cache or scratch_path(spark, "token-counts")
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(
        F.col(key), F.octet_length(body).cast("long").alias("n_bytes"), F.sha2(body, 256).alias("content")
    )
    texts = docs.select(F.sha2(body, 256).alias("content"), body.alias("text"))
    if cache and _exists(spark, cache):
        texts = texts.join(_counts(spark, cache, version), "content", "left_anti")
    misses = texts.groupBy("content").agg(F.first("text").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            counts = encoder(tokenizer).counts(batch.column("text").to_pylist())
            columns = [batch.column("content"), pa.array([version] * len(counts)), pa.array(counts, pa.int64())]
            yield pa.record_batch(columns, names=["content", "tokenizer", "n_tokens"])

    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(path)
    return keyed.join(_counts(spark, path, version), "content").select(
        F.col(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def file_digest(path: str) -> str:
    """SHA-256 of a tokenizer file, as its version in the cache."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def document_token_counts(spark: SparkSession, tables_dir: str, cache: str | None = None) -> DataFrame:
    """Tokens of every document under the lower-casing word vocabulary, flagging those above 2,048.

    Counts stay in `cache`, by default a table in the folder that `spark.checkpoint.dir` names, so that later runs
    encode only texts that no run before them had.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    cache = cache or (f"{shared.rstrip('/')}/barkeep-token-counts" if shared else None)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), cache)


def _counts(spark: SparkSession, path: str, version: str) -> DataFrame:
    """One count per content; two runs that missed the same text may both have appended it."""
    rows = spark.read.schema(CACHE_SCHEMA).parquet(path).where(F.col("tokenizer") == version)
    return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)

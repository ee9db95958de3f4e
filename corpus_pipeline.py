"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.components import intermediate, written
from barkeep.llm.decontamination import drop_contaminated
from barkeep.llm.packing import packed_pieces
from barkeep.llm.quality import keep_good
from barkeep.llm.similarity_join import keep_one_of_each
from barkeep.llm.substring_dedup import remove_repeated_passages


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like running text."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; a document of which nothing is left goes."""
    kept = remove_repeated_passages(docs).where("n_removed < n_words OR n_words = 0")
    columns = {name: F.col("rest")[name] for name in docs.columns if name not in ("doc_id", "text")}
    columns |= {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[columns[name].alias(name) for name in docs.columns])


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; each stage reads what the one before it wrote."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        with intermediate(spark):
            docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"), keep=True)
    return docs

"""Connected components of an edge table, and tables written on the way."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.session import scratch_path

_open: list[list[str]] = []  # tables written in each enclosing `intermediate` block


def written(table: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """The table as written to the shared scratch folder, so that losing an executor never means starting over.

    Inside an `intermediate` block it lasts until the block's end, with `keep` until that of the block around it.
    """
    path = scratch_path(table.sparkSession, name)
    scope = _open[: len(_open) - keep]
    if scope:
        scope[-1].append(path)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def intermediate(spark: SparkSession) -> Iterator[None]:
    """Give back the disk space of a step: its written tables and, by a collection of unused objects, its shuffles."""
    _open.append([])
    try:
        yield
    finally:
        for name in _open.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        gc.collect()
        spark._jvm.System.gc()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Each round gives a node the smallest label among its neighbours' and then that label's own label, so long chains
    halve from round to round. Neighbours are reduced before the shuffle, however many a node has.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = written(both.where("a != b").distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("component", "near").alias("lower"), F.col("component").alias("old")
        )
        onward = labels.select(F.col("node").alias("lower"), F.col("component").alias("onward"))
        step = written(
            lower.join(onward, "lower", "left").select("node", F.least("lower", "onward").alias("component"), "old"), "labels"
        )
        labels = step.select("node", "component")
        if step.where("component != old").isEmpty():
            return labels

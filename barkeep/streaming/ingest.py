"""Streaming readers and the append-only logs fed from them."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barkeep.plans import extract, reports
from barkeep.plans.reports import FEED_GROUP
from barkeep.schema import BACKFILL_RUN, HOURLY_RUN, LANDED_SCHEMA, SEED
from barkeep.sources.landed import Landed

RESPONSE_TABLES = ("series_payloads", "quote_frames", "quote_blocks")


@dataclass(frozen=True)
class StreamingLanded(Landed):
    """Landed tables where the response tables are file streams.

    ``sources`` maps a response table name to a folder or glob that files
    land in; the catalog, runs and stored table stay static reads from
    ``tables_dir``. ``max_files`` bounds the files per micro-batch.
    ``schemas`` gives a table's schema (a StructType or DDL string) so a
    stream can start before its first file lands; otherwise the schema is
    read from the files already there.
    """

    sources: dict = field(default_factory=dict)
    max_files: int | None = None
    schemas: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in RESPONSE_TABLES:
            return super().table(name)
        path = self.sources.get(name, f"{self.tables_dir}/{name}.parquet*")
        schema = self.schemas.get(name) or self.spark.read.parquet(path).schema
        reader = self.spark.readStream.schema(schema)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(path)


def append_to(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
              available_now: bool = True, interval: str = "1 hour") -> StreamingQuery:
    """Start an exactly-once append of a stream into a Parquet table."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.outputMode("append").start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def landed_bar_log(landed: StreamingLanded, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Normalize landed responses into an append-only bar log partitioned by TimeFrame.

    The kind of each run is attached on reading, by ``extract.with_run_kind``.
    """
    return append_to(extract.landed_bars(landed, with_kinds=False), path, checkpoint, partition_by=["TimeFrame"], **kw)


def quarantine_log(landed: StreamingLanded, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append every bad series response (with its raw body) as it lands."""
    bad = reports.payload_quarantine(reports.payload_status(landed.series_payloads, landed.feeds))
    return append_to(bad, path, checkpoint, **kw)


def hourly_delta_log(landed: StreamingLanded, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append all bars as they land, extracted under the hourly rules.

    Whether a bar's run is an hourly one is looked up when the log is read
    (``extract.with_run_kind``), since runs may be registered later than they land.

    Every micro-batch has its own folder, named by its time (``current_timestamp()`` is fixed per micro-batch in a
    streaming query), so that a merge reads only the batches it still needs.
    """
    batch = F.concat(F.lit("at-"), F.unix_micros(F.current_timestamp()).cast("string")).alias("batch")
    bars = extract.hourly_rule_bars(landed, None).select(*extract.LANDED_COLUMNS, batch)
    return append_to(bars, path, checkpoint, partition_by=["batch"], **kw)


def read_delta_log(landed: Landed, path: str) -> DataFrame:
    """The logged bars of hourly runs with their batch; bars of unregistered runs wait."""
    schema = T.StructType([*LANDED_SCHEMA.fields, T.StructField("batch", T.StringType())])
    bars = landed.spark.read.schema(schema).parquet(path)
    return extract.with_run_kind(bars, landed).where(F.col("run_kind") == HOURLY_RUN)


def feed_count_log(landed: StreamingLanded, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append how many bars of each response every kind of run would accept; :func:`current_counts` adds them up.

    A late response raises its own run's count, and a run may be registered after its responses have landed.
    """
    return append_to(extract.counts_by_rule(landed), path, checkpoint, **kw)


def current_counts(log: DataFrame, landed: Landed) -> DataFrame:
    """Bars per run and feed so far, each run under the rules of its kind."""
    kinds = (SEED, HOURLY_RUN, BACKFILL_RUN)
    sums = log.groupBy(*FEED_GROUP).agg(*[F.sum(kind).alias(kind) for kind in kinds])
    bars = reduce(lambda rest, kind: F.when(F.col("run_kind") == kind, F.col(kind)).otherwise(rest), kinds, F.lit(0).cast("long"))
    return sums.join(extract.runs_of(landed), "run_id").select(*FEED_GROUP, bars.alias("bars")).where("bars > 0")

"""One stored bar table that maintenance jobs and streams read and publish to.

The table is kept in partitions of a timeframe and a month. A publication writes the partitions that it changes to a
new folder, then appends one row to `_published` that lists where every partition now lies. Readers see the table of
the newest row, so a job that fails midway changes nothing, and the table before stays readable. Jobs publish one at a
time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.plans.partitioned import FOLDERS, month_of, spread
from barkeep.schema import BAR_COLUMNS, BAR_SCHEMA
from barkeep.sources.history import import_history

# What the rows of a partition have been through.
RAW = "raw"  # as imported or seeded: keys may repeat and bars may be incomplete
UNIQUE = "unique"  # a repair left one row for each key
CLEAN = "clean"  # an hourly merge also cut times to whole seconds and dropped incomplete bars

#: Arrival order of rows: `row_seq` within the stored table, and what a stream merged by its place in the stream.
ORDER_COLUMNS = ["row_seq", "stream_seq", "stream_pos"]

Partition = tuple[str | None, str | None]  # timeframe (None if empty) and month


class StoredTable:
    """The table under ``root``; until something is published there, it is ``first``."""

    PUBLISHED = (
        "version long, job string, rows long, "
        "parts array<struct<folder: string, timeframe: string, month: string, rows: long, state: string>>, "
        "merged array<struct<batch: string, run_id: long>>"
    )

    def __init__(self, spark: SparkSession, root: str, first: DataFrame | Callable[[], DataFrame] | None = None):
        """``first`` carries ``row_seq`` and may hold its times as text, as :func:`read_history` returns it.

        It may also be a function that returns such a table, which is only called by a job that needs it. Without it
        the first job has to be one that needs no table, such as a seed.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.first = first
        self._log = f"{self.root}/_published"
        self._tables = f"{self.root}/table"
        spark.createDataFrame([], self.PUBLISHED).write.mode("ignore").parquet(self._log)

    def publications(self) -> DataFrame:
        """What each job published, one row per version; ``rows`` counts the whole table."""
        return self.spark.read.schema(self.PUBLISHED).parquet(self._log)

    def newest(self) -> Row | None:
        """The publication that is the table now."""
        return self.publications().orderBy(F.desc("version")).first()

    def history(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """The stored rows, all or those of some partitions, with ``row_seq``, which rises with their order."""
        newest = self.newest()
        if newest is None:
            if self.first is None:
                raise ValueError(f"no table is stored under {self.root} yet; seed it first")
            return self.first() if callable(self.first) else self.first
        parts = [p for p in newest.parts if partitions is None or (p.timeframe, p.month) in partitions]
        schema = T.StructType(BAR_SCHEMA.fields + [T.StructField(name, T.LongType()) for name in ORDER_COLUMNS])
        if not parts:
            return self.spark.createDataFrame([], schema)
        located = T.StructType(schema.fields + [T.StructField(name, T.StringType()) for name in ("folder", *FOLDERS)])
        rows = self.spark.read.schema(located).option("basePath", self._tables).parquet(
            *sorted({f"{self._tables}/folder={p.folder}" for p in parts})
        )
        place = F.concat_ws("/", "folder", F.coalesce(FOLDERS[0], F.lit("")), F.coalesce(FOLDERS[1], F.lit("")))
        chosen = [f"{p.folder}/{p.timeframe or ''}/{p.month or ''}" for p in parts]
        return rows.where(place.isin(chosen)).select(*schema.names)

    def bars(self) -> DataFrame:
        """The stored rows as bars with typed times."""
        return import_history(self.history(), "mixed").select(*BAR_COLUMNS)

    def new_path(self, name: str) -> str:
        """A fresh folder beside the table."""
        return f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"

    def publish(
        self, table: DataFrame, job: str, state: str = RAW, replacing: Collection[Partition] | None = None,
        merged: list[Row] | None = None, even_empty: bool = True,
    ) -> int:
        """Store ``table`` in place of the partitions in ``replacing``, or of the whole table; return its new size.

        Without a ``row_seq`` rows are taken to be stored in time order. With ``even_empty=False`` a result without
        rows leaves the stored table as it is. ``merged`` names the batches and runs of a stream that the rows include.
        """
        if "row_seq" not in table.columns:
            table = table.withColumn("row_seq", F.unix_micros(F.col("DateTime").cast("timestamp")))
        absent = {name: F.lit(None).cast("long") for name in ORDER_COLUMNS if name not in table.columns}
        folder = uuid.uuid4().hex[:12]
        path = f"{self._tables}/folder={folder}"
        rows = table.withColumns(absent).select(*BAR_COLUMNS, *ORDER_COLUMNS)
        rows = spread(rows.withColumn("month", month_of()))
        rows.withColumn(FOLDERS[0], F.col("TimeFrame")).write.partitionBy(*FOLDERS).parquet(path)
        located = T.StructType([*BAR_SCHEMA.fields, *[T.StructField(name, T.StringType()) for name in FOLDERS]])
        counts = self.spark.read.schema(located).parquet(path).groupBy(*FOLDERS).count().collect()
        parts = [(folder, r[FOLDERS[0]], r[FOLDERS[1]], r["count"], state) for r in counts]  # one for each partition
        if not parts and not even_empty:
            return 0
        newest = self.newest()
        if replacing is not None and newest is not None:
            parts += [tuple(p) for p in newest.parts if (p.timeframe, p.month) not in replacing]
        total = sum(p[3] for p in parts)
        row = (1 if newest is None else newest.version + 1, job, total, parts, [tuple(m) for m in merged or []])
        self.spark.createDataFrame([row], self.PUBLISHED).coalesce(1).write.mode("append").parquet(self._log)
        return total

    def merge(
        self, delta: DataFrame, job: str, merge: Callable[[DataFrame, DataFrame], DataFrame], state: str,
        merged: list[Row] | None = None,
    ) -> tuple[int, int] | None:
        """Merge landed bars, rewriting the partitions they fall into and those not yet in ``state``.

        ``merge`` takes the stored rows and the landed bars. Its result has to be the same whether partitions are
        merged together or one by one. Returns the rows before and after, or None when there is no bar to merge: then
        the table stays exactly as it is.
        """
        path = self.new_path("landed")
        delta.write.parquet(path)
        delta = self.spark.read.schema(delta.schema).parquet(path)
        months = delta.select("TimeFrame", month_of().alias("month")).distinct().collect()
        if not months:
            return None
        newest, replacing = self.newest(), None
        if newest is not None:
            settled = {CLEAN: {CLEAN}, UNIQUE: {CLEAN, UNIQUE}}[state]
            replacing = {(m.TimeFrame or None, m.month) for m in months}
            replacing |= {(p.timeframe, p.month) for p in newest.parts if p.state not in settled}
        stored = self.history(replacing)
        before = stored.count() if newest is None else newest.rows
        return before, self.publish(merge(stored, delta), job, state, replacing, merged)

"""Access to the landed tables in one folder.

A folder holds one Parquet table per name: ``feeds`` (routing catalog),
``fetch_runs``, ``series_payloads`` (raw JSON responses), ``quote_frames``
(flat OHLC frames, one row per bar), ``quote_blocks`` (ticker-grouped frames)
and ``bar_history`` (the stored table as read from its CSV). Reads are lazy,
so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barkeep.session import configure


@dataclass(frozen=True)
class Landed:
    """Lazy readers for the landed tables under ``tables_dir``."""

    spark: SparkSession
    tables_dir: str

    @classmethod
    def at(cls, spark: SparkSession, tables_dir: str) -> "Landed":
        return cls(configure(spark), tables_dir.rstrip("/"))

    def path(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def feeds(self) -> DataFrame:
        return self.table("feeds")

    @property
    def fetch_runs(self) -> DataFrame:
        return self.table("fetch_runs")

    @property
    def series_payloads(self) -> DataFrame:
        return self.table("series_payloads")

    @property
    def quote_frames(self) -> DataFrame:
        return self.table("quote_frames")

    @property
    def quote_blocks(self) -> DataFrame:
        return self.table("quote_blocks")

    @property
    def bar_history(self) -> DataFrame:
        return self.table("bar_history")

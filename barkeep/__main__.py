"""Run one job from the command line.

    python -m barkeep JOB TABLES_DIR [--store PATH] [--out PATH] [--format parquet|csv] [--show N]

Runs ``barkeep.jobs.JOB`` over the landed tables in TABLES_DIR. With
``--out`` the result is written to a new folder; otherwise its row count is
printed, and ``--show`` prints the first rows. ``--store`` names the lasting
table that a maintenance or stream job reads and publishes to; a stream that
is started again with it reads only what is new.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from barkeep import jobs
from barkeep.schema import BAR_COLUMNS
from barkeep.sources.landed import Landed
from barkeep.sources.sinks import write_history
from barkeep.sources.store import StoredTable


def available_jobs() -> list[str]:
    """Jobs that need nothing but a session and a table folder."""
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and all(p.default is not p.empty for p in list(inspect.signature(fn).parameters.values())[2:])
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barkeep", description="Run a bar-history job over landed tables.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("tables_dir")
    parser.add_argument("--store", help="folder of the stored table, created by the first job")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"barkeep-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    job = getattr(jobs, args.job)
    lasting = {}
    if args.store:
        wanted = inspect.signature(job).parameters
        if "store" in wanted:
            first = Landed.at(spark, args.tables_dir)
            lasting["store"] = StoredTable(spark, args.store, lambda: first.bar_history)
        elif "root" in wanted:
            lasting["root"] = args.store
        else:
            parser.error(f"{args.job} keeps no table")
    result = job(spark, args.tables_dir, **lasting)
    if args.out:
        if args.format == "csv" and set(BAR_COLUMNS) <= set(result.columns):
            write_history(result, args.out, "csv")
        else:
            writer = result.write.mode("errorifexists")
            (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Run one job and write its result.

    python -m marketlens weekly_store_kpis /data/tables /data/out/weekly_store_kpis
    spark-submit --py-files marketlens.zip marketlens/__main__.py weekly_store_kpis <tables> <out>

``python -m marketlens --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from marketlens import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. weekly_store_kpis")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to (a new folder)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job not in found or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output folder")
    spark = SparkSession.builder.appName(f"marketlens-{args.job}").getOrCreate()
    result = found[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main()

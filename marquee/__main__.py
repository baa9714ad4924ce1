"""Command line: run one job over a folder of landed tables.

    python -m marquee list
    python -m marquee run genre_profitability /data/landed
    python -m marquee run clean_movies /data/landed --output /data/silver --format parquet

``run`` prints the result (``--show`` rows) or writes it to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from marquee.jobs import ingest, silver, streams


def available_jobs() -> dict:
    """Every job function of the form ``job(spark, data_dir)``, by name."""
    jobs = {}
    for module in (silver, ingest, streams):
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or func.__module__ != module.__name__:
                continue
            if list(inspect.signature(func).parameters) == ["spark", "data_dir"]:
                jobs[name] = func
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the landed <table>.parquet files")
    run.add_argument("--output", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, func in sorted(jobs.items()):
            summary = (func.__doc__ or "").strip().split("\n")[0]
            print(f"{name:36s} {summary}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"marquee-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").format(args.format).option("header", "true") \
            .save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

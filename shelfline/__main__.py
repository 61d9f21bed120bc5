"""Run one job from the command line.

    spark-submit --py-files shelfline.zip shelfline/__main__.py daily_sales s3a://bucket/raw --output s3a://bucket/out/daily
    python -m shelfline --list

A read-only report is written as Parquet to ``--output`` (or shown when no
output is given). Table-writing jobs take ``--lakehouse`` (a folder) and
``--namespace``; without them they build into a fresh namespace under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shelfline.plans import builds, reports
from shelfline.sources.tables import Lakehouse


def _jobs(module) -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


REPORTS = _jobs(reports)
BUILDS = _jobs(builds)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfline", description="Run one shelfline job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("raw_root", nargs="?", help="folder holding the raw <table>.parquet inputs")
    parser.add_argument("--output", help="write the job's result here as Parquet")
    parser.add_argument("--lakehouse", help="table folder for table-writing jobs")
    parser.add_argument("--namespace", default="retail", help="catalog namespace for table-writing jobs")
    parser.add_argument("--file", help="landed file name, for the jobs that take one")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        for name, fn in sorted({**REPORTS, **BUILDS}.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:36s} {doc}")
        return 0
    if args.raw_root is None:
        parser.error("raw_root is required")
    if args.job not in REPORTS and args.job not in BUILDS:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = SparkSession.builder.appName(f"shelfline-{args.job}").getOrCreate()
    job = BUILDS.get(args.job) or REPORTS[args.job]
    kwargs = {}
    if args.file and "file_name" in inspect.signature(job).parameters:
        kwargs["file_name"] = args.file
    if args.job in BUILDS and args.lakehouse:
        kwargs["lake"] = Lakehouse(spark, args.lakehouse, args.namespace)
    result = job(spark, args.raw_root, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

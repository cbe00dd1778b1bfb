"""Run one job from the command line.

    python -m newslake gold.sentiment_by_source /data/tables
    python -m newslake quality.quality_report /data/tables --out /data/reports/quality

The job is ``<module>.<function>`` in ``newslake.plans``; it reads the
tables folder and either shows its first rows or writes them as Parquet to
a new folder (an existing folder is never replaced).
"""

from __future__ import annotations

import argparse
import importlib
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m newslake", description="Run a newslake job.")
    parser.add_argument("job", help="module.function in newslake.plans, e.g. gold.sentiment_by_source")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(".")
    try:
        job = getattr(importlib.import_module(f"newslake.plans.{module_name}"), func_name)
    except (ImportError, AttributeError):
        parser.error(f"unknown job {args.job!r}")
    if not callable(job):
        parser.error(f"{args.job!r} is not a job")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"newslake {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m emporium agg_executive /data/marketplace --show 30
    spark-submit --py-files emporium.zip -m emporium quality_report s3://bucket/raw --out s3://bucket/reports/q

With ``--out`` the result is written as Parquet (replacing what is there); otherwise the
first ``--show`` rows are printed.  ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from emporium import jobs


def available() -> dict[str, object]:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="emporium", description="Run a marketplace analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available()
    if args.list or not args.job:
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder")

    spark = (SparkSession.builder.appName(f"emporium-{args.job}")
             .config("spark.ui.enabled", "false")
             .config("spark.sql.adaptive.enabled", "true")
             .getOrCreate())
    result = registry[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

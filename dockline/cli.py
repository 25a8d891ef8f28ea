"""Run one named job and store its result.

    spark-submit --py-files dockline.zip dockline/cli.py JOB DATA_DIR OUT_PATH
    python -m dockline.cli JOB DATA_DIR OUT_PATH
    python -m dockline.cli --list

The job's result is written as Parquet to OUT_PATH (replacing it).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from dockline import queries


def jobs() -> dict:
    """Every job of ``dockline.queries``: public functions of ``(spark, data_dir)``."""
    found = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            found[name.removesuffix("_query")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one bike-share job and store its result as Parquet.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.data_dir or not args.out_path:
        parser.error(f"unknown job or missing arguments; jobs: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"dockline-{args.job}").getOrCreate()
    available[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())

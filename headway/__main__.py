"""Run one job from the command line, for example under spark-submit.

    spark-submit --py-files headway.zip --conf spark.checkpoint.dir=hdfs:///shared/headway \\
        headway/__main__.py window_reliability s3a://bucket/transit --output s3a://bucket/reports/windows

    python -m headway --list
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import headway.plans

_MODULES = ("arrivals", "ingest", "payloads", "profiles", "reports", "streams", "warehouse")


def jobs() -> dict:
    """Every job: public functions of the plan modules that take (spark, data_dir)."""
    found = {}
    for info in pkgutil.iter_modules(headway.plans.__path__):
        if info.name not in _MODULES:
            continue
        module = importlib.import_module(f"headway.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = ([p.name for p in params[:2]] == ["spark", "data_dir"]
                        and all(p.default is not inspect.Parameter.empty for p in params[2:]))
            if fn.__module__ == module.__name__ and not name.startswith("_") and runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="headway", description="Run one headway job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"headway-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

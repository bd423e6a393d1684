"""Command-line runner for the jobs.

    spark-submit --py-files tillroll.zip tillroll/run.py JOB DATA_DIR [OUTPUT] [--store DIR]
    python -m tillroll.run --list

Runs one job of :mod:`tillroll.plans` over the tables in DATA_DIR. With
OUTPUT the result is written there as Parquet (replacing it); without, the
first rows are printed. Jobs that append to or merge into stored tables keep
them in the folder given with --store. Uses the active session's settings, so cluster
options (including ``spark.checkpoint.dir``) come from spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (changes, customers, incremental, lines, quality, reports, returns, sales,
                            scores, training)
from tillroll.session import build_session


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function of (spark, data_dir)."""
    modules = [lines, quality, reports, changes, incremental, sales, customers, returns, scores, training]
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in modules:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
                    and fn.__annotations__.get("return") in ("DataFrame", DataFrame)):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll.run", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--store", help="folder of the tables that the job appends to or merges into")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            summary = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing DATA_DIR; jobs: {', '.join(available)}")
    job = available[args.job]
    if args.store and "store_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no store")
    spark = build_session(f"tillroll-{args.job}")
    result = job(spark, args.data_dir, **({"store_dir": args.store} if args.store else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

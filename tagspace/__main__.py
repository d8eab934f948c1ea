"""Run a job from the command line.

    python -m tagspace list
    python -m tagspace similar_items /data/tables --show 10
    python -m tagspace recommend_requests /data/tables --out /data/answers

A job reads the input tables of the data folder; its result is shown, or
written as Parquet to ``--out`` (replacing what is there).  On a cluster, run
it with spark-submit so the session takes the cluster's settings.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tagspace.plans import analytics, build, loading, recommendations, serving
from tagspace.streaming import jobs as streaming

JOB_MODULES = (loading, build, serving, recommendations, analytics, streaming)


def jobs() -> dict:
    """Every job of the package: public functions of the plan modules taking (spark, data_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "data_dir")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagspace", description="Run a tagspace job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder of input tables, or catalog:<database>")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("unknown job or missing data_dir; try 'list'")
    spark = SparkSession.builder.appName(f"tagspace-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

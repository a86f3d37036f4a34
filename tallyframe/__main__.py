"""Run one job from the command line and write its result.

    python -m tallyframe tallyframe.plans.dine:spend_by_customer_job /data/landing /data/out

The job is named by its module path and function (any function of ``(spark, folder)``).
The result is written as Parquet (or CSV with ``--format csv``) to the output folder,
which must not exist yet.  The Spark session comes from the usual ``spark-submit`` or
``SparkSession.builder`` configuration.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(target: str):
    module_name, _, function_name = target.partition(":")
    if not function_name:
        raise SystemExit(f"expected module:function, got {target!r}")
    return getattr(importlib.import_module(module_name), function_name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tallyframe", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module:function taking (spark, input_folder)")
    parser.add_argument("input", help="folder holding one <table>.parquet per input table")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"tallyframe {args.job}").getOrCreate()
    result = job(spark, args.input)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()

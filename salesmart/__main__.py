"""Run one named query from the command line.

    python -m salesmart <query> <tables_dir> [--show N] [--out PATH] [--target PATH]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet.  ``--target`` names the folder for the tables that the query itself stores;
running it again replaces or resumes them.  ``python -m salesmart --list`` names the queries.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from salesmart import jobs
from salesmart.session import apply_missing, recommended_settings
from salesmart.sources.store import TARGET_SETTING


def _queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart")
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--target")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = _queries()
    if args.list or not args.query:
        for name, fn in sorted(queries.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    from pyspark import SparkConf

    submitted = dict(SparkConf().getAll())
    builder = apply_missing(
        SparkSession.builder.appName(f"salesmart-{args.query}"), recommended_settings(), submitted
    )
    spark = builder.getOrCreate()
    if args.target:
        spark.conf.set(TARGET_SETTING, args.target)
    result = queries[args.query](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

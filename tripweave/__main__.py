"""Run one query by name: ``python -m tripweave QUERY DATA_FOLDER [--out PATH]``.

Without ``--out`` the first rows are shown; with it the whole result is
written as Parquet (the folder must not exist yet).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tripweave.plans.registry import QUERIES


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tripweave", description="Run a trip query over a data folder.")
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("data_folder", help="folder holding the raw tables (yellow_trips.parquet, ...)")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tripweave {args.query}").getOrCreate()
    result = QUERIES[args.query](spark, args.data_folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

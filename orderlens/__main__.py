"""Run one analysis from the command line and write its result.

    python -m orderlens JOB TABLES_DIR [--out PATH] [--format parquet|csv|show]

JOB is ``refresh_sales_reports`` or any function of ``orderlens.plans.jobs`` (for example
``kpi_metrics`` or ``region_category_segment``); TABLES_DIR holds the input tables. Without
``--out`` the first rows are printed. The session comes from ``spark-submit``
or the environment; this entry point sets no Spark configuration.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from orderlens.plans import jobs, refresh
from orderlens.sources.csv_files import CSV_OPTIONS


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    } | {"refresh_sales_reports": refresh.refresh_sales_reports}


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="folder to write the result to (must not exist yet)")
    parser.add_argument("--format", choices=["parquet", "csv", "show"], default="show")
    parser.add_argument("--rows", type=int, default=20, help="rows to print with --format show")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderlens {args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir)
    if args.format == "show" or not args.out:
        result.show(args.rows, truncate=False)
    elif args.format == "csv":
        result.write.mode("errorifexists").options(**CSV_OPTIONS).csv(args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()

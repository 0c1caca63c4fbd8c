"""Rebuild the sales reports from all raw export files, with an account of every line.

The text of the export files is parsed once and written. The current order lines are made from
that table, the reports from the current lines, and the account from both, so what a file
contributed to a report can be followed line by line.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import storage, tables
from orderlens.functions.columns import money_sum, to_double
from orderlens.operators import breakdowns, trends
from orderlens.sources import extracts


def file_account(files: DataFrame, parsed: DataFrame, current: DataFrame) -> DataFrame:
    """One row per ``file_id`` of ``files``: what became of the file's data lines.

    Each data line in ``parsed`` is quarantined, current (a row of ``current``) or superseded by
    a newer version. A file without data lines has zeros. Lines are summed up per file before
    the tables are joined.
    """
    none = F.lit(0).cast("bigint")
    lines = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if("quarantined").alias("quarantined_lines"))
    kept = current.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("current_lines"), money_sum("sales").alias("_sales"))
    count = lambda name: F.coalesce(F.col(name), none).alias(name)
    return (
        files.select("file_id").distinct()
        .join(lines, "file_id", "left").join(kept, "file_id", "left")
        .select("file_id", count("data_lines"), count("quarantined_lines"), count("current_lines"),
                F.coalesce(to_double("_sales"), F.lit(0.0)).alias("current_sales"))
        .select("file_id", "data_lines", "quarantined_lines",
                (F.col("data_lines") - F.col("quarantined_lines") - F.col("current_lines")).alias("superseded_lines"),
                "current_lines", "current_sales")
    )


def refresh_sales_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current order lines, the quarantined lines, both sales reports and the account
    of all export files, and return the account.

    Each run writes a complete new version below ``output_dir`` (without it, below a new folder
    in the session's shared folder): ``lines`` (parsed lines, the bad ones in
    ``quarantined=true``), ``current_order_lines``, ``region_category_segment``,
    ``monthly_running_total`` and ``files``, the account. The account is written last, so
    ``newest_refresh`` never names a version that a stopped run left half done.
    """
    target = output_dir or storage.new_run_dir(spark, "sales_reports")
    version = f"{target}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{version}/{name}")
        return spark.read.schema(table.schema).parquet(f"{version}/{name}")

    raw = tables.extract_lines(spark, tables_dir)
    parsed = extracts.write_parsed(extracts.parsed_lines(raw), f"{version}/lines")
    current = written(extracts.current_order_lines(extracts.good_lines(parsed)), "current_order_lines")
    # The reports take dates as text, in either form that order lines have.
    lines = current.withColumn("order_date", F.col("order_date").cast("string"))
    written(breakdowns.region_category_segment(lines), "region_category_segment")
    written(trends.monthly_running_total(lines), "monthly_running_total")
    return written(file_account(raw, parsed, current), "files")


def newest_refresh(spark: SparkSession, output_dir: str) -> str:
    """Folder of the newest complete version that ``refresh_sales_reports`` wrote below ``output_dir``."""
    accounts = spark.read.parquet(f"{output_dir}/version=*/files").inputFiles()
    return f"{output_dir}/version={max(unquote(a).split('/version=')[-1].split('/')[0] for a in accounts)}"

"""How each export file changed the monthly sales reported before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import money, to_double


def monthly_sales_revisions(typed: DataFrame) -> DataFrame:
    """Per export file and order month that it changed: line count and sales before and after it.

    ``typed`` holds the order lines of all export files. Files count in the order of their
    ``file_id``, and a newer version of an order line replaces the earlier one. A file's last
    version of a line adds to its month what it takes from the month of the version before, so
    every line is looked at once, not once for each later file. Only the months' totals per
    file are accumulated.
    """
    # A line without a row id is an order line of its own, keyed by its place.
    own_place = [F.when(F.col("row_id").isNull(), F.col(c)).alias(f"_{c}") for c in ("file_id", "line_no")]
    versions = Window.partitionBy("row_id", "_file_id", "_line_no").orderBy("file_id", "line_no")
    state = F.struct(F.date_format("order_date", "yyyy-MM").alias("year_month"),
                     F.coalesce(money("sales"), money(F.lit(0))).alias("sales"))
    last_of_file = (
        typed.select("row_id", "file_id", "line_no", state.alias("_new"), *own_place)
        .withColumn("_next_file", F.lead("file_id").over(versions))
        .where(F.col("_next_file").isNull() | (F.col("_next_file") != F.col("file_id")))
        .withColumn("_old", F.lag("_new").over(versions))
    )
    change = lambda side, sign: F.struct(
        F.col(f"{side}.year_month").alias("year_month"), F.lit(sign).alias("lines"), (F.col(f"{side}.sales") * sign).alias("sales"))
    changes = (
        last_of_file.select("file_id", F.inline(F.array(change("_new", 1), change("_old", -1))))
        .where(F.col("year_month").isNotNull())
        .groupBy("file_id", "year_month")
        .agg(F.sum("lines").alias("_lines"), F.sum("sales").alias("_sales"))
        .where((F.col("_lines") != 0) | (F.col("_sales") != 0))
    )
    so_far = Window.partitionBy("year_month").orderBy("file_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines, sales = F.sum("_lines").over(so_far), F.sum("_sales").over(so_far)
    return changes.select(
        "file_id", "year_month",
        (lines - F.col("_lines")).alias("lines_before"), lines.alias("lines_after"),
        to_double(sales - F.col("_sales")).alias("sales_before"), to_double(sales).alias("sales_after"),
    )

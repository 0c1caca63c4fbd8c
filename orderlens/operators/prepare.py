"""Cleaning and enrichment of order lines, and the per-line labels built on them.

Every function here is a narrow projection: no shuffle, one pass, fused into
the Parquet scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    line_margin,
    line_margin_filled,
    nan_to_null,
    parse_date,
)
from orderlens.tables import ORDER_LINE_COLUMNS

MEASURE_COLUMNS = ["sales", "discount", "profit"]

ADDED_COLUMNS = ["year", "month", "quarter", "year_month", "profit_margin", "days_to_ship"]
ENRICHED_COLUMNS = ORDER_LINE_COLUMNS + ADDED_COLUMNS

# Discount bands: right-closed intervals (lower, upper], with their labels
# (the dash is U+2013) and display order.
DISCOUNT_BANDS = [
    (-0.001, 0.099, "0–10%", 1),
    (0.099, 0.199, "10–20%", 2),
    (0.199, 0.299, "20–30%", 3),
    (0.299, 1.0, "30%+", 4),
]


def clean_measures(lines: DataFrame) -> DataFrame:
    """NaN in sales, discount and profit becomes null; other columns are untouched."""
    return lines.withColumns({c: nan_to_null(c) for c in MEASURE_COLUMNS if c in lines.columns})


def order_year(order_date_text: str | Column = "order_date") -> Column:
    """Year of a text order date; null when the text is not a valid date."""
    return F.year(parse_date(order_date_text))


class InvalidDateError(ValueError):
    """Raised by strict enrichment when date text does not parse."""


def unparsed_dates(lines: DataFrame) -> DataFrame:
    """One row: how many non-null order and ship date texts are not valid dates."""
    return lines.agg(
        F.count_if(F.col("order_date").isNotNull() & parse_date("order_date").isNull()).alias("order_date"),
        F.count_if(F.col("ship_date").isNotNull() & parse_date("ship_date").isNull()).alias("ship_date"),
    )


def enrich_order_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed dates plus calendar, margin and shipping-time columns, one row per input row.

    ``profit_margin`` is the zero-filled line margin; ``days_to_ship`` keeps
    negative values (lines shipped before they were ordered). Date text that
    does not parse becomes null; with ``strict`` the call instead fails when
    any does, after one counting pass.
    """
    if strict:
        bad = unparsed_dates(lines).collect()[0]
        if bad["order_date"] or bad["ship_date"]:
            raise InvalidDateError(
                f"{bad['order_date']} order dates and {bad['ship_date']} ship dates do not parse"
            )
    od = parse_date("order_date")
    sd = parse_date("ship_date")
    typed = clean_measures(lines).withColumns({"order_date": od, "ship_date": sd})
    return typed.select(
        *ORDER_LINE_COLUMNS,
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.quarter("order_date").alias("quarter"),
        F.date_format("order_date", "yyyy-MM").alias("year_month"),
        line_margin_filled().alias("profit_margin"),
        F.datediff("ship_date", "order_date").alias("days_to_ship"),
    )


def line_margin_nullable(lines: DataFrame) -> DataFrame:
    """Per line: profit as a percent of sales, null where undefined so averages skip it."""
    return clean_measures(lines).select("row_id", line_margin().alias("line_margin_pct"))


def discount_band_columns(discount: str | Column = "discount") -> tuple[Column, Column]:
    d = nan_to_null(discount)
    label = F.lit(None).cast("string")
    order = F.lit(None).cast("int")
    for lower, upper, name, rank in reversed(DISCOUNT_BANDS):
        inside = (d > F.lit(lower)) & (d <= F.lit(upper))
        label = F.when(inside, F.lit(name)).otherwise(label)
        order = F.when(inside, F.lit(rank)).otherwise(order)
    return label, order


def discount_bands(lines: DataFrame) -> DataFrame:
    """Per line: the right-closed discount band and its display order."""
    label, order = discount_band_columns()
    return clean_measures(lines).select(
        "row_id", "discount", label.alias("discount_band"), order.alias("band_order")
    )


def discount_bucket(discount: str | Column = "discount") -> Column:
    """Discount rounded to the nearest tenth with exact halves to even (0.15 and 0.25 give 0.2)."""
    return F.bround(nan_to_null(discount) * F.lit(10.0), 0) / F.lit(10.0)


def discount_buckets(lines: DataFrame) -> DataFrame:
    """Per line: the discount rounded to the nearest tenth (halves to even), for the discount-profit curve."""
    return clean_measures(lines).select(
        "row_id", "discount", discount_bucket().alias("discount_bucket")
    )


def profit_loss_flag(lines: DataFrame) -> DataFrame:
    """Per line: the zero-filled margin and ``Loss`` when it is negative, else ``Profit``."""
    margin = line_margin_filled()
    return clean_measures(lines).select(
        "row_id",
        margin.alias("profit_margin"),
        F.when(margin < 0, F.lit("Loss")).otherwise(F.lit("Profit")).alias("flag"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same definitions, used by the tests.

SQL_PARSE_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) "
    "WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
)

SQL_CLEAN_LINES = """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
       segment, country, city, state, postal_code, region, product_id, category,
       sub_category, product_name,
       CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales,
       quantity,
       CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
       CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit
FROM order_lines
"""

SQL_ENRICHED_LINES = f"""
SELECT row_id, order_id, od AS order_date, sd AS ship_date, ship_mode, customer_id,
       customer_name, segment, country, city, state, postal_code, region, product_id,
       category, sub_category, product_name, sales, quantity, discount, profit,
       CAST(year(od) AS INTEGER) AS year, CAST(month(od) AS INTEGER) AS month,
       CAST(quarter(od) AS INTEGER) AS quarter, strftime(od, '%Y-%m') AS year_month,
       coalesce(100.0 * profit / nullif(sales, 0), 0.0) AS profit_margin,
       CAST(sd - od AS INTEGER) AS days_to_ship
FROM (SELECT *, {SQL_PARSE_DATE.format(c='order_date')} AS od,
                {SQL_PARSE_DATE.format(c='ship_date')} AS sd
      FROM ({SQL_CLEAN_LINES}))
"""

ENRICH_ORDER_LINES_SQL = SQL_ENRICHED_LINES

LINE_MARGIN_NULLABLE_SQL = f"""
SELECT row_id, 100.0 * profit / nullif(sales, 0) AS line_margin_pct FROM ({SQL_CLEAN_LINES})
"""

DISCOUNT_BANDS_SQL = f"""
SELECT row_id, discount,
  CASE WHEN discount > -0.001 AND discount <= 0.099 THEN '0–10%'
       WHEN discount > 0.099 AND discount <= 0.199 THEN '10–20%'
       WHEN discount > 0.199 AND discount <= 0.299 THEN '20–30%'
       WHEN discount > 0.299 AND discount <= 1.0 THEN '30%+' END AS discount_band,
  CASE WHEN discount > -0.001 AND discount <= 0.099 THEN 1
       WHEN discount > 0.099 AND discount <= 0.199 THEN 2
       WHEN discount > 0.199 AND discount <= 0.299 THEN 3
       WHEN discount > 0.299 AND discount <= 1.0 THEN 4 END AS band_order
FROM ({SQL_CLEAN_LINES})
"""

DISCOUNT_BUCKETS_SQL = f"""
SELECT row_id, discount, round_even(discount * 10.0, 0) / 10.0 AS discount_bucket
FROM ({SQL_CLEAN_LINES})
"""

PROFIT_LOSS_FLAG_SQL = f"""
SELECT row_id, m AS profit_margin, CASE WHEN m < 0 THEN 'Loss' ELSE 'Profit' END AS flag
FROM (SELECT row_id, coalesce(100.0 * profit / nullif(sales, 0), 0.0) AS m
      FROM ({SQL_CLEAN_LINES}))
"""

"""Headline KPIs and grouped breakdowns of order lines.

All of these are one hash aggregation with a map-side partial step, so a hot
key (one account can hold a tenth of all lines) is combined before the
shuffle. Distinct counts stay exact: Spark rewrites them into an aggregation
keyed by (group, value), which also spreads a hot group over many reducers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    money_sum,
    parse_date,
    percent,
    ratio,
    round_half_up,
    to_double,
)
from orderlens.operators.prepare import SQL_CLEAN_LINES, SQL_PARSE_DATE, clean_measures

# Relative standard error of the distinct-count sketches used by the
# approximate breakdowns (HyperLogLog with 2^14 registers).
SKETCH_LG_K = 14


def _sales_profit() -> list[Column]:
    return [money_sum("sales").alias("_sales"), money_sum("profit").alias("_profit")]


def _order_sales() -> Column:
    """Sales of lines that carry an order id: the numerator of average order value."""
    return money_sum(F.when(F.col("order_id").isNotNull(), F.col("sales"))).alias("_order_sales")


def kpi_metrics(lines: DataFrame) -> DataFrame:
    """One row of headline KPIs over all lines."""
    totals = clean_measures(lines).agg(
        *_sales_profit(),
        _order_sales(),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_name").alias("total_customers"),
    )
    return totals.select(
        to_double("_sales").alias("total_revenue"),
        to_double("_profit").alias("total_profit"),
        percent("_profit", "_sales").alias("profit_margin_pct"),
        "total_orders",
        "total_customers",
        ratio("_order_sales", "total_orders").alias("avg_order_value"),
    )


def data_summary(lines: DataFrame) -> DataFrame:
    """Headline KPIs plus the first and last parsed order date, in one pass."""
    od = parse_date("order_date")
    totals = clean_measures(lines).agg(
        *_sales_profit(),
        _order_sales(),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_name").alias("total_customers"),
        F.min(od).alias("date_min"),
        F.max(od).alias("date_max"),
    )
    return totals.select(
        to_double("_sales").alias("total_revenue"),
        to_double("_profit").alias("total_profit"),
        percent("_profit", "_sales").alias("profit_margin_pct"),
        "total_orders",
        "total_customers",
        ratio("_order_sales", "total_orders").alias("avg_order_value"),
        "date_min",
        "date_max",
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Total sales per order id."""
    return (
        clean_measures(lines)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(to_double(money_sum("sales")).alias("order_sales"))
    )


def category_summary(lines: DataFrame) -> DataFrame:
    """Per category: sales, profit, line count and margin."""
    return (
        clean_measures(lines)
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(*_sales_profit(), F.count("order_id").alias("line_count"))
        .select(
            "category",
            to_double("_sales").alias("sales"),
            to_double("_profit").alias("profit"),
            "line_count",
            percent("_profit", "_sales").alias("profit_margin_pct"),
        )
    )


def subcategory_margin(lines: DataFrame) -> DataFrame:
    """Per sub-category: sales, profit and margin, lowest margin first."""
    return (
        clean_measures(lines)
        .where(F.col("sub_category").isNotNull())
        .groupBy("sub_category")
        .agg(*_sales_profit())
        .select(
            "sub_category",
            to_double("_sales").alias("sales"),
            to_double("_profit").alias("profit"),
            percent("_profit", "_sales").alias("profit_margin_pct"),
        )
        .orderBy(F.col("profit_margin_pct").asc_nulls_last(), "sub_category")
    )


def region_analysis(lines: DataFrame) -> DataFrame:
    """Per region: sales, profit, distinct orders and customers, margin."""
    return (
        clean_measures(lines)
        .where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            *_sales_profit(),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_name").alias("customers"),
        )
        .select(
            "region",
            to_double("_sales").alias("sales"),
            to_double("_profit").alias("profit"),
            "orders",
            "customers",
            percent("_profit", "_sales").alias("profit_margin_pct"),
        )
    )


def approx_region_analysis(lines: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``region_analysis`` with sketch-estimated distinct counts.

    The sketches merge map-side, so no (region, value) shuffle is needed; small
    counts are kept exactly by the sketch's list and set modes. Sketches skip empty
    text, so every value gets a prefix.
    """
    return (
        clean_measures(lines)
        .where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            *_sales_profit(),
            F.hll_sketch_agg(F.concat(F.lit("="), "order_id"), lg_k).alias("_orders"),
            F.hll_sketch_agg(F.concat(F.lit("="), "customer_name"), lg_k).alias("_customers"),
        )
        .select(
            "region",
            to_double("_sales").alias("sales"),
            to_double("_profit").alias("profit"),
            F.hll_sketch_estimate("_orders").alias("orders"),
            F.hll_sketch_estimate("_customers").alias("customers"),
            percent("_profit", "_sales").alias("profit_margin_pct"),
        )
    )


def segment_analysis(lines: DataFrame) -> DataFrame:
    """Per segment: sales, profit, distinct orders, sales per order, margin."""
    return (
        clean_measures(lines)
        .where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(*_sales_profit(), F.count_distinct("order_id").alias("orders"))
        .select(
            "segment",
            to_double("_sales").alias("sales"),
            to_double("_profit").alias("profit"),
            "orders",
            ratio("_sales", "orders").alias("avg_order_value"),
            percent("_profit", "_sales").alias("profit_margin_pct"),
        )
    )


def shipping_analysis(lines: DataFrame) -> DataFrame:
    """Per ship mode (exact text): sales, profit, line count, mean days to ship, margin."""
    days = F.datediff(parse_date("ship_date"), parse_date("order_date"))
    return (
        clean_measures(lines)
        .where(F.col("ship_mode").isNotNull())
        .groupBy("ship_mode")
        .agg(
            *_sales_profit(),
            F.count("order_id").alias("line_count"),
            F.avg(days).alias("avg_days_to_ship"),
        )
        .select(
            "ship_mode",
            to_double("_sales").alias("sales"),
            to_double("_profit").alias("profit"),
            "line_count",
            "avg_days_to_ship",
            percent("_profit", "_sales").alias("profit_margin_pct"),
        )
    )


def region_category_segment(lines: DataFrame) -> DataFrame:
    """Per observed region, category and segment: rounded totals, mean line margin, line count."""
    margin = percent("profit", "sales")
    return (
        clean_measures(lines)
        .where(
            F.col("region").isNotNull()
            & F.col("category").isNotNull()
            & F.col("segment").isNotNull()
        )
        .groupBy("region", "category", "segment")
        .agg(
            *_sales_profit(),
            F.avg(margin).alias("_margin"),
            F.count("order_id").alias("order_count"),
        )
        .select(
            "region",
            "category",
            "segment",
            to_double(round_half_up("_sales", 2)).alias("total_sales"),
            to_double(round_half_up("_profit", 2)).alias("total_profit"),
            F.round("_margin", 2).alias("avg_profit_margin_pct"),
            "order_count",
        )
    )


def yearly_summary(lines: DataFrame) -> DataFrame:
    """Per parsed order year: revenue, profit, distinct orders, margin."""
    return (
        clean_measures(lines)
        .withColumn("year", F.year(parse_date("order_date")))
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(*_sales_profit(), F.count_distinct("order_id").alias("orders"))
        .select(
            "year",
            to_double("_sales").alias("revenue"),
            to_double("_profit").alias("profit"),
            "orders",
            percent("_profit", "_sales").alias("profit_margin_pct"),
        )
    )


def monthly_sums(lines: DataFrame, *by: str) -> DataFrame:
    """Per order month (``yyyy-MM``) and the columns ``by``: exact decimal sums ``_sales`` and ``_profit``."""
    return (
        clean_measures(lines)
        .withColumn("year_month", F.date_format(parse_date("order_date"), "yyyy-MM"))
        .where(F.col("year_month").isNotNull())
        .groupBy("year_month", *by)
        .agg(*_sales_profit())
    )


def monthly_summary(lines: DataFrame) -> DataFrame:
    """Per order month: unrounded sales and profit."""
    return monthly_sums(lines).select(
        "year_month",
        to_double("_sales").alias("monthly_sales"),
        to_double("_profit").alias("monthly_profit"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SQL_MONEY_SUM = "coalesce(sum(CAST({c} AS DECIMAL(18,4))), 0)"


def _sql_sum(c: str) -> str:
    return SQL_MONEY_SUM.format(c=c)


SQL_PCT = "100.0 * CAST({p} AS DOUBLE) / nullif(CAST({s} AS DOUBLE), 0)"

KPI_METRICS_SQL = f"""
SELECT CAST(s AS DOUBLE) AS total_revenue, CAST(p AS DOUBLE) AS total_profit,
       {SQL_PCT.format(p='p', s='s')} AS profit_margin_pct,
       total_orders, total_customers,
       CAST(os AS DOUBLE) / nullif(total_orders, 0) AS avg_order_value
FROM (SELECT {_sql_sum('sales')} AS s, {_sql_sum('profit')} AS p,
             {_sql_sum('CASE WHEN order_id IS NOT NULL THEN sales END')} AS os,
             count(DISTINCT order_id) AS total_orders,
             count(DISTINCT customer_name) AS total_customers
      FROM ({SQL_CLEAN_LINES}))
"""

DATA_SUMMARY_SQL = f"""
SELECT CAST(s AS DOUBLE) AS total_revenue, CAST(p AS DOUBLE) AS total_profit,
       {SQL_PCT.format(p='p', s='s')} AS profit_margin_pct,
       total_orders, total_customers,
       CAST(os AS DOUBLE) / nullif(total_orders, 0) AS avg_order_value,
       date_min, date_max
FROM (SELECT {_sql_sum('sales')} AS s, {_sql_sum('profit')} AS p,
             {_sql_sum('CASE WHEN order_id IS NOT NULL THEN sales END')} AS os,
             count(DISTINCT order_id) AS total_orders,
             count(DISTINCT customer_name) AS total_customers,
             min({SQL_PARSE_DATE.format(c='order_date')}) AS date_min,
             max({SQL_PARSE_DATE.format(c='order_date')}) AS date_max
      FROM ({SQL_CLEAN_LINES}))
"""

ORDER_TOTALS_SQL = f"""
SELECT order_id, CAST({_sql_sum('sales')} AS DOUBLE) AS order_sales
FROM ({SQL_CLEAN_LINES}) WHERE order_id IS NOT NULL GROUP BY order_id
"""

CATEGORY_SUMMARY_SQL = f"""
SELECT category, CAST(s AS DOUBLE) AS sales, CAST(p AS DOUBLE) AS profit, line_count,
       {SQL_PCT.format(p='p', s='s')} AS profit_margin_pct
FROM (SELECT category, {_sql_sum('sales')} AS s, {_sql_sum('profit')} AS p,
             count(order_id) AS line_count
      FROM ({SQL_CLEAN_LINES}) WHERE category IS NOT NULL GROUP BY category)
"""

SUBCATEGORY_MARGIN_SQL = f"""
SELECT sub_category, CAST(s AS DOUBLE) AS sales, CAST(p AS DOUBLE) AS profit,
       {SQL_PCT.format(p='p', s='s')} AS profit_margin_pct
FROM (SELECT sub_category, {_sql_sum('sales')} AS s, {_sql_sum('profit')} AS p
      FROM ({SQL_CLEAN_LINES}) WHERE sub_category IS NOT NULL GROUP BY sub_category)
"""

REGION_ANALYSIS_SQL = f"""
SELECT region, CAST(s AS DOUBLE) AS sales, CAST(p AS DOUBLE) AS profit, orders, customers,
       {SQL_PCT.format(p='p', s='s')} AS profit_margin_pct
FROM (SELECT region, {_sql_sum('sales')} AS s, {_sql_sum('profit')} AS p,
             count(DISTINCT order_id) AS orders, count(DISTINCT customer_name) AS customers
      FROM ({SQL_CLEAN_LINES}) WHERE region IS NOT NULL GROUP BY region)
"""

SEGMENT_ANALYSIS_SQL = f"""
SELECT segment, CAST(s AS DOUBLE) AS sales, CAST(p AS DOUBLE) AS profit, orders,
       CAST(s AS DOUBLE) / nullif(orders, 0) AS avg_order_value,
       {SQL_PCT.format(p='p', s='s')} AS profit_margin_pct
FROM (SELECT segment, {_sql_sum('sales')} AS s, {_sql_sum('profit')} AS p,
             count(DISTINCT order_id) AS orders
      FROM ({SQL_CLEAN_LINES}) WHERE segment IS NOT NULL GROUP BY segment)
"""

SHIPPING_ANALYSIS_SQL = f"""
SELECT ship_mode, CAST(s AS DOUBLE) AS sales, CAST(p AS DOUBLE) AS profit, line_count,
       avg_days_to_ship, {SQL_PCT.format(p='p', s='s')} AS profit_margin_pct
FROM (SELECT ship_mode, {_sql_sum('sales')} AS s, {_sql_sum('profit')} AS p,
             count(order_id) AS line_count,
             avg(CAST({SQL_PARSE_DATE.format(c='ship_date')} - {SQL_PARSE_DATE.format(c='order_date')} AS DOUBLE)) AS avg_days_to_ship
      FROM ({SQL_CLEAN_LINES}) WHERE ship_mode IS NOT NULL GROUP BY ship_mode)
"""

REGION_CATEGORY_SEGMENT_SQL = f"""
SELECT region, category, segment,
       CAST(round(s, 2) AS DOUBLE) AS total_sales, CAST(round(p, 2) AS DOUBLE) AS total_profit,
       round(m, 2) AS avg_profit_margin_pct, order_count
FROM (SELECT region, category, segment, {_sql_sum('sales')} AS s, {_sql_sum('profit')} AS p,
             avg(100.0 * profit / nullif(sales, 0)) AS m, count(order_id) AS order_count
      FROM ({SQL_CLEAN_LINES})
      WHERE region IS NOT NULL AND category IS NOT NULL AND segment IS NOT NULL
      GROUP BY region, category, segment)
"""

YEARLY_SUMMARY_SQL = f"""
SELECT year, CAST(s AS DOUBLE) AS revenue, CAST(p AS DOUBLE) AS profit, orders,
       {SQL_PCT.format(p='p', s='s')} AS profit_margin_pct
FROM (SELECT CAST(year({SQL_PARSE_DATE.format(c='order_date')}) AS INTEGER) AS year,
             {_sql_sum('sales')} AS s, {_sql_sum('profit')} AS p,
             count(DISTINCT order_id) AS orders
      FROM ({SQL_CLEAN_LINES}) GROUP BY 1 HAVING year IS NOT NULL)
"""

SQL_MONTHLY_SUMS = f"""
SELECT strftime({SQL_PARSE_DATE.format(c='order_date')}, '%Y-%m') AS year_month,
       {_sql_sum('sales')} AS s, {_sql_sum('profit')} AS p
FROM ({SQL_CLEAN_LINES}) GROUP BY 1 HAVING year_month IS NOT NULL
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT year_month, CAST(s AS DOUBLE) AS monthly_sales, CAST(p AS DOUBLE) AS monthly_profit
FROM ({SQL_MONTHLY_SUMS})
"""

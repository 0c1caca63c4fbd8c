"""Dashboard selections: keep the lines of one filter, or evaluate many saved filters at once.

A selection keeps a line when its order year, category and region are each in
the selection's list; an absent (null) list imposes nothing and an empty list
keeps nothing.

Evaluating every saved selection by joining it to every line would multiply
the lines by the number of selections. Instead each selection gets one bit of
a 63-bit word, and the year, category and region of a line each look up the
bits of the selections that list them. Sums are taken per distinct (year,
category, region) cell and spread to the selections by their bits. Distinct
orders and customers are exact: each order (or customer) ORs the masks of its
lines, keys are counted per distinct mask, and the counts are spread to the
bits; orders and customers share one scan and one shuffle.
No row is ever copied once per selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    line_margin_filled,
    money_sum,
    parse_date,
    percent,
    ratio,
    to_double,
)
from orderlens.operators.prepare import (
    SQL_CLEAN_LINES,
    SQL_PARSE_DATE,
    clean_measures,
    discount_band_columns,
)
from orderlens.operators.trends import growth_pct

WORD_BITS = 63
CELL = ["year", "category", "region"]


def selection_predicate(
    years: list[int] | None = None,
    categories: list[str] | None = None,
    regions: list[str] | None = None,
) -> Column:
    """The filter of one selection as a column expression over stored order lines."""
    cond = F.lit(True)
    for values, column in (
        (years, F.year(parse_date("order_date"))),
        (categories, F.col("category")),
        (regions, F.col("region")),
    ):
        if values is None:
            continue
        kept = [v for v in values if v is not None]
        cond = cond & (column.isin(kept) if kept else F.lit(False))
    return cond


def filter_selection(
    lines: DataFrame,
    years: list[int] | None = None,
    categories: list[str] | None = None,
    regions: list[str] | None = None,
) -> DataFrame:
    """The stored lines of one selection; category and region filters reach the Parquet scan."""
    return lines.where(selection_predicate(years, categories, regions))


def _numbered_selections(selections: DataFrame) -> DataFrame:
    """Give each saved selection a word and a bit.

    Saved selections are a small, fixed-size table of dashboard filters, so
    numbering them in one ordered partition is cheap.
    """
    pos = F.row_number().over(Window.orderBy("selection_id")) - 1
    return selections.withColumn("_pos", pos).select(
        "selection_id", "years", "categories", "regions",
        F.floor(F.col("_pos") / WORD_BITS).cast("int").alias("word"),
        F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(_pos % {WORD_BITS} AS INT))").alias("_bit"),
        (F.col("_pos") % WORD_BITS).cast("int").alias("_bit_no"),
    )


def _with_cell(lines: DataFrame) -> DataFrame:
    return clean_measures(lines).withColumn("year", F.year(parse_date("order_date")))


def with_masks(rows: DataFrame, selections: DataFrame) -> DataFrame:
    """Add to rows with a year, category and region the ``mask`` of the selections that keep them.

    Returns a row per ``word`` of the mask that isn't zero. The bits of each value, and of
    absent lists, come from the saved selections alone, a small table that people fill in,
    so they are sent to the rows, which are never shuffled for this.
    """
    numbered = _numbered_selections(selections)
    dimensions = {"year": "years", "category": "categories", "region": "regions"}
    no_bits = F.lit(0).cast("bigint")
    absent = numbered.groupBy("word").agg(*[
        F.coalesce(F.bit_or(F.when(F.col(lists).isNull(), F.col("_bit"))), no_bits).alias(f"_absent_{dim}")
        for dim, lists in dimensions.items()])
    words = numbered.agg(F.max("word").alias("w")).scalar()
    out = rows.withColumn("word", F.explode(F.sequence(F.lit(0), words))).join(F.broadcast(absent), "word")
    mask = F.lit(-1).cast("bigint")
    for dim, lists in dimensions.items():
        listed = (
            numbered.select("word", "_bit", F.explode(lists).alias(dim))
            .where(F.col(dim).isNotNull())
            .groupBy("word", dim)
            .agg(F.bit_or("_bit").alias(f"_listed_{dim}"))
        )
        out = out.join(F.broadcast(listed), ["word", dim], "left")
        mask = mask.bitwiseAND(F.coalesce(f"_listed_{dim}", no_bits).bitwiseOR(F.col(f"_absent_{dim}")))
    return out.select(*rows.columns, "word", mask.alias("mask")).where(F.col("mask") != 0)


def _spread_bits(df: DataFrame, selections: DataFrame) -> DataFrame:
    """One row per set bit of ``mask``, carrying the selection id of that bit."""
    numbered = _numbered_selections(selections).select("selection_id", "word", "_bit_no")
    bits = df.withColumn(
        "_bit_no",
        F.explode(F.expr(f"filter(sequence(0, {WORD_BITS - 1}), b -> ((mask >> b) & 1) = 1)")),
    )
    return bits.join(numbered, ["word", "_bit_no"]).drop("word", "_bit_no", "mask")


def _distinct_per_selection(lines: DataFrame, selections: DataFrame,
                            keys: dict[str, str], by: list[str]) -> DataFrame:
    """Exact distinct counts of several key columns per selection, in one scan and one shuffle.

    ``keys`` maps an output name to a key column. Each line picks up its mask
    without a shuffle; one aggregation ORs the masks per (kind, key), its
    partial step dropping repeated lines, and keys are then counted per
    distinct mask and spread to the selections.
    """
    kinds = F.array(*[
        F.struct(F.lit(name).alias("kind"), F.col(column).cast("string").alias("key"))
        for name, column in keys.items()
    ])
    per_key = (
        with_masks(lines.select(*CELL, kinds.alias("_kinds")), selections)
        .select(*by, "word", "mask", F.explode("_kinds").alias("_k"))
        .select(*by, "word", "mask", "_k.kind", "_k.key")
        .where(F.col("key").isNotNull())
        .groupBy("word", "kind", "key", *by)
        .agg(F.bit_or("mask").alias("mask"))
    )
    per_mask = per_key.groupBy("word", "kind", "mask", *by).agg(F.count(F.lit(1)).alias("_n"))
    return (
        _spread_bits(per_mask, selections)
        .groupBy("selection_id", *by)
        .agg(*[F.sum(F.when(F.col("kind") == name, F.col("_n"))).alias(name) for name in keys])
    )


def _sums_per_selection(cells: DataFrame, selections: DataFrame,
                        by: list[str], extra: list[str] | None = None) -> DataFrame:
    """Money sums and line counts per selection (and ``by``), summed per cell first.

    ``extra`` are further per-line grouping columns that are not part of the
    cell (such as a discount band); they are kept through to the result.
    """
    extra = extra or []
    sums = cells.groupBy(*CELL, *extra).agg(
        money_sum("sales").alias("_sales"),
        money_sum("profit").alias("_profit"),
        money_sum(F.when(F.col("order_id").isNotNull(), F.col("sales"))).alias("_order_sales"),
        F.count(F.lit(1)).alias("_lines"),
        F.count("order_id").alias("_order_lines"),
        F.count("sales").alias("_sales_lines"),
        F.sum(line_margin_filled()).alias("_margin_sum"),
    )
    return (
        _spread_bits(with_masks(sums, selections), selections)
        .groupBy("selection_id", *by, *extra)
        .agg(
            F.sum("_sales").alias("_sales"),
            F.sum("_profit").alias("_profit"),
            F.sum("_order_sales").alias("_order_sales"),
            F.sum("_lines").alias("_lines"),
            F.sum("_order_lines").alias("_order_lines"),
            F.sum("_sales_lines").alias("_sales_lines"),
            F.sum("_margin_sum").alias("_margin_sum"),
        )
    )


def selection_kpis(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """Headline KPIs of every saved selection, in one pass over the lines per measure kind."""
    cells = _with_cell(lines)
    sums = _sums_per_selection(cells, selections, [])
    distinct = _distinct_per_selection(
        cells, selections,
        {"total_orders": "order_id", "total_customers": "customer_name"}, [])
    zero = F.lit(0).cast("decimal(28,4)")
    out = (
        selections.select("selection_id")
        .join(sums, "selection_id", "left")
        .join(distinct, "selection_id", "left")
        .select(
            "selection_id",
            F.coalesce("_sales", zero).alias("_sales"),
            F.coalesce("_profit", zero).alias("_profit"),
            F.coalesce("_order_sales", zero).alias("_order_sales"),
            F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
            F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
        )
    )
    return out.select(
        "selection_id",
        to_double("_sales").alias("total_revenue"),
        to_double("_profit").alias("total_profit"),
        percent("_profit", "_sales").alias("profit_margin_pct"),
        "total_orders",
        "total_customers",
        ratio("_order_sales", "total_orders").alias("avg_order_value"),
    )


def selection_yoy_trend(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """Yearly revenue, profit, orders, margin and growth over the previous present year, per selection."""
    cells = _with_cell(lines)
    sums = _sums_per_selection(cells, selections, ["year"])
    orders = _distinct_per_selection(cells, selections, {"orders": "order_id"}, ["year"])
    yearly = (
        sums.where(F.col("year").isNotNull())
        .join(orders, ["selection_id", "year"], "left")
        .select(
            "selection_id", "year",
            to_double("_sales").alias("revenue"),
            to_double("_profit").alias("profit"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            percent("_profit", "_sales").alias("profit_margin_pct"),
        )
    )
    prev = F.lag("revenue").over(Window.partitionBy("selection_id").orderBy("year"))
    return yearly.withColumn("_prev", prev).select(
        "selection_id", "year", "revenue", "profit", "orders", "profit_margin_pct",
        growth_pct("revenue", "_prev").alias("yoy_growth_pct"),
    )


def selection_category_summary(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """Per saved selection and category: sales, profit, line count and margin.

    The category table of the dashboard for every saved view at once; only
    categories with lines in the selection appear.
    """
    cells = _with_cell(lines)
    sums = _sums_per_selection(cells, selections, ["category"])
    return sums.where(F.col("category").isNotNull()).select(
        "selection_id",
        "category",
        to_double("_sales").alias("sales"),
        to_double("_profit").alias("profit"),
        F.col("_order_lines").cast("bigint").alias("line_count"),
        percent("_profit", "_sales").alias("profit_margin_pct"),
    )


def selection_region_analysis(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """Per saved selection and region: sales, profit, exact distinct orders and customers, margin.

    The regional table of the dashboard for every saved view at once; only
    regions with lines in the selection appear.
    """
    cells = _with_cell(lines)
    sums = _sums_per_selection(cells, selections, ["region"])
    distinct = _distinct_per_selection(
        cells, selections, {"orders": "order_id", "customers": "customer_name"}, ["region"])
    keys = ["selection_id", "region"]
    return (
        sums.where(F.col("region").isNotNull())
        .join(distinct, keys, "left")
        .select(
            "selection_id",
            "region",
            to_double("_sales").alias("sales"),
            to_double("_profit").alias("profit"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            percent("_profit", "_sales").alias("profit_margin_pct"),
        )
    )


def selection_discount_band_summary(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """Per saved selection and discount band: mean zero-filled line margin, total profit and
    lines with sales; the discount table of the dashboard for every saved view at once."""
    label, order = discount_band_columns()
    cells = _with_cell(lines).withColumns({"discount_band": label, "band_order": order})
    sums = _sums_per_selection(
        cells.where(F.col("band_order").isNotNull()), selections, [],
        extra=["discount_band", "band_order"],
    )
    return sums.select(
        "selection_id",
        "discount_band",
        "band_order",
        F.try_divide(F.col("_margin_sum"), F.col("_lines").cast("double")).alias("avg_margin"),
        to_double("_profit").alias("total_profit"),
        F.col("_sales_lines").cast("bigint").alias("line_count"),
    )


def selection_summary(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """Lines kept by each saved selection, beside the order date span of all lines."""
    cells = _with_cell(lines)
    counts = _sums_per_selection(cells, selections, []).select("selection_id", "_lines")
    od = parse_date("order_date")
    span = lines.agg(F.min(od).alias("date_min"), F.max(od).alias("date_max"))
    return (
        selections.select("selection_id")
        .join(counts, "selection_id", "left")
        .select(
            "selection_id",
            F.coalesce("_lines", F.lit(0)).cast("bigint").alias("selected_lines"),
            span.select("date_min").scalar().alias("date_min"),
            span.select("date_max").scalar().alias("date_max"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

FILTER_SELECTION_SQL = f"""
SELECT * FROM order_lines
WHERE year({SQL_PARSE_DATE.format(c='order_date')}) IN (2015, 2016) AND region IN ('West', 'East')
"""

SQL_SELECTED_LINES = f"""
SELECT s.selection_id, l.*
FROM selections s
JOIN (SELECT *, year({SQL_PARSE_DATE.format(c='order_date')}) AS y FROM ({SQL_CLEAN_LINES})) l
  ON (s.years IS NULL OR coalesce(list_contains(s.years, CAST(l.y AS INTEGER)), false))
 AND (s.categories IS NULL OR coalesce(list_contains(s.categories, l.category), false))
 AND (s.regions IS NULL OR coalesce(list_contains(s.regions, l.region), false))
"""

SELECTION_KPIS_SQL = f"""
SELECT s.selection_id, CAST(coalesce(r, 0) AS DOUBLE) AS total_revenue,
       CAST(coalesce(p, 0) AS DOUBLE) AS total_profit,
       100.0 * CAST(p AS DOUBLE) / nullif(CAST(r AS DOUBLE), 0) AS profit_margin_pct,
       coalesce(o, 0) AS total_orders, coalesce(c, 0) AS total_customers,
       CAST(os AS DOUBLE) / nullif(o, 0) AS avg_order_value
FROM selections s LEFT JOIN (
  SELECT selection_id, sum(CAST(sales AS DECIMAL(18,4))) AS r, sum(CAST(profit AS DECIMAL(18,4))) AS p,
         sum(CASE WHEN order_id IS NOT NULL THEN CAST(sales AS DECIMAL(18,4)) END) AS os,
         count(DISTINCT order_id) AS o, count(DISTINCT customer_name) AS c
  FROM ({SQL_SELECTED_LINES}) GROUP BY selection_id) k USING (selection_id)
"""

SELECTION_YOY_TREND_SQL = f"""
SELECT selection_id, year, revenue, profit, orders, profit_margin_pct,
       100.0 * (revenue / nullif(lag(revenue) OVER (PARTITION BY selection_id ORDER BY year), 0) - 1.0) AS yoy_growth_pct
FROM (SELECT selection_id, CAST(y AS INTEGER) AS year,
             CAST(coalesce(sum(CAST(sales AS DECIMAL(18,4))), 0) AS DOUBLE) AS revenue,
             CAST(coalesce(sum(CAST(profit AS DECIMAL(18,4))), 0) AS DOUBLE) AS profit,
             count(DISTINCT order_id) AS orders,
             100.0 * CAST(coalesce(sum(CAST(profit AS DECIMAL(18,4))), 0) AS DOUBLE)
               / nullif(CAST(coalesce(sum(CAST(sales AS DECIMAL(18,4))), 0) AS DOUBLE), 0) AS profit_margin_pct
      FROM ({SQL_SELECTED_LINES}) WHERE y IS NOT NULL GROUP BY 1, 2)
"""

SELECTION_SUMMARY_SQL = f"""
SELECT s.selection_id, coalesce(n, 0) AS selected_lines,
       (SELECT min({SQL_PARSE_DATE.format(c='order_date')}) FROM order_lines) AS date_min,
       (SELECT max({SQL_PARSE_DATE.format(c='order_date')}) FROM order_lines) AS date_max
FROM selections s LEFT JOIN (SELECT selection_id, count(*) AS n FROM ({SQL_SELECTED_LINES}) GROUP BY 1) k
USING (selection_id)
"""

SELECTION_CATEGORY_SUMMARY_SQL = f"""
SELECT selection_id, category, CAST(s AS DOUBLE) AS sales, CAST(p AS DOUBLE) AS profit, line_count,
       100.0 * CAST(p AS DOUBLE) / nullif(CAST(s AS DOUBLE), 0) AS profit_margin_pct
FROM (SELECT selection_id, category, coalesce(sum(CAST(sales AS DECIMAL(18,4))), 0) AS s,
             coalesce(sum(CAST(profit AS DECIMAL(18,4))), 0) AS p, count(order_id) AS line_count
      FROM ({SQL_SELECTED_LINES}) WHERE category IS NOT NULL GROUP BY 1, 2)
"""

SELECTION_REGION_ANALYSIS_SQL = f"""
SELECT selection_id, region, CAST(s AS DOUBLE) AS sales, CAST(p AS DOUBLE) AS profit, orders, customers,
       100.0 * CAST(p AS DOUBLE) / nullif(CAST(s AS DOUBLE), 0) AS profit_margin_pct
FROM (SELECT selection_id, region, coalesce(sum(CAST(sales AS DECIMAL(18,4))), 0) AS s,
             coalesce(sum(CAST(profit AS DECIMAL(18,4))), 0) AS p,
             count(DISTINCT order_id) AS orders, count(DISTINCT customer_name) AS customers
      FROM ({SQL_SELECTED_LINES}) WHERE region IS NOT NULL GROUP BY 1, 2)
"""

SELECTION_DISCOUNT_BAND_SUMMARY_SQL = f"""
SELECT selection_id, discount_band, band_order,
       avg(coalesce(100.0 * profit / nullif(sales, 0), 0.0)) AS avg_margin,
       CAST(coalesce(sum(CAST(profit AS DECIMAL(18,4))), 0) AS DOUBLE) AS total_profit,
       count(sales) AS line_count
FROM (SELECT *,
        CASE WHEN discount > -0.001 AND discount <= 0.099 THEN '0–10%'
             WHEN discount > 0.099 AND discount <= 0.199 THEN '10–20%'
             WHEN discount > 0.199 AND discount <= 0.299 THEN '20–30%'
             WHEN discount > 0.299 AND discount <= 1.0 THEN '30%+' END AS discount_band,
        CASE WHEN discount > -0.001 AND discount <= 0.099 THEN 1
             WHEN discount > 0.099 AND discount <= 0.199 THEN 2
             WHEN discount > 0.199 AND discount <= 0.299 THEN 3
             WHEN discount > 0.299 AND discount <= 1.0 THEN 4 END AS band_order
      FROM ({SQL_SELECTED_LINES}))
WHERE band_order IS NOT NULL
GROUP BY selection_id, discount_band, band_order
"""

"""Top-k lists, best performers, ranked bar-chart data and the key-findings table.

Top-k uses ``orderBy(...).limit(n)``, which Spark plans as a distributed
``TakeOrderedAndProject``: each task keeps its own n best and only those
reach the final merge. Ties are broken by name, ascending; null metrics are
left out of top-k and sort last in full rankings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import money_sum, percent, ratio, to_double
from orderlens.operators import breakdowns, discounts, trends
from orderlens.operators.prepare import SQL_CLEAN_LINES, clean_measures, discount_bucket
from orderlens.tables import ORDER_LINE_COLUMNS


def _numbered(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """Number the rows of an already-limited result (a handful of rows)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_products(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest total profit."""
    order = [F.col("_profit").desc(), F.col("product_name").asc()]
    best = (
        clean_measures(lines)
        .where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(money_sum("profit").alias("_profit"))
        .orderBy(*order)
        .limit(n)
    )
    return _numbered(best, order).select(
        "rank", "product_name", to_double("_profit").alias("total_profit")
    )


def top_bottom_subcategories(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest and ``n`` lowest sub-category margins; the lists may overlap."""
    margins = breakdowns.subcategory_margin(lines).where(
        F.col("profit_margin_pct").isNotNull()
    )
    sides = []
    for side, metric in (("top", F.col("profit_margin_pct").desc()),
                         ("bottom", F.col("profit_margin_pct").asc())):
        order = [metric, F.col("sub_category").asc()]
        picked = margins.orderBy(*order).limit(n)
        sides.append(
            _numbered(picked, order).select(
                F.lit(side).alias("side"), "rank", "sub_category", "profit_margin_pct"
            )
        )
    return sides[0].unionByName(sides[1])


def best_region(lines: DataFrame) -> DataFrame:
    """The region with the highest margin; no row when no region has one."""
    return (
        breakdowns.region_analysis(lines)
        .where(F.col("profit_margin_pct").isNotNull())
        .orderBy(F.col("profit_margin_pct").desc(), F.col("region").asc())
        .limit(1)
        .select("region", "profit_margin_pct")
    )


def best_segment(lines: DataFrame) -> DataFrame:
    """The segment with the highest average order value; no row when none has one."""
    return (
        breakdowns.segment_analysis(lines)
        .where(F.col("avg_order_value").isNotNull())
        .orderBy(F.col("avg_order_value").desc(), F.col("segment").asc())
        .limit(1)
        .select("segment", "avg_order_value")
    )


def ranked_breakdowns(lines: DataFrame) -> DataFrame:
    """Bar-chart order: categories by sales, regions and ship modes by margin, ascending.

    The lines are read once; each counts towards its category, region and ship mode.
    """
    names = F.array(*[F.struct(F.lit(c).alias("breakdown"), F.col(c).alias("name"))
                      for c in ("category", "region", "ship_mode")])
    sums = (
        clean_measures(lines)
        .select(F.inline(names), "sales", "profit")
        .where(F.col("name").isNotNull())
        .groupBy("breakdown", "name")
        .agg(money_sum("sales").alias("_sales"), money_sum("profit").alias("_profit"))
    )
    rows = sums.withColumn("value", F.when(F.col("breakdown") == "category", to_double("_sales"))
                           .otherwise(percent("_profit", "_sales")))
    order = Window.partitionBy("breakdown").orderBy(
        F.col("value").asc_nulls_last(), F.col("name").asc()
    )
    return rows.withColumn("rank", F.row_number().over(order)).select(
        "breakdown", "rank", "name", "value"
    )


def preview_rows(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines by row id, with their position, all stored columns as stored."""
    first = lines.orderBy("row_id").limit(n)
    return _numbered(first, [F.col("row_id")], "position").select(
        "position", *ORDER_LINE_COLUMNS
    )


def _finding_cells(lines: DataFrame) -> DataFrame:
    """One row whose array ``cells`` has a struct (part, name, bucket, value) for every sub-category, region, segment
    and discount bucket: the margins, the average order value and the mean profit per line.

    The lines are read once, each counting towards its four cells, and are combined before the
    shuffle. What is left is bounded by the catalogue.
    """
    bucket = F.lit(None).cast("double")
    cells = [F.struct(F.lit(part).alias("part"), F.col(part).alias("name"), bucket.alias("bucket"))
             for part in ("sub_category", "region", "segment")]
    cells.append(F.struct(F.lit("discount").alias("part"), F.lit(None).cast("string").alias("name"), discount_bucket().alias("bucket")))
    sums = (
        clean_measures(lines)
        .select(F.inline(F.array(*cells)), "sales", "profit", "order_id")
        .where(F.col("name").isNotNull() | F.col("bucket").isNotNull())
        .groupBy("part", "name", "bucket")
        .agg(money_sum("sales").alias("_sales"), money_sum("profit").alias("_profit"), F.count("profit").alias("_lines"),
             F.count_distinct(F.when(F.col("part") == "segment", F.col("order_id"))).alias("_orders"))
    )
    value = (F.when(F.col("part") == "segment", ratio("_sales", "_orders"))
             .when(F.col("part") == "discount", F.when(F.col("_lines") > 0, ratio("_profit", "_lines")))
             .otherwise(percent("_profit", "_sales")))
    return sums.withColumn("value", value).where(F.col("value").isNotNull()).agg(
        F.collect_list(F.struct("part", "name", "bucket", "value")).alias("cells"))


def business_findings(lines: DataFrame, n: int = 3) -> DataFrame:
    """Key findings as ``(finding, rank, name, value)`` rows, from one pass over the lines.

    Ties go by name. A finding with fewer candidates has fewer rows; the breakeven discount
    always has one, with a null value if no discount loses money.
    """
    def ranked(finding: str, part: str, sign: int, count: int) -> Column:
        chosen = F.transform(F.filter("cells", lambda cell: cell.part == part),
                             lambda cell: F.struct((cell.value * sign).alias("key"), cell["name"].alias("name"), cell.value.alias("value")))
        return F.transform(F.slice(F.array_sort(chosen), 1, count), lambda cell, i: F.struct(
            F.lit(finding).alias("finding"), (i + 1).cast("int").alias("rank"), cell["name"].alias("name"), cell.value.alias("value")))

    losing = F.transform(F.filter("cells", lambda cell: (cell.part == "discount") & (cell.value < 0)), lambda cell: cell.bucket)
    breakeven = F.struct(F.lit("breakeven_discount").alias("finding"), F.lit(1).alias("rank"),
                         F.lit(None).cast("string").alias("name"), F.array_min(losing).alias("value"))
    return _finding_cells(lines).select(F.inline(F.concat(
        ranked("top_subcategory", "sub_category", -1, n), ranked("bottom_subcategory", "sub_category", 1, n),
        ranked("best_region", "region", -1, 1), ranked("best_segment", "segment", -1, 1), F.array(breakeven))))


def aggregation_stats(lines: DataFrame) -> DataFrame:
    """Size of the region-category-segment table and of the monthly running-total table."""
    rcs = breakdowns.region_category_segment(lines)
    months = trends.monthly_running_total(lines).agg(F.count(F.lit(1))).scalar()
    return rcs.agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.count_distinct("region").alias("regions"),
        (F.count_distinct("category") * F.count_distinct("segment")).alias(
            "category_segment_combinations"),
    ).withColumn("months", months)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY p DESC, product_name) AS INTEGER) AS rank,
       product_name, CAST(p AS DOUBLE) AS total_profit
FROM (SELECT product_name, coalesce(sum(CAST(profit AS DECIMAL(18,4))), 0) AS p
      FROM ({SQL_CLEAN_LINES}) WHERE product_name IS NOT NULL GROUP BY product_name)
QUALIFY rank <= 5
"""

SQL_TOP_BOTTOM = f"""
SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY profit_margin_pct DESC, sub_category) AS INTEGER) AS rank,
       sub_category, profit_margin_pct
FROM ({breakdowns.SUBCATEGORY_MARGIN_SQL}) WHERE profit_margin_pct IS NOT NULL QUALIFY rank <= 3
UNION ALL
SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY profit_margin_pct ASC, sub_category) AS INTEGER) AS rank,
       sub_category, profit_margin_pct
FROM ({breakdowns.SUBCATEGORY_MARGIN_SQL}) WHERE profit_margin_pct IS NOT NULL QUALIFY rank <= 3
"""

TOP_BOTTOM_SUBCATEGORIES_SQL = SQL_TOP_BOTTOM

BEST_REGION_SQL = f"""
SELECT region, profit_margin_pct FROM ({breakdowns.REGION_ANALYSIS_SQL})
WHERE profit_margin_pct IS NOT NULL ORDER BY profit_margin_pct DESC, region LIMIT 1
"""

BEST_SEGMENT_SQL = f"""
SELECT segment, avg_order_value FROM ({breakdowns.SEGMENT_ANALYSIS_SQL})
WHERE avg_order_value IS NOT NULL ORDER BY avg_order_value DESC, segment LIMIT 1
"""

RANKED_BREAKDOWNS_SQL = f"""
SELECT breakdown, CAST(row_number() OVER (PARTITION BY breakdown ORDER BY value ASC NULLS LAST, name) AS INTEGER) AS rank,
       name, value
FROM (SELECT 'category' AS breakdown, category AS name, sales AS value FROM ({breakdowns.CATEGORY_SUMMARY_SQL})
      UNION ALL SELECT 'region', region, profit_margin_pct FROM ({breakdowns.REGION_ANALYSIS_SQL})
      UNION ALL SELECT 'ship_mode', ship_mode, profit_margin_pct FROM ({breakdowns.SHIPPING_ANALYSIS_SQL}))
"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS position, *
FROM order_lines QUALIFY position <= 5
"""

BUSINESS_FINDINGS_SQL = f"""
SELECT side || '_subcategory' AS finding, rank, sub_category AS name, profit_margin_pct AS value
FROM ({SQL_TOP_BOTTOM})
UNION ALL SELECT 'best_region', 1, region, profit_margin_pct FROM ({BEST_REGION_SQL})
UNION ALL SELECT 'best_segment', 1, segment, avg_order_value FROM ({BEST_SEGMENT_SQL})
UNION ALL SELECT 'breakeven_discount', 1, NULL, breakeven_discount FROM ({discounts.BREAKEVEN_DISCOUNT_SQL})
"""

AGGREGATION_STATS_SQL = f"""
SELECT count(*) AS result_rows, count(DISTINCT region) AS regions,
       count(DISTINCT category) * count(DISTINCT segment) AS category_segment_combinations,
       (SELECT count(*) FROM ({trends.MONTHLY_RUNNING_TOTAL_SQL})) AS months
FROM ({breakdowns.REGION_CATEGORY_SEGMENT_SQL})
"""

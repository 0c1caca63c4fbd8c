"""Prices and discounts by product: lines with odd prices, what discounts do, and what moved profit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import money_sum, parse_date, to_double
from orderlens.operators.model import SQL_MODEL_READY, model_ready_lines
from orderlens.operators.prepare import SQL_CLEAN_LINES, SQL_PARSE_DATE, clean_measures
from orderlens.operators.quantiles import exact_quantiles


def price_outliers(lines: DataFrame, factor: float = 2.0) -> DataFrame:
    """Lines whose list price per unit is beyond ``factor`` times the product's median, or below its ``factor``-th part.

    Repeated rows count once. Lines without a list price (a missing input, no units, or a
    full discount) are left out. The median comes from ranges of all prices, so a product with
    a third of all lines is shared out among tasks; its join back to the lines is left to the
    optimizer, which splits such products too.
    """
    units = F.col("quantity") * (1 - F.col("discount"))
    priced = (
        clean_measures(lines)
        .select("row_id", "product_name", F.try_divide("sales", units).alias("list_price"))
        .where(F.col("list_price").isNotNull())
        .dropDuplicates(["row_id"])
    )
    usual = exact_quantiles(priced, "product_name", "list_price", [0.5], few_groups=False).select(
        "product_name", F.col("quantile").alias("usual_price"))
    price, median = F.col("list_price"), F.col("usual_price")
    return priced.join(usual, "product_name").where((price < median / factor) | (price > median * factor)).select(
        "row_id", "product_name", "list_price", "usual_price")


def discount_effects(lines: DataFrame) -> DataFrame:
    """Per sub-category: what ten more points of discount do to the units and profit of a line.

    Least squares with one constant per product and one slope per sub-category. The constants
    drop out when each product's values are taken from their means, so a variance and two
    covariances per product are enough, and they are combined before the shuffle. Both effects
    are null where no product was sold at different discounts.
    """
    discount = F.col("discount")
    varied = F.min(discount) != F.max(discount)

    def within(moment: Column, name: str) -> Column:
        return F.when(varied, moment * F.count(F.lit(1))).alias(name)

    products = model_ready_lines(lines).where(F.col("sub_category").isNotNull()).groupBy(
        "sub_category", "product_name").agg(
        F.count(F.lit(1)).alias("_lines"),
        within(F.var_pop(discount), "_discount"),
        within(F.covar_pop(discount, F.col("quantity").cast("double")), "_units"),
        within(F.covar_pop(discount, "profit"), "_profit"),
    )
    effect = lambda moment: F.round(F.try_divide(F.sum(moment), F.sum("_discount")) / 10, 6)
    return products.groupBy("sub_category").agg(
        F.sum("_lines").alias("line_count"),
        effect("_units").alias("units_per_10_points"),
        effect("_profit").alias("profit_per_10_points"),
    )


def profit_change_drivers(lines: DataFrame) -> DataFrame:
    """Per sub-category and year, the profit change over the year before, split into five effects.

    A product sold in both years (with more than no units) explains its change by the number of
    units, the list price, the discount and the cost; the change of any other product is due to
    the range. The effects add up to the change. Each product's yearly sums count once for
    their own year and once as the base of the next one, so no join is needed.
    """
    dated = (
        model_ready_lines(lines)
        .withColumn("year", F.year(parse_date("order_date")))
        .where(F.col("year").isNotNull() & F.col("sub_category").isNotNull() & (F.col("discount") < 1))
    )
    yearly = dated.groupBy("sub_category", "product_name", "year").agg(
        F.sum("quantity").alias("units"),
        # Exact sums, so the result doesn't depend on the order of the lines.
        to_double(F.sum((F.col("sales") / (1 - F.col("discount"))).cast("decimal(28,10)"))).alias("listed"),
        to_double(money_sum("sales")).alias("sales"),
        to_double(money_sum("profit")).alias("profit"),
    )
    sums = ("units", "listed", "sales", "profit")
    roles = F.array(*[F.struct((F.col("year") + base).alias("year"), F.lit(base).alias("base")) for base in (0, 1)])
    of = lambda name, base: F.coalesce(F.sum(F.when(F.col("base") == base, F.col(name))), F.lit(0)).cast("double")
    compared = yearly.select("sub_category", "product_name", *sums, F.inline(roles)).groupBy(
        "sub_category", "product_name", "year").agg(
        *[of(name, base).alias(f"{name}{1 - base}") for name in sums for base in (0, 1)],
        F.max(F.col("base") == 0).alias("_now"), F.max(F.col("base") == 1).alias("_before"))

    c = F.col
    both = (c("units0") > 0) & (c("units1") > 0)
    k = F.try_divide("units1", "units0")
    change = c("profit1") - c("profit0")
    effects = {
        "volume_effect": F.when(both, (k - 1) * c("profit0")),
        "price_effect": F.when(both, c("listed1") - k * c("listed0")),
        "discount_effect": F.when(both, k * (c("listed0") - c("sales0")) - (c("listed1") - c("sales1"))),
        "cost_effect": F.when(both, k * (c("sales0") - c("profit0")) - (c("sales1") - c("profit1"))),
        "range_effect": F.when(~both, change),
    }
    total = lambda value: F.round(F.coalesce(F.sum(value), F.lit(0.0)), 6)
    return (
        compared.groupBy("sub_category", "year")
        .agg(total(change).alias("profit_change"), *[total(value).alias(name) for name, value in effects.items()],
             F.max("_now").alias("_now"), F.max("_before").alias("_before"))
        .where("_now and _before").drop("_now", "_before")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PRICE_OUTLIERS_SQL = f"""
WITH priced AS (
  SELECT DISTINCT row_id, product_name, sales / (quantity * (1 - discount)) AS list_price
  FROM ({SQL_CLEAN_LINES}) WHERE sales IS NOT NULL AND quantity <> 0 AND discount <> 1),
usual AS (SELECT product_name, median(list_price) AS usual_price FROM priced GROUP BY product_name)
SELECT row_id, product_name, list_price, usual_price FROM priced JOIN usual USING (product_name)
WHERE list_price < usual_price / 2 OR list_price > usual_price * 2
"""

DISCOUNT_EFFECTS_SQL = f"""
WITH lines AS (SELECT *, discount - avg(discount) OVER product AS d, min(discount) OVER product < max(discount) OVER product AS varied
               FROM ({SQL_MODEL_READY}) WHERE sub_category IS NOT NULL
               WINDOW product AS (PARTITION BY sub_category, product_name))
SELECT sub_category, count(*) AS line_count,
       round(sum(d * quantity) FILTER (varied) / sum(d * d) FILTER (varied) / 10, 6) AS units_per_10_points,
       round(sum(d * profit) FILTER (varied) / sum(d * d) FILTER (varied) / 10, 6) AS profit_per_10_points
FROM lines GROUP BY sub_category
"""

PROFIT_CHANGE_DRIVERS_SQL = f"""
WITH dated AS (SELECT *, year({SQL_PARSE_DATE.format(c='order_date')}) AS y FROM ({SQL_MODEL_READY})),
yearly AS (SELECT sub_category, product_name, y, sum(quantity) AS u, sum(sales / (1 - discount)) AS l, sum(sales) AS s, sum(profit) AS p
           FROM dated WHERE y IS NOT NULL AND sub_category IS NOT NULL AND discount < 1 GROUP BY ALL),
pairs AS (SELECT coalesce(a.sub_category, b.sub_category) AS sub_category, coalesce(a.y, b.y + 1) AS year,
                 coalesce(a.u > 0 AND b.u > 0, false) AS both_years, a.u / b.u AS k, a.l AS l1, b.l AS l0, a.s AS s1, b.s AS s0,
                 coalesce(a.p, 0) AS p1, coalesce(b.p, 0) AS p0
          FROM yearly a FULL JOIN yearly b ON a.sub_category = b.sub_category AND a.product_name = b.product_name AND a.y = b.y + 1)
SELECT sub_category, CAST(year AS INTEGER) AS year, round(sum(p1 - p0), 6) AS profit_change,
       round(coalesce(sum((k - 1) * p0) FILTER (both_years), 0), 6) AS volume_effect,
       round(coalesce(sum(l1 - k * l0) FILTER (both_years), 0), 6) AS price_effect,
       round(coalesce(sum(k * (l0 - s0) - (l1 - s1)) FILTER (both_years), 0), 6) AS discount_effect,
       round(coalesce(sum(k * (s0 - p0) - (s1 - p1)) FILTER (both_years), 0), 6) AS cost_effect,
       round(coalesce(sum(p1 - p0) FILTER (NOT both_years), 0), 6) AS range_effect
FROM pairs GROUP BY sub_category, year
HAVING (sub_category, year) IN (SELECT (sub_category, y) FROM yearly) AND (sub_category, year - 1) IN (SELECT (sub_category, y) FROM yearly)
"""

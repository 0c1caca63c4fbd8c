"""Customer ranking, tiers, Pareto curve and revenue concentration.

Customers are distinct customer names. Their ranking uses
``ordering.global_rank``, so no task ever holds all customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import money_sum, percent, to_double
from orderlens.operators.ordering import global_rank
from orderlens.operators.prepare import SQL_CLEAN_LINES, clean_measures

TOP_PCT = 0.2


def tier_labels(top_pct: float = TOP_PCT) -> tuple[str, str]:
    top = round(top_pct * 100)
    return f"Top {top}%", f"Bottom {100 - top}%"


def customer_sales(lines: DataFrame) -> DataFrame:
    """Per customer name: exact total sales as decimal ``_sales``."""
    return (
        clean_measures(lines)
        .where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(money_sum("sales").alias("_sales"))
    )


def _rank_order() -> list[Column]:
    return [F.col("_sales").desc(), F.col("customer_name").asc()]


def ranked_customers(lines: DataFrame, top_pct: float = TOP_PCT) -> DataFrame:
    """Customers with rank, running sales, totals and tier, still in decimal form."""
    top, bottom = tier_labels(top_pct)
    ranked = global_rank(
        customer_sales(lines),
        _rank_order(),
        weight="_sales",
        cum_col="_cum_sales",
        total_rows_col="_n",
        total_weight_col="_total_sales",
    )
    cutoff = F.greatest(F.lit(1), F.floor(F.col("_n").cast("double") * F.lit(top_pct)))
    return ranked.withColumn(
        "tier", F.when(F.col("rank") <= cutoff, F.lit(top)).otherwise(F.lit(bottom))
    )


def customer_tiers(lines: DataFrame, top_pct: float = TOP_PCT) -> DataFrame:
    """Customers ranked by sales (ties by name); the first ``max(1, floor(n * top_pct))`` form the top tier."""
    return ranked_customers(lines, top_pct).select(
        "customer_name", to_double("_sales").alias("sales"), "rank", "tier"
    )


def customer_pareto(lines: DataFrame) -> DataFrame:
    """Each customer's percent of revenue and the cumulative percent in rank order."""
    return ranked_customers(lines).select(
        "customer_name",
        to_double("_sales").alias("sales"),
        "rank",
        percent("_sales", "_total_sales").alias("pct_of_revenue"),
        percent("_cum_sales", "_total_sales").alias("cumulative_pct"),
    )


def customer_concentration(lines: DataFrame, top_pct: float = TOP_PCT) -> DataFrame:
    """Customer count, revenue and revenue share of the top tier and of the rest."""
    per_tier = (
        ranked_customers(lines, top_pct)
        .groupBy("tier")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("_sales").alias("_revenue"))
    )
    return per_tier.select(
        "tier",
        "customers",
        to_double("_revenue").alias("revenue"),
        percent("_revenue", F.sum("_revenue").over(Window.partitionBy())).alias("revenue_share"),
    )


def top_customers(lines: DataFrame, n: int = 10, top_pct: float = TOP_PCT) -> DataFrame:
    """The first ``n`` customers of the top tier.

    Only the ``n`` best customers and the customer count are needed, so this is
    a distributed top-k plus a count rather than a full ranking.
    """
    sales = customer_sales(lines)
    count = sales.agg(F.count(F.lit(1)).alias("n")).scalar()
    cutoff = F.greatest(F.lit(1), F.floor(count.cast("double") * F.lit(top_pct)))
    best = sales.orderBy(*_rank_order()).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order())).cast("bigint"))
    return ranked.where(F.col("rank") <= cutoff).select(
        "rank", "customer_name", to_double("_sales").alias("sales")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SQL_CUSTOMER_RANKS = f"""
SELECT customer_name, s, rn AS rank, cnt, tot,
       sum(s) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
       CASE WHEN rn <= greatest(1, floor(CAST(cnt AS DOUBLE) * 0.2)) THEN 'Top 20%' ELSE 'Bottom 80%' END AS tier
FROM (SELECT customer_name, s,
             row_number() OVER (ORDER BY s DESC, customer_name) AS rn,
             count(*) OVER () AS cnt, sum(s) OVER () AS tot
      FROM (SELECT customer_name, coalesce(sum(CAST(sales AS DECIMAL(18,4))), 0) AS s
            FROM ({SQL_CLEAN_LINES}) WHERE customer_name IS NOT NULL GROUP BY customer_name))
"""

CUSTOMER_TIERS_SQL = f"""
SELECT customer_name, CAST(s AS DOUBLE) AS sales, rank, tier FROM ({SQL_CUSTOMER_RANKS})
"""

CUSTOMER_PARETO_SQL = f"""
SELECT customer_name, CAST(s AS DOUBLE) AS sales, rank,
       100.0 * CAST(s AS DOUBLE) / nullif(CAST(tot AS DOUBLE), 0) AS pct_of_revenue,
       100.0 * CAST(cum AS DOUBLE) / nullif(CAST(tot AS DOUBLE), 0) AS cumulative_pct
FROM ({SQL_CUSTOMER_RANKS})
"""

CUSTOMER_CONCENTRATION_SQL = f"""
SELECT tier, customers, CAST(r AS DOUBLE) AS revenue,
       100.0 * CAST(r AS DOUBLE) / nullif(CAST(sum(r) OVER () AS DOUBLE), 0) AS revenue_share
FROM (SELECT tier, count(*) AS customers, sum(s) AS r FROM ({SQL_CUSTOMER_RANKS}) GROUP BY tier)
"""

TOP_CUSTOMERS_SQL = f"""
SELECT rank, customer_name, CAST(s AS DOUBLE) AS sales FROM ({SQL_CUSTOMER_RANKS})
WHERE tier = 'Top 20%' AND rank <= 10
"""

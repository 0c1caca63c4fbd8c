"""Whether customers come back: retention by first-order month, and recency, frequency and money scores.

Customers are distinct customer names, as in the sales tiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import money_sum, parse_date, percent, to_double
from orderlens.operators.ordering import global_rank
from orderlens.operators.prepare import SQL_CLEAN_LINES, SQL_PARSE_DATE, clean_measures
from orderlens.storage import shared_dir

SCORES = 5


def month_number(date: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_text(number: str) -> Column:
    """A month number as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12), F.col(number) % 12 + 1)


def customer_retention(lines: DataFrame) -> DataFrame:
    """Customers and sales of each first-order month, by months since then.

    Lines without a customer name or a valid order date are left out; months in which no
    customer of the cohort ordered don't appear.
    """
    monthly = (
        clean_measures(lines)
        .select("customer_name", "sales", month_number(parse_date("order_date")).alias("_month"))
        .where("customer_name IS NOT NULL AND _month IS NOT NULL")
        .groupBy("customer_name", "_month")
        .agg(money_sum("sales").alias("_sales"))
        .withColumn("_cohort", F.min("_month").over(Window.partitionBy("customer_name")))
    )
    cohorts = monthly.groupBy("_cohort", (F.col("_month") - F.col("_cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_sales").alias("_sales"))
    # Every customer is active in the first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("_cohort"))
    return cohorts.withColumn("cohort_customers", size).select(
        month_text("_cohort").alias("cohort_month"),
        "months_since",
        "cohort_customers",
        "active_customers",
        percent("active_customers", "cohort_customers").alias("retention_pct"),
        to_double("_sales").alias("sales"),
    )


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Every customer's last order, order count and sales, each scored from 1 (worst) to 5.

    A score is 1 plus the number of fifths of all customers that are strictly worse, so equal
    values get equal scores. A customer without a valid order date is worst in recency.
    The values at the edges of the fifths come from a distributed ranking of the distinct
    values; only those twelve values go back to the customers.
    """
    shared_dir(lines.sparkSession)
    everyone = (
        clean_measures(lines)
        .groupBy("customer_name")
        .agg(F.max(parse_date("order_date")).alias("last_order_date"),
             F.count_distinct("order_id").alias("frequency"),
             money_sum("sales").alias("_sales"))
        .checkpoint()  # read by the ranking, the latest date and the result
    )
    latest = everyone.agg(F.max("last_order_date").alias("latest")).scalar()
    customers = everyone.where("customer_name IS NOT NULL")

    decimal = "decimal(28,4)"
    measures = [F.coalesce(F.unix_date("last_order_date"), F.lit(-10**9)).cast(decimal),
                F.col("frequency").cast(decimal), F.col("_sales").cast(decimal)]
    values = customers.select(F.posexplode(F.array(*measures)).alias("measure", "value"))
    ranked = global_rank(
        values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("customers")),
        [F.col("measure").asc(), F.col("value").asc()],
        weight="customers", cum_col="upto", total_weight_col="all_values")
    each = F.col("all_values") / len(measures)
    edge = lambda fifth: F.col("measure") * each + F.ceil(each * fifth / SCORES)
    edges = ranked.select("measure", "value", F.explode(F.filter(
        F.sequence(F.lit(1), F.lit(SCORES - 1)),
        lambda fifth: (F.col("upto") - F.col("customers") < edge(fifth)) & (edge(fifth) <= F.col("upto")))))
    edges = edges.agg(F.collect_list(F.struct("measure", "value")).alias("edges")).scalar()

    def score(measure: int) -> Column:
        passed = F.filter("_edges", lambda e: (e.measure == measure) & (e.value < measures[measure]))
        return (F.size(passed) + 1).cast("int")

    return customers.withColumn("_edges", edges).select(
        "customer_name",
        "last_order_date",
        F.datediff(latest, F.col("last_order_date")).alias("recency_days"),
        "frequency",
        to_double("_sales").alias("monetary"),
        score(0).alias("r_score"),
        score(1).alias("f_score"),
        score(2).alias("m_score"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CUSTOMER_RETENTION_SQL = f"""
WITH dated AS (
    SELECT customer_name, order_id, sales, date_trunc('month', {SQL_PARSE_DATE.format(c='order_date')}) AS m
    FROM ({SQL_CLEAN_LINES})),
lines AS (
    SELECT *, min(m) OVER (PARTITION BY customer_name) AS cohort
    FROM dated WHERE customer_name IS NOT NULL AND m IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT customer_name) AS n FROM lines GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, m) AS INT) AS months_since,
       any_value(n) AS cohort_customers, count(DISTINCT customer_name) AS active_customers,
       100.0 * count(DISTINCT customer_name) / any_value(n) AS retention_pct,
       CAST(coalesce(sum(CAST(sales AS DECIMAL(18,4))), 0) AS DOUBLE) AS sales
FROM lines JOIN sizes USING (cohort) GROUP BY cohort, m
"""

CUSTOMER_RFM_SQL = f"""
WITH dated AS (SELECT *, {SQL_PARSE_DATE.format(c='order_date')} AS od FROM ({SQL_CLEAN_LINES})),
customers AS (
    SELECT customer_name, max(od) AS last_order_date, count(DISTINCT order_id) AS frequency,
           coalesce(sum(CAST(sales AS DECIMAL(18,4))), 0) AS money
    FROM dated WHERE customer_name IS NOT NULL GROUP BY customer_name)
SELECT customer_name, last_order_date,
       CAST(date_diff('day', last_order_date, (SELECT max(od) FROM dated)) AS INT) AS recency_days,
       frequency, CAST(money AS DOUBLE) AS monetary,
       CAST(1 + (5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1)) // count(*) OVER () AS INT) AS r_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // count(*) OVER () AS INT) AS f_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY money) - 1)) // count(*) OVER () AS INT) AS m_score
FROM customers
"""

"""Products bought together in the same order, for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import percent

PARTNERS = 5


def frequently_bought_together(lines: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """For every product, the other products that share the most orders with it.

    Lines without an order id or a product name are left out, and repeats count once. Each
    pair of an order is formed once, in one direction: an order has few lines, so pairs grow
    with the orders, and they are summed map-side. Ties go to the name that sorts first.
    """
    baskets = lines.where("order_id IS NOT NULL AND product_name IS NOT NULL").select("order_id", "product_name").distinct()
    a, b = baskets.withColumnRenamed("product_name", "a"), baskets.withColumnRenamed("product_name", "b")
    pairs = a.join(b, "order_id").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))

    ways = F.array(F.struct(F.col("a").alias("product_name"), F.col("b").alias("partner_name")),
                   F.struct(F.col("b").alias("product_name"), F.col("a").alias("partner_name")))
    best = Window.partitionBy("product_name").orderBy(F.desc("orders_together"), "partner_name")
    top = (pairs.select(F.explode(ways).alias("way"), "orders_together").select("way.*", "orders_together")
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= partners))

    sizes = baskets.groupBy("product_name").agg(F.count(F.lit(1)).alias("_orders"))
    partner_sizes = sizes.select(F.col("product_name").alias("partner_name"), F.col("_orders").alias("_partner_orders"))
    all_orders = lines.agg(F.count_distinct("order_id").alias("n")).scalar()
    return top.join(sizes, "product_name").join(partner_sizes, "partner_name").select(
        "product_name",
        "rank",
        "partner_name",
        "orders_together",
        percent("orders_together", "_orders").alias("confidence_pct"),
        (F.col("orders_together").cast("double") * all_orders
         / (F.col("_orders").cast("double") * F.col("_partner_orders"))).alias("lift"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_name FROM order_lines
                 WHERE order_id IS NOT NULL AND product_name IS NOT NULL),
sizes AS (SELECT product_name, count(*) AS n FROM baskets GROUP BY product_name),
pairs AS (SELECT x.product_name, y.product_name AS partner_name, count(*) AS orders_together
          FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_name <> y.product_name
          GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_name
                                             ORDER BY orders_together DESC, partner_name) AS INT) AS rank FROM pairs)
SELECT r.product_name, rank, partner_name, orders_together, 100.0 * orders_together / s.n AS confidence_pct,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_lines) / (s.n * p.n) AS lift
FROM ranked r JOIN sizes s ON r.product_name = s.product_name JOIN sizes p ON r.partner_name = p.product_name
WHERE rank <= 5
"""

"""orderlens: retail order-line analytics on Spark.

Load raw order lines or monthly CSV exports, then compute KPIs, trends,
breakdowns by product, region, segment and shipping mode, discount bands and
breakeven, customer concentration, data-quality reports and a polynomial
profit model, as lazy DataFrames that run unchanged on a laptop or a cluster.
"""

__version__ = "0.1.0"

"""Names, schemas and readers of the input tables.

Readers return lazy DataFrames; Catalyst prunes the columns an operator does
not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The 21 stored columns of an order line, in source order.
ORDER_LINE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity",
    "discount", "profit",
]

ORDER_LINE_SCHEMA = (
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
    "customer_id string, customer_name string, segment string, country string, city string, "
    "state string, postal_code string, region string, product_id string, category string, "
    "sub_category string, product_name string, sales double, quantity bigint, "
    "discount double, profit double"
)

EXTRACT_LINE_SCHEMA = "file_id bigint, line_no bigint, text string"

SCORING_LINE_SCHEMA = "scenario_id bigint, sales double, discount double, quantity bigint"

SELECTION_SCHEMA = (
    "selection_id bigint, name string, years array<int>, categories array<string>, "
    "regions array<string>"
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_lines")


def scoring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_lines")


def selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "selections")

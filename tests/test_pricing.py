"""Odd prices, discount effects, profit drivers, and how export files revised earlier months."""
from __future__ import annotations

import duckdb
import pytest

from helpers import assert_same_rows, tables_dir
from orderlens.operators import pricing
from orderlens.plans import jobs
from orderlens.tables import ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA

CASES = [
    (jobs.price_outliers, pricing.PRICE_OUTLIERS_SQL),
    (jobs.discount_effects, pricing.DISCOUNT_EFFECTS_SQL),
    (jobs.profit_change_drivers, pricing.PROFIT_CHANGE_DRIVERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, tables_dir(folder)), sql, tables_dir(folder))


def _lines(spark, rows):
    """Order lines from tuples of row id, date, product, sales, quantity, discount and profit."""
    names = ("row_id", "order_date", "product_name", "sales", "quantity", "discount", "profit")
    full = [dict(zip(names, r), sub_category="Desks") for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in ORDER_LINE_COLUMNS) for r in full], ORDER_LINE_SCHEMA)


def test_prices_worked_by_hand(spark):
    rows = [(1, None, "A", 10.0, 1, 0.0, 0.0), (2, None, "A", 10.0, 2, 0.5, 0.0), (3, None, "A", 20.5, 1, 0.0, 0.0),
            (3, None, "A", 20.5, 1, 0.0, 0.0), (4, None, "A", 4.0, 1, 0.0, 0.0), (5, None, "A", 20.0, 1, 0.0, 0.0),
            (6, None, "A", 9.0, 0, 0.0, 0.0), (7, None, "A", 9.0, 1, 1.0, 0.0), (8, None, "B", 3.0, 1, 0.0, 0.0)]
    got = sorted(tuple(r) for r in pricing.price_outliers(_lines(spark, rows)).collect())
    assert got == [(3, "A", 20.5, 10.0), (4, "A", 4.0, 10.0)]


def test_discount_effect_ignores_the_level_of_a_product(spark):
    # Each point of discount sells 0.1 units more and costs 0.2 of profit, whatever the product.
    rows = [(i, None, p, 1.0, base + int(10 * d), d, level - 20 * d)
            for p, base, level in (("A", 1, 5.0), ("B", 7, 900.0)) for i, d in enumerate((0.0, 0.1, 0.3))]
    rows.append((9, None, "C", 1.0, 99, 0.2, -5.0))
    assert [tuple(r) for r in pricing.discount_effects(_lines(spark, rows)).collect()] == [("Desks", 7, 1.0, -2.0)]
    assert [tuple(r) for r in pricing.discount_effects(_lines(spark, rows[-1:])).collect()] == [("Desks", 1, None, None)]


def test_profit_drivers_worked_by_hand(spark):
    rows = [(1, "1/5/2015", "A", 100.0, 10, 0.0, 20.0), (2, "2016-02-05", "A", 180.0, 20, 0.25, 10.0),
            (3, "1/5/2015", "Gone", 5.0, 1, 0.0, 3.0), (4, "1/5/2016", "New", 5.0, 1, 0.0, 4.0), (5, "1/5/2018", "A", 1.0, 1, 0.0, 1.0)]
    # Twice the units: +20. List value 240 against 200: +40. Discounts of 60 against 0: -60. Costs of 170 against 160: -10.
    got = [tuple(r) for r in pricing.profit_change_drivers(_lines(spark, rows)).collect()]
    assert got == [("Desks", 2016, -9.0, 20.0, 40.0, -60.0, -10.0, 1.0)]

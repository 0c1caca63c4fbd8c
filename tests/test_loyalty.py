"""Retention, customer scores, products bought together, and the sales forecast."""
from __future__ import annotations

import numpy as np
import pytest

from helpers import assert_same_rows, tables_dir
from orderlens.operators import baskets, forecast, loyalty
from orderlens.plans import jobs
from orderlens.tables import ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA

CASES = [
    (jobs.customer_retention, loyalty.CUSTOMER_RETENTION_SQL),
    (jobs.customer_rfm, loyalty.CUSTOMER_RFM_SQL),
    (jobs.frequently_bought_together, baskets.FREQUENTLY_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, tables_dir(folder)), sql, tables_dir(folder))


def _lines(spark, rows):
    """Order lines from mappings of column to value; other columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in ORDER_LINE_COLUMNS) for r in rows], ORDER_LINE_SCHEMA)


def _monthly_lines(spark, months):
    sales = [100 + 7 * t + 40 * (t % 12 == 11) + 13 * (t * t % 5) for t in range(months)]
    return sales, _lines(spark, [
        {"sub_category": "Paper", "order_date": f"{t % 12 + 1}/15/{2014 + t // 12}", "sales": float(y)}
        for t, y in enumerate(sales)])


def _least_squares(sales, until, months):
    design = lambda ts: np.array([[t] + [t % 12 == m for m in range(12)] for t in ts], dtype=float)
    fit = np.linalg.lstsq(design(range(until)), np.array(sales[:until], dtype=float), rcond=None)[0]
    return design(months) @ fit


def test_forecast_equals_least_squares(spark):
    sales, lines = _monthly_lines(spark, 40)
    rows = sorted(forecast.sales_forecast(lines).collect(), key=lambda r: r.year_month)
    assert [r.year_month for r in rows][:2] == ["2017-05", "2017-06"] and len(rows) == 12
    np.testing.assert_allclose([r.forecast_sales for r in rows], _least_squares(sales, 40, range(40, 52)))
    error = np.abs(_least_squares(sales, 28, range(28, 40)) - sales[28:]).mean()
    np.testing.assert_allclose([r.backtest_mae for r in rows], error)


@pytest.mark.parametrize("months,forecast_known,error_known", [(23, False, False), (24, True, False), (35, True, False), (36, True, True)])
def test_forecast_needs_two_years(spark, months, forecast_known, error_known):
    row = forecast.sales_forecast(_monthly_lines(spark, months)[1]).first()
    assert (row.forecast_sales is not None, row.backtest_mae is not None) == (forecast_known, error_known)


def test_scores_of_equal_customers_are_equal(spark):
    lines = _lines(spark, [{"customer_name": n, "order_id": n, "order_date": "1/2/2015", "sales": s}
                           for n, s in [("a", 1.0), ("b", 1.0), ("c", 5.0), ("d", float("nan")), ("e", 9.0)]]
                   + [{"customer_name": "f", "order_id": "f", "order_date": "unknown", "sales": 20.0},
                      {"customer_name": None, "order_date": "1/4/2015", "sales": 1.0}])
    rows = {r.customer_name: r for r in loyalty.customer_rfm(lines).collect()}
    # Strictly worse in sales of 6 customers: a 1, b 1, c 3, d 0, e 4, f 5.
    assert [rows[n].m_score for n in "abcdef"] == [1, 1, 3, 1, 4, 5]
    assert [rows[n].r_score for n in "af"] == [1, 1] and [rows[n].recency_days for n in "af"] == [2, None]
    assert {r.f_score for r in rows.values()} == {1}

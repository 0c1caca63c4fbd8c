from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck_rows, tables_dir
from orderlens.operators import profiling
from orderlens.plans import jobs

CASES = [
    (jobs.table_shape, profiling.TABLE_SHAPE_SQL),
    (jobs.missing_values, profiling.MISSING_VALUES_SQL),
    (jobs.duplicate_rows, profiling.DUPLICATE_ROWS_SQL),
    (jobs.date_range, profiling.DATE_RANGE_SQL),
    (jobs.numeric_summary, profiling.NUMERIC_SUMMARY_SQL),
    (jobs.typical_order_line, profiling.TYPICAL_ORDER_LINE_SQL),
    (jobs.histograms, profiling.HISTOGRAMS_SQL),
    (jobs.dimension_values, profiling.DIMENSION_VALUES_SQL),
    (jobs.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (jobs.quality_report, profiling.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, tables_dir(folder)), sql, tables_dir(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_are_present_values_near_exact_rank(spark, folder):
    folder = tables_dir(folder)
    approx = {r["measure"]: r for r in jobs.approx_numeric_summary(spark, folder).collect()}
    exact = {r["measure"]: r for r in jobs.numeric_summary(spark, folder).collect()}
    for measure in profiling.SUMMARY_MEASURES:
        _, rows = duck_rows(
            f"SELECT value FROM ({profiling.SQL_MEASURE_VALUES}) WHERE measure = '{measure}' ORDER BY value",
            folder,
        )
        values = [r[0] for r in rows]
        n = len(values)
        for key in ("n", "mean", "std", "min", "max"):
            assert approx[measure][key] == pytest.approx(exact[measure][key], rel=1e-12)
        for q, key in zip(profiling.QUARTILES, ("p25", "p50", "p75")):
            v = approx[measure][key]
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = q * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_typical_order_line(spark):
    folder = tables_dir("sf0.01")
    row = jobs.approx_typical_order_line(spark, folder).collect()[0]
    exact = jobs.typical_order_line(spark, folder).collect()[0]
    assert row["discount"] == 0.2
    assert abs(row["quantity"] - exact["quantity"]) <= 1
    assert row["sales"] == pytest.approx(exact["sales"], rel=0.05)

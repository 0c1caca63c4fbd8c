from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.operators import breakdowns, customers, profiling
from orderlens.tables import ORDER_LINE_SCHEMA

names = st.sampled_from(["Ada", "Ben", "Cy ", "ADA", None])
cats = st.sampled_from(["Furniture", "Technology", "furniture", None])
money = st.one_of(st.none(), st.just(float("nan")),
                  st.integers(-10_000_000, 10_000_000).map(lambda c: c / 10_000))
dates = st.sampled_from(["1/2/2015", "12/31/2016", "2017-03-04", "2/30/2016", "", None])

line = st.tuples(st.integers(1, 40), st.sampled_from(["O1", "O2", "O3", None]), dates, cats, names,
                 money, money, st.sampled_from([0.0, 0.1, 0.15, 0.2, 0.45, None]))


def _frame(spark, rows):
    full = [(rid, oid, od, od, "Standard", "C", name, "Consumer", "United States", "X", "Y", "1",
             "West", "P", cat, "Sub", "Prod", sales, 1, disc, profit)
            for rid, oid, od, cat, name, sales, profit, disc in rows]
    return spark.createDataFrame(full, ORDER_LINE_SCHEMA)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(line, min_size=1, max_size=40))
def test_breakdowns_reconcile_and_survive_repartitioning(spark, rows):
    df = _frame(spark, rows)
    kpi = breakdowns.kpi_metrics(df).collect()[0]
    by_cat = breakdowns.category_summary(df).agg(F.sum("sales")).collect()[0][0] or 0.0
    null_cat = sum(r[5] for r in rows if r[3] is None and r[5] is not None and not math.isnan(r[5]))
    assert math.isclose(by_cat + null_cat, kpi.total_revenue, abs_tol=1e-6)

    # Money is summed exactly, so these do not depend on partitioning at all.
    again = df.repartition(7)
    for op in (breakdowns.region_category_segment, customers.customer_pareto):
        a = sorted(map(tuple, op(df).collect()), key=str)
        b = sorted(map(tuple, op(again).collect()), key=str)
        assert a == b
    # Moments are doubles: equal up to rounding; quartiles and extremes exactly.
    a = {r.measure: r for r in profiling.numeric_summary(df).collect()}
    b = {r.measure: r for r in profiling.numeric_summary(again).collect()}
    for m in a:
        for key in ("n", "min", "p25", "p50", "p75", "max"):
            assert a[m][key] == b[m][key]
        for key in ("mean", "std"):
            if a[m][key] is None:
                assert b[m][key] is None
            else:
                assert math.isclose(a[m][key], b[m][key], rel_tol=1e-12, abs_tol=1e-12)

    pareto = customers.customer_pareto(df).collect()
    if pareto and any(r.pct_of_revenue is not None for r in pareto):
        last = max(pareto, key=lambda r: r["rank"])
        assert math.isclose(last.cumulative_pct, 100.0, abs_tol=1e-9)

    hist = profiling.histograms(df).groupBy("measure").agg(F.sum("line_count").alias("n")).collect()
    counts = {r.measure: r.n for r in hist}
    n_sales = sum(1 for r in rows if r[5] is not None and not math.isnan(r[5]))
    assert counts.get("sales", 0) == n_sales

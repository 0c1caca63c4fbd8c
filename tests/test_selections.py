from __future__ import annotations

import pytest

from helpers import assert_same_rows, tables_dir
from orderlens.operators import selections
from orderlens.plans import jobs

CASES = [
    (jobs.example_selection, selections.FILTER_SELECTION_SQL),
    (jobs.selection_kpis, selections.SELECTION_KPIS_SQL),
    (jobs.selection_yoy_trend, selections.SELECTION_YOY_TREND_SQL),
    (jobs.selection_summary, selections.SELECTION_SUMMARY_SQL),
    (jobs.selection_category_summary, selections.SELECTION_CATEGORY_SUMMARY_SQL),
    (jobs.selection_region_analysis, selections.SELECTION_REGION_ANALYSIS_SQL),
    (jobs.selection_discount_band_summary, selections.SELECTION_DISCOUNT_BAND_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, tables_dir(folder)), sql, tables_dir(folder))


def test_more_selections_than_one_word(spark):
    """Selections beyond the first 63 use a second mask word and still count exactly."""
    lines = spark.createDataFrame(
        [(1, "A", "1/5/2015", "X", "West", "c1", 10.0, 1.0),
         (2, "B", "2/5/2016", "Y", "East", "c2", 20.0, -2.0),
         (3, "B", "2/5/2016", "Z", "East", "c2", 5.0, 1.0),
         (4, None, "bad", None, None, None, float("nan"), None)],
        "row_id long, order_id string, order_date string, category string, region string, "
        "customer_name string, sales double, profit double",
    )
    rows = []
    for i in range(130):
        years = None if i % 3 == 0 else ([2015] if i % 3 == 1 else [])
        regions = None if i % 2 == 0 else ["East", None, "East"]
        rows.append((1000 + i, f"s{i}", years, None, regions))
    sels = spark.createDataFrame(
        rows, "selection_id long, name string, years array<int>, categories array<string>, "
              "regions array<string>")
    got = {r["selection_id"]: r for r in selections.selection_kpis(lines, sels).collect()}
    assert len(got) == 130
    for i in range(130):
        r = got[1000 + i]
        years = None if i % 3 == 0 else ([2015] if i % 3 == 1 else [])
        regions = None if i % 2 == 0 else ["East"]
        kept = [l for l in lines.collect()
                if (years is None or (l.order_date == "1/5/2015" and 2015 in years)
                    or (l.order_date == "2/5/2016" and 2016 in years))
                and (regions is None or l.region in regions)]
        assert r["total_orders"] == len({l.order_id for l in kept if l.order_id})
        assert r["total_customers"] == len({l.customer_name for l in kept if l.customer_name})
        sales = sum(l.sales for l in kept if l.sales == l.sales)
        assert r["total_revenue"] == pytest.approx(sales)


def test_absent_lists_keep_all_lines(spark):
    folder = tables_dir("sf0.001")
    assert jobs.filter_selection(spark, folder).count() == spark.read.parquet(f"{folder}/order_lines.parquet").count()

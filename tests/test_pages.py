from __future__ import annotations

import pytest

from helpers import tables_dir
from orderlens.plans import jobs, pages


@pytest.mark.parametrize("page", [
    jobs.executive_summary_page, jobs.category_region_page, jobs.discount_impact_page,
    jobs.aggregation_results_page, jobs.predictive_model_page,
], ids=lambda f: f.__name__)
def test_pages_have_the_page_shape_and_unique_cells(spark, page):
    df = page(spark, tables_dir("odd"))
    assert df.columns == pages.PAGE_COLUMNS
    rows = df.collect()
    assert rows
    # Scatter points are per line, and repeated lines are repeated points.
    keys = [(r["section"], r["item"], r["metric"]) for r in rows if r["section"] != "scatter"]
    assert len(keys) == len(set(keys))


def test_executive_page_matches_its_parts(spark):
    folder = tables_dir("sf0.01")
    lines = jobs._lines(spark, folder)
    page = jobs.executive_summary_page(spark, folder)
    kpi = {r["metric"]: r["value"] for r in page.where("section = 'kpi'").collect()}
    from orderlens.operators import breakdowns, selections
    want = breakdowns.kpi_metrics(
        selections.filter_selection(lines, jobs.EXAMPLE_YEARS, None, jobs.EXAMPLE_REGIONS)).collect()[0]
    assert kpi["total_revenue"] == pytest.approx(want["total_revenue"])
    assert kpi["total_orders"] == want["total_orders"]

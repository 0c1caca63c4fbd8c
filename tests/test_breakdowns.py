from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, tables_dir
from orderlens.operators import breakdowns, prepare
from orderlens.plans import jobs

CASES = [
    (jobs.kpi_metrics, breakdowns.KPI_METRICS_SQL),
    (jobs.data_summary, breakdowns.DATA_SUMMARY_SQL),
    (jobs.order_totals, breakdowns.ORDER_TOTALS_SQL),
    (jobs.category_summary, breakdowns.CATEGORY_SUMMARY_SQL),
    (jobs.subcategory_margin, breakdowns.SUBCATEGORY_MARGIN_SQL),
    (jobs.region_analysis, breakdowns.REGION_ANALYSIS_SQL),
    (jobs.segment_analysis, breakdowns.SEGMENT_ANALYSIS_SQL),
    (jobs.shipping_analysis, breakdowns.SHIPPING_ANALYSIS_SQL),
    (jobs.region_category_segment, breakdowns.REGION_CATEGORY_SEGMENT_SQL),
    (jobs.yearly_summary, breakdowns.YEARLY_SUMMARY_SQL),
    (jobs.monthly_summary, breakdowns.MONTHLY_SUMMARY_SQL),
    (jobs.enrich_order_lines, prepare.ENRICH_ORDER_LINES_SQL),
    (jobs.line_margin_nullable, prepare.LINE_MARGIN_NULLABLE_SQL),
    (jobs.discount_bands, prepare.DISCOUNT_BANDS_SQL),
    (jobs.discount_buckets, prepare.DISCOUNT_BUCKETS_SQL),
    (jobs.profit_loss_flag, prepare.PROFIT_LOSS_FLAG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, tables_dir(folder)), sql, tables_dir(folder))


def test_sketch_counts_empty_text(spark):
    lines = spark.createDataFrame([("West", "", "Ann", 1.0, 1.0), ("West", "a", "Ann", 2.0, 1.0)],
                                  "region string, order_id string, customer_name string, sales double, profit double")
    lines = lines.withColumns({"quantity": F.lit(1), "discount": F.lit(0.0)})
    assert breakdowns.approx_region_analysis(lines).select("orders", "customers").first()[:] == (2, 1)

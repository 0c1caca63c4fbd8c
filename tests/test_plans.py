"""Checks of physical plans: pruning, pushdown, no Python evaluation, no single-task sorts."""
from __future__ import annotations

import re

import pytest

from helpers import tables_dir
from orderlens.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    jobs.kpi_metrics, jobs.region_analysis, jobs.region_category_segment, jobs.yoy_trend,
    jobs.monthly_running_total, jobs.discount_band_summary, jobs.discount_profit_points,
    jobs.customer_tiers, jobs.customer_pareto, jobs.customer_concentration, jobs.top_customers,
    jobs.numeric_summary, jobs.histograms, jobs.correlation_matrix, jobs.quality_report,
    jobs.selection_kpis, jobs.selection_yoy_trend, jobs.monthly_report, jobs.yoy_report,
    jobs.score_orders, jobs.what_if_scenarios, jobs.quarantined_extract_lines,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.category_summary(spark, tables_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        names = {field.split(":")[0] for field in schema.split(",")}
        assert names == {"order_id", "category", "sales", "profit"}


def test_selection_filters_reach_the_scan(spark):
    plan = _plan(jobs.filter_selection(spark, tables_dir("sf0.001"), categories=["Furniture"],
                                       regions=["West"]))
    assert "In(category, [Furniture])" in plan or "EqualTo(category,Furniture)" in plan
    assert "In(region, [West])" in plan or "EqualTo(region,West)" in plan


@pytest.mark.parametrize("job", [jobs.customer_tiers, jobs.customer_pareto, jobs.numeric_summary],
                         ids=lambda j: j.__name__)
def test_ranking_uses_range_partitions_not_one_task(spark, job):
    df = job(spark, tables_dir("sf0.01"))
    df.collect()
    plan = _plan(df)
    # The ranked rows were dealt out by range and saved with the number of their range.
    assert any("ExistingRDD" in line and "_range" in line for line in plan.splitlines())
    # Every single-partition exchange sits on a per-range or per-group aggregate,
    # never directly on customer or value rows.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1:i + 3])
            assert "HashAggregate" in below or "ShuffleQueryStage" in below


@pytest.mark.parametrize("job", [jobs.selection_kpis, jobs.selection_yoy_trend, jobs.selection_region_analysis],
                         ids=lambda j: j.__name__)
def test_selections_do_not_shuffle_single_lines(spark, job):
    """Even where Spark takes no table for small, only partial sums and distinct keys move."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(job(spark, tables_dir("sf0.01"))).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_cell = [i for i, line in enumerate(plan) if re.search(r"hashpartitioning\((?=.*region#)(?=.*category#)", line)]
    assert by_cell and all("HashAggregate" in plan[i + 1] for i in by_cell)


@pytest.mark.parametrize("job", [jobs.ranked_breakdowns, jobs.dimension_values, jobs.business_findings,
                                 jobs.category_region_page], ids=lambda j: j.__name__)
def test_lines_are_read_once(spark, job):
    assert _plan(job(spark, tables_dir("sf0.001"))).count("FileScan parquet") == 1

"""Ready-to-run analyses: each takes a session and the folder holding the input
tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read the
tables and compose operators, so every plan starts at a pruned Parquet scan.
Most return lazy DataFrames; jobs that fit the profit model or write files
(exports, parsed extracts) do that work when called and return the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens import storage, tables
from orderlens.operators import (
    baskets,
    breakdowns,
    customers,
    discounts,
    forecast,
    loyalty,
    model,
    prepare,
    pricing,
    profiling,
    rankings,
    reports,
    revisions,
    selections,
    trends,
)
from orderlens.plans import pages
from orderlens.sources import csv_exports, csv_files, extracts


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.order_lines(spark, tables_dir)


# --- per-line preparation -------------------------------------------------

def enrich_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.enrich_order_lines(_lines(spark, tables_dir))


def line_margin_nullable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.line_margin_nullable(_lines(spark, tables_dir))


def discount_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.discount_bands(_lines(spark, tables_dir))


def discount_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.discount_buckets(_lines(spark, tables_dir))


def profit_loss_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.profit_loss_flag(_lines(spark, tables_dir))


# --- KPIs and breakdowns --------------------------------------------------

def kpi_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.kpi_metrics(_lines(spark, tables_dir))


def data_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.data_summary(_lines(spark, tables_dir))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.order_totals(_lines(spark, tables_dir))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.category_summary(_lines(spark, tables_dir))


def subcategory_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.subcategory_margin(_lines(spark, tables_dir))


def region_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.region_analysis(_lines(spark, tables_dir))


def approx_region_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.approx_region_analysis(_lines(spark, tables_dir))


def segment_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.segment_analysis(_lines(spark, tables_dir))


def shipping_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.shipping_analysis(_lines(spark, tables_dir))


def region_category_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.region_category_segment(_lines(spark, tables_dir))


def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.yearly_summary(_lines(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.monthly_summary(_lines(spark, tables_dir))


# --- trends ----------------------------------------------------------------

def yoy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.yoy_trend(_lines(spark, tables_dir))


def monthly_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_category_trend(_lines(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_trend(_lines(spark, tables_dir))


def monthly_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_running_total(_lines(spark, tables_dir))


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.category_share(_lines(spark, tables_dir))


# --- discount impact -------------------------------------------------------

def discount_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discounts.discount_band_summary(_lines(spark, tables_dir))


def discount_profit_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discounts.discount_profit_curve(_lines(spark, tables_dir))


def breakeven_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discounts.breakeven_discount(_lines(spark, tables_dir))


def discount_profit_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discounts.discount_profit_points(_lines(spark, tables_dir))


# --- customers -------------------------------------------------------------

def customer_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_tiers(_lines(spark, tables_dir))


def customer_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_pareto(_lines(spark, tables_dir))


def customer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_concentration(_lines(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.top_customers(_lines(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty.customer_retention(_lines(spark, tables_dir))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty.customer_rfm(_lines(spark, tables_dir))


def frequently_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.frequently_bought_together(_lines(spark, tables_dir))


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.sales_forecast(_lines(spark, tables_dir))


# --- rankings and findings -------------------------------------------------

def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_products(_lines(spark, tables_dir))


def top_bottom_subcategories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_bottom_subcategories(_lines(spark, tables_dir))


def best_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.best_region(_lines(spark, tables_dir))


def best_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.best_segment(_lines(spark, tables_dir))


def ranked_breakdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.ranked_breakdowns(_lines(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.preview_rows(_lines(spark, tables_dir))


def business_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.business_findings(_lines(spark, tables_dir))


def aggregation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.aggregation_stats(_lines(spark, tables_dir))


# --- profiling and data quality -------------------------------------------

def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_shape(_lines(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_values(_lines(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_rows(_lines(spark, tables_dir))


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.date_range(_lines(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.numeric_summary(_lines(spark, tables_dir))


def approx_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_numeric_summary(_lines(spark, tables_dir))


def typical_order_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.typical_order_line(_lines(spark, tables_dir))


def approx_typical_order_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_typical_order_line(_lines(spark, tables_dir))


def histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.histograms(_lines(spark, tables_dir))


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.dimension_values(_lines(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.correlation_matrix(_lines(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.quality_report(_lines(spark, tables_dir))


# --- prices and discounts by product ---------------------------------------

def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.price_outliers(_lines(spark, tables_dir))


def discount_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.discount_effects(_lines(spark, tables_dir))


def profit_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.profit_change_drivers(_lines(spark, tables_dir))


# --- dashboard selections ------------------------------------------------

# The dashboard's example selection: two order years, every category, two regions.
EXAMPLE_YEARS = [2015, 2016]
EXAMPLE_REGIONS = ["West", "East"]


def filter_selection(spark: SparkSession, tables_dir: str, years=None, categories=None,
                     regions=None) -> DataFrame:
    """Lines of one selection; an absent list imposes nothing."""
    return selections.filter_selection(_lines(spark, tables_dir), years, categories, regions)


def example_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the dashboard's example selection."""
    return filter_selection(spark, tables_dir, EXAMPLE_YEARS, None, EXAMPLE_REGIONS)


def selection_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.selection_kpis(_lines(spark, tables_dir), tables.selections(spark, tables_dir))


def selection_yoy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.selection_yoy_trend(
        _lines(spark, tables_dir), tables.selections(spark, tables_dir))


def selection_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.selection_category_summary(
        _lines(spark, tables_dir), tables.selections(spark, tables_dir))


def selection_region_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.selection_region_analysis(
        _lines(spark, tables_dir), tables.selections(spark, tables_dir))


def selection_discount_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.selection_discount_band_summary(
        _lines(spark, tables_dir), tables.selections(spark, tables_dir))


def selection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.selection_summary(
        _lines(spark, tables_dir), tables.selections(spark, tables_dir))


# --- reports and exports --------------------------------------------------

def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_report(_lines(spark, tables_dir))


def segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_report(_lines(spark, tables_dir))


def yoy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yoy_report(_lines(spark, tables_dir))


def export_report_csv(spark: SparkSession, tables_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """The region-category-segment report as numbered CSV lines, also written as one file.

    Without ``output_dir`` the file goes to a new folder of this run under the
    session's shared folder.
    """
    lines = reports.export_report_csv(_lines(spark, tables_dir))
    target = output_dir or storage.new_run_dir(spark, "report_csv")
    reports.write_csv_text(lines, os.path.join(target, "region_category_segment"))
    return lines


def export_aggregation_results(spark: SparkSession, tables_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """Write the region-category-segment and monthly running-total tables as CSV data sets.

    A second run into the same ``output_dir`` replaces the first: its data sets are
    the newest version there, the one that ``csv_files.published_csv`` names. Without
    ``output_dir`` they go to a new folder of this run under the session's
    shared folder. Returns the row count of each written set.
    """
    lines = _lines(spark, tables_dir)
    target = output_dir or storage.new_run_dir(spark, "aggregation_results")
    return csv_files.export_csv_datasets(
        spark,
        {
            "region_category_segment": breakdowns.region_category_segment(lines),
            "monthly": trends.monthly_running_total(lines),
        },
        target,
    )


# --- profit model ---------------------------------------------------------

def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.train_test_split(_lines(spark, tables_dir))


def polynomial_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.polynomial_features(_lines(spark, tables_dir))


def profit_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.profit_model(_lines(spark, tables_dir))


def linear_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.linear_baseline(_lines(spark, tables_dir))


def profit_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.profit_regression(_lines(spark, tables_dir))


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.model_coefficients(_lines(spark, tables_dir))


def coefficient_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.coefficient_effects(_lines(spark, tables_dir))


def score_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.score_orders(_lines(spark, tables_dir), tables.scoring_lines(spark, tables_dir))


def what_if_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.what_if_scenarios(_lines(spark, tables_dir))


# --- export files -----------------------------------------------------------

def load_order_extracts(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Parse the export lines, write the typed order-line table and the quarantine, and
    return the typed table as written.

    Without ``output_dir`` both go to a new folder of this run under the
    session's shared folder, as ``quarantined=false`` and ``quarantined=true``.
    """
    parsed = extracts.parsed_lines(tables.extract_lines(spark, tables_dir))
    return extracts.good_lines(
        extracts.write_parsed(parsed, output_dir or storage.new_run_dir(spark, "order_extracts")))


def current_order_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge all export files into one table of current order lines, write it and return it as written."""
    current = extracts.current_order_lines(
        extracts.load_order_extracts(tables.extract_lines(spark, tables_dir)))
    target = output_dir or storage.new_run_dir(spark, "current_order_lines")
    current.write.parquet(target)
    return spark.read.schema(current.schema).parquet(target)


def load_csv_exports(spark: SparkSession, files_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load export files kept as ``file_id=N`` folders of CSV files; written like ``load_order_extracts``.

    Returns the typed order lines with their ``file_id``.
    """
    parsed = csv_exports.parsed_files(csv_exports.read_files(spark, files_dir))
    written = extracts.write_parsed(parsed, output_dir or storage.new_run_dir(spark, "csv_exports"))
    return extracts.good_lines(written).drop("line_no")


def csv_export_types(spark: SparkSession, files_dir: str) -> DataFrame:
    """Inferred type of every column of every export file in ``files_dir``."""
    return csv_exports.column_types(csv_exports.read_files(spark, files_dir))


def quarantined_extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extracts.quarantined_extract_lines(tables.extract_lines(spark, tables_dir))


def monthly_sales_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.monthly_sales_revisions(
        extracts.load_order_extracts(tables.extract_lines(spark, tables_dir)))


# --- dashboard pages --------------------------------------------------------

def executive_summary_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The executive page for the dashboard's example selection."""
    return pages.executive_summary_page(
        _lines(spark, tables_dir), years=EXAMPLE_YEARS, regions=EXAMPLE_REGIONS)


def category_region_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category and regional page for the dashboard's example selection."""
    return pages.category_region_page(
        _lines(spark, tables_dir), years=EXAMPLE_YEARS, regions=EXAMPLE_REGIONS)


def discount_impact_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The discount page for the dashboard's example selection."""
    return pages.discount_impact_page(
        _lines(spark, tables_dir), years=EXAMPLE_YEARS, regions=EXAMPLE_REGIONS)


def aggregation_results_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.aggregation_results_page(_lines(spark, tables_dir))


def predictive_model_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.predictive_model_page(_lines(spark, tables_dir))

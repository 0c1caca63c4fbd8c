"""Dashboard pages as single tables.

Each page gathers the results it shows into one long table with columns
``(section, item, label, metric, value, text)``: ``section`` names a card,
chart or table on the page, ``item`` orders its rows, ``label`` is the row's
key (a year, a product, a band ...), ``metric`` the measure shown, ``value``
the number and ``text`` its display form. A dashboard, report or notebook
can render any page from this one shape.

Pages filtered by a selection take the same ``years``, ``categories`` and
``regions`` lists as ``filter_selection``. Section rows are aggregates
(bounded by the catalogue or the calendar) except the discount scatter, whose
items are line row ids, so numbering sections never needs a global sort of
lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import money_sum, percent, ratio, to_double
from orderlens.functions.formatting import currency, percent_text, signed_percent_text
from orderlens.operators import (
    breakdowns,
    customers,
    discounts,
    model,
    profiling,
    rankings,
    reports,
    trends,
)
from orderlens.operators.prepare import clean_measures
from orderlens.operators.selections import filter_selection

PAGE_COLUMNS = ["section", "item", "label", "metric", "value", "text"]


def _text(c: Column) -> Column:
    return c.cast("string")


def _shown(metrics: list[tuple[str, Column, Column]]) -> Column:
    """The metrics of a row as an array of (metric, value, text)."""
    return F.array(*[
        F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"),
                 text.cast("string").alias("text"))
        for name, value, text in metrics
    ])


def _section(df: DataFrame, section: str, label: Column, metrics: list[tuple[str, Column, Column]],
             order: list[Column] | None = None, item: Column | None = None) -> DataFrame:
    """Unpivot ``metrics`` (name, value, display text) of each row of a small result."""
    if item is None:
        item = F.row_number().over(Window.orderBy(*(order or [label])))
    return df.select(
        F.lit(section).alias("section"), item.cast("bigint").alias("item"),
        label.cast("string").alias("label"), F.explode(_shown(metrics)).alias("_m"),
    ).select("section", "item", "label", "_m.metric", "_m.value", "_m.text")


def _money(name: str, decimals: int = 0) -> tuple[str, Column, Column]:
    return name, F.col(name), currency(name, decimals)


def _pct(name: str) -> tuple[str, Column, Column]:
    return name, F.col(name), percent_text(name)


def _count(name: str) -> tuple[str, Column, Column]:
    return name, F.col(name), _text(F.col(name))


def _plain(name: str) -> tuple[str, Column, Column]:
    return name, F.col(name), _text(F.col(name))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def executive_summary_page(lines: DataFrame, years=None, categories=None, regions=None) -> DataFrame:
    """KPI cards, yearly growth, top products and key findings for one selection."""
    sel = filter_selection(lines, years, categories, regions)
    kpi = _section(
        breakdowns.kpi_metrics(sel), "kpi", F.lit("all"),
        [_money("total_revenue"), _money("total_profit"), _pct("profit_margin_pct"),
         _count("total_orders"), _count("total_customers"), _money("avg_order_value", 2)],
        item=F.lit(1),
    )
    yoy = _section(
        trends.yoy_trend(sel), "yearly_growth", F.col("year"),
        [_money("revenue"), _money("profit"), _count("orders"), _pct("profit_margin_pct"),
         ("yoy_growth_pct", F.col("yoy_growth_pct"), signed_percent_text("yoy_growth_pct"))],
        item=F.col("year"),
    )
    products = _section(
        rankings.top_products(sel), "top_products", F.col("product_name"),
        [_money("total_profit")], item=F.col("rank"),
    )
    findings = rankings.business_findings(sel).select(
        F.lit("findings").alias("section"),
        F.row_number().over(Window.orderBy("finding", "rank")).cast("bigint").alias("item"),
        F.coalesce(F.col("name"), F.lit("")).alias("label"),
        F.col("finding").alias("metric"),
        F.col("value"),
        _text(F.round("value", 4)).alias("text"),
    )
    return _union([kpi, yoy, products, findings])


def _flag(c: str) -> Column:
    return F.when(F.col(c) < 0, F.lit("Loss")).otherwise(F.lit("Profit"))


def category_region_page(lines: DataFrame, years=None, categories=None, regions=None) -> DataFrame:
    """Category, sub-category, region and segment breakdowns with shares and profit-or-loss flags.

    The lines are read once: each counts towards its category, sub-category, region and
    segment, and these are combined before the shuffle. All later steps work on one row per
    catalogue or region value.
    """
    sel = filter_selection(lines, years, categories, regions)
    section, label = F.col("section"), F.col("label")
    sums = (
        clean_measures(sel)
        .select(
            F.inline(F.array(*[
                F.struct(F.lit(c).alias("section"), F.col(c).alias("label"))
                for c in ("category", "sub_category", "region", "segment")
            ])),
            "sales", "profit", "order_id", "customer_name",
        )
        .where(label.isNotNull())
        .groupBy("section", "label")
        .agg(
            money_sum("sales").alias("_sales"),
            money_sum("profit").alias("_profit"),
            F.count("order_id").alias("line_count"),
            F.count_distinct(F.when(section.isin("region", "segment"), F.col("order_id"))).alias("orders"),
            F.count_distinct(F.when(section == "region", F.col("customer_name"))).alias("customers"),
        )
    )
    measured = sums.select(
        "section", "label", "line_count", "orders", "customers",
        to_double("_sales").alias("sales"),
        to_double("_profit").alias("profit"),
        percent("_profit", "_sales").alias("profit_margin_pct"),
        percent("_sales", F.sum("_sales").over(Window.partitionBy("section"))).alias("share_pct"),
        ratio("_sales", "orders").alias("avg_order_value"),
    )
    # Categories are listed by sales, segments by name, the others by margin.
    key = F.when(section == "category", F.col("sales")).when(section != "segment", F.col("profit_margin_pct"))
    totals = [_money("sales"), _money("profit")]
    margin, flag = _pct("profit_margin_pct"), ("flag", F.lit(None), _flag("profit_margin_pct"))
    shown = (
        F.when(section == "category", _shown([*totals, _count("line_count"), margin, _pct("share_pct"), flag]))
        .when(section == "sub_category", _shown([*totals, margin, flag]))
        .when(section == "region", _shown([*totals, _count("orders"), _count("customers"), margin, flag]))
        .otherwise(_shown([*totals, _count("orders"), _money("avg_order_value", 2), margin]))
    )
    item = F.row_number().over(Window.partitionBy("section").orderBy(key.asc_nulls_last(), label))
    return measured.select("section", item.cast("bigint").alias("item"), "label", F.inline(shown))


def discount_impact_page(lines: DataFrame, years=None, categories=None, regions=None) -> DataFrame:
    """Band summary, breakeven, scatter points, shipping, correlations and customer concentration."""
    sel = filter_selection(lines, years, categories, regions)
    bands = _section(
        discounts.discount_band_summary(sel), "discount_bands", F.col("discount_band"),
        [_pct("avg_margin"), _money("total_profit"), _count("line_count")],
        item=F.col("band_order"),
    )
    breakeven = _section(
        discounts.breakeven_discount(sel), "breakeven", F.lit("breakeven_discount"),
        [("breakeven_discount", F.col("breakeven_discount"),
          F.coalesce(percent_text(F.col("breakeven_discount") * 100, 0), F.lit("none")))],
        item=F.lit(1),
    )
    points = _section(
        discounts.discount_profit_points(sel), "scatter", F.col("category"),
        [_plain("discount"), _money("profit", 2)], item=F.col("row_id"),
    )
    shipping = _section(
        breakdowns.shipping_analysis(sel), "shipping", F.col("ship_mode"),
        [_money("sales"), _money("profit"), _count("line_count"),
         ("avg_days_to_ship", F.col("avg_days_to_ship"), F.format_number("avg_days_to_ship", 1)),
         _pct("profit_margin_pct")],
        order=[F.col("profit_margin_pct").asc_nulls_last(), F.col("ship_mode")],
    )
    corr_cols = profiling.SUMMARY_MEASURES
    correlations = _section(
        profiling.correlation_matrix(sel), "correlations", F.col("variable"),
        [(c, F.col(c), F.format_number(c, 2)) for c in corr_cols],
        item=F.array_position(F.array(*[F.lit(c) for c in corr_cols]), F.col("variable")),
    )
    concentration = _section(
        customers.customer_concentration(sel), "customer_concentration", F.col("tier"),
        [_count("customers"), _money("revenue"), _pct("revenue_share")],
        order=[F.col("tier").desc()],
    )
    top = _section(
        customers.top_customers(sel), "top_customers", F.col("customer_name"),
        [_money("sales")], item=F.col("rank"),
    )
    return _union([bands, breakeven, points, shipping, correlations, concentration, top])


def aggregation_results_page(lines: DataFrame) -> DataFrame:
    """Region-category-segment table, monthly running totals, their statistics and the CSV download."""
    rcs = breakdowns.region_category_segment(lines)
    table = _section(
        rcs, "region_category_segment",
        F.concat_ws(" / ", "region", "category", "segment"),
        [_money("total_sales", 2), _money("total_profit", 2), _pct("avg_profit_margin_pct"),
         _count("order_count")],
        order=[F.col("region"), F.col("category"), F.col("segment")],
    )
    monthly = _section(
        trends.monthly_running_total(lines), "monthly", F.col("year_month"),
        [_money("monthly_sales"), _money("monthly_profit"), _money("running_total_sales")],
        order=[F.col("year_month")],
    )
    stats = _section(
        rankings.aggregation_stats(lines), "statistics", F.lit("all"),
        [_count("result_rows"), _count("regions"), _count("category_segment_combinations"),
         _count("months")],
        item=F.lit(1),
    )
    download = reports.export_report_csv(lines).select(
        F.lit("csv_download").alias("section"), F.col("line_no").alias("item"),
        F.lit("region_category_segment.csv").alias("label"), F.lit("line").alias("metric"),
        F.lit(None).cast("double").alias("value"), F.col("text"),
    )
    return _union([table, monthly, stats, download])


def predictive_model_page(lines: DataFrame, scenario: DataFrame | None = None) -> DataFrame:
    """Fit the profit model, show its accuracy and coefficients, and price one hypothetical line.

    ``scenario`` is a one-row ``(sales, discount, quantity)`` table; by default
    the typical order line (median sales and quantity, 20% discount).
    """
    fitted_models = model.fit_models(lines)
    fitted = fitted_models[0]
    metrics = _section(
        model.profit_regression(lines, fitted_models), "accuracy", F.lit("test"),
        [("r2", F.col("r2"), F.format_number("r2", 3)), _money("mae", 2),
         ("r2_linear", F.col("r2_linear"), F.format_number("r2_linear", 3)),
         _count("n_features"), _count("n_train"), _count("n_test")],
        item=F.lit(1),
    )
    coefficients = _section(
        model.coefficient_effects(lines, fitted).withColumn(
            "_rank", F.row_number().over(Window.orderBy(F.abs("coefficient").desc(), "feature"))),
        "coefficients", F.col("feature"),
        [("coefficient", F.col("coefficient"), F.format_number("coefficient", 5)),
         ("direction", F.lit(None), F.col("direction"))],
        item=F.col("_rank"),
    )
    chosen = scenario if scenario is not None else profiling.typical_order_line(lines)
    priced = model.score(chosen, fitted)
    prediction = _section(
        priced, "prediction", F.lit("scenario"),
        [_plain("sales"), _plain("discount"), _plain("quantity"), _money("predicted_profit", 2),
         _pct("predicted_margin_pct"), ("verdict", F.lit(None), F.col("verdict"))],
        item=F.lit(1),
    )
    return _union([metrics, coefficients, prediction])

"""Small hand-checkable cases: a ten-line order table and edge cases."""
from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators import (
    breakdowns, customers, model, prepare, profiling, rankings, selections,
)
from orderlens.tables import ORDER_LINE_SCHEMA

# Made-up order lines for the test: multi-line orders, one repeated line (row 8), zero
# sales, band edges, rounding ties, and ties between customers and between products.
TEN = [
    ("O1", "1/10/2014", "1/14/2014", "Standard", "Ada", "Consumer", "West", "Technology", "Phones", "Phone A", 200.0, 2, 0.0, 50.0),
    ("O1", "1/10/2014", "1/14/2014", "Standard", "Ada", "Consumer", "West", "Office Supplies", "Paper", "Paper B", 100.0, 5, 0.1, 40.0),
    ("O2", "1/31/2014", "2/2/2014", "Express", "Ben", "Corporate", "East", "Furniture", "Tables", "Table C", 400.0, 1, 0.3, -80.0),
    ("O3", "12/31/2014", "1/3/2015", "Standard", "Cy", "Home Office", "South", "Office Supplies", "Labels", "Label D", 50.0, 3, 0.15, 20.0),
    ("O4", "3/5/2015", "3/5/2015", "Express", "Ada", "Consumer", "East", "Technology", "Phones", "Phone A", 300.0, 3, 0.2, 30.0),
    ("O5", "3/20/2015", "3/25/2015", "Standard", "Dee", "Corporate", "Central", "Furniture", "Bookcases", "Shelf E", 500.0, 4, 0.45, -150.0),
    ("O5", "3/20/2015", "3/25/2015", "Standard", "Dee", "Corporate", "Central", "Furniture", "Tables", "Table C", 100.0, 1, 0.25, -10.0),
    ("O6", "7/1/2017", "7/3/2017", "Express", "Eli", "Home Office", "West", "Office Supplies", "Paper", "Paper B", 50.0, 2, 0.0, 20.0),
    ("O6", "7/1/2017", "7/3/2017", "Express", "Eli", "Home Office", "West", "Office Supplies", "Paper", "Paper B", 50.0, 2, 0.0, 20.0),
    ("O7", "11/11/2017", "11/15/2017", "Standard", "Ben", "Corporate", "East", "Office Supplies", "Labels", "Label D", 0.0, 1, 0.8, -5.0),
]


def _table(spark, rows):
    full = []
    for i, r in enumerate(rows):
        (oid, od, sd, mode, name, seg, region, cat, sub, prod, sales, qty, disc, profit) = r
        row_id = 8 if i == 8 else i + 1
        full.append((row_id, oid, od, sd, mode, f"C-{name}", name, seg, "United States", "X", "Y",
                     "00001", region, f"P-{prod}", cat, sub, prod, sales, qty, disc, profit))
    return spark.createDataFrame(full, ORDER_LINE_SCHEMA)


@pytest.fixture(scope="module")
def ten(spark):
    return _table(spark, TEN)


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_kpis(ten):
    r = breakdowns.kpi_metrics(ten).collect()[0]
    assert (r.total_revenue, r.total_profit, r.total_orders, r.total_customers) == (1750, -65, 7, 5)
    assert r.profit_margin_pct == pytest.approx(-3.7143, abs=1e-4)
    assert r.avg_order_value == 250


def test_breakdowns(ten):
    cat = _by(breakdowns.category_summary(ten), "category")
    assert [cat[c]["sales"] for c in ("Furniture", "Office Supplies", "Technology")] == [1000, 250, 500]
    assert [cat[c]["line_count"] for c in ("Furniture", "Office Supplies", "Technology")] == [3, 5, 2]
    assert [cat[c]["profit_margin_pct"] for c in ("Furniture", "Office Supplies", "Technology")] == [-24, 38, 16]
    sub = _by(breakdowns.subcategory_margin(ten), "sub_category")
    assert {k: v["profit_margin_pct"] for k, v in sub.items()} == {
        "Bookcases": -30, "Tables": -18, "Phones": 16, "Labels": 30, "Paper": 40}
    reg = _by(breakdowns.region_analysis(ten), "region")
    assert (reg["East"]["orders"], reg["East"]["customers"]) == (3, 2)
    assert reg["East"]["profit_margin_pct"] == pytest.approx(-7.8571, abs=1e-4)
    assert reg["Central"]["profit_margin_pct"] == pytest.approx(-26.6667, abs=1e-4)
    seg = _by(breakdowns.segment_analysis(ten), "segment")
    assert seg["Corporate"]["avg_order_value"] == pytest.approx(333.3333, abs=1e-4)
    assert (seg["Consumer"]["orders"], seg["Home Office"]["avg_order_value"]) == (2, 75)
    ship = _by(breakdowns.shipping_analysis(ten), "ship_mode")
    assert (ship["Express"]["line_count"], ship["Express"]["avg_days_to_ship"]) == (4, 1.5)
    assert ship["Standard"]["avg_days_to_ship"] == pytest.approx(4.1667, abs=1e-4)
    assert ship["Standard"]["profit_margin_pct"] == pytest.approx(-5.7895, abs=1e-4)
    rcs = breakdowns.region_category_segment(ten).collect()
    assert len(rcs) == 8
    central = [r for r in rcs if r.region == "Central"][0]
    assert central.avg_profit_margin_pct == -20
    east_office = [r for r in rcs if r.region == "East" and r.category == "Office Supplies"][0]
    assert east_office.avg_profit_margin_pct is None


def test_correlations_and_typical_line(ten):
    corr = _by(profiling.correlation_matrix(ten), "variable")
    assert corr["sales"]["profit"] == pytest.approx(-0.7407, abs=1e-4)
    assert corr["discount"]["profit"] == pytest.approx(-0.5035, abs=1e-4)
    assert corr["profit"]["discount"] == corr["discount"]["profit"]
    r = profiling.typical_order_line(ten).collect()[0]
    assert (r.sales, r.quantity, r.discount) == (100, 2, 0.2)


def test_quality_and_summary(ten):
    assert tuple(profiling.table_shape(ten).collect()[0]) == (10, 27)
    assert profiling.missing_values(ten).count() == 0
    assert profiling.duplicate_rows(ten).collect()[0][0] == 1
    assert [str(d) for d in profiling.date_range(ten).collect()[0]] == ["2014-01-10", "2017-11-11"]
    s = _by(profiling.numeric_summary(ten), "measure")["sales"]
    assert (s["n"], s["mean"], s["min"], s["p25"], s["p50"], s["p75"], s["max"]) == (10, 175, 0, 50, 100, 275, 500)
    assert s["std"] == pytest.approx(170.3754, abs=1e-4)
    stats = rankings.aggregation_stats(ten).collect()[0]
    assert tuple(stats) == (8, 4, 9, 5)


def test_customers_and_rankings(ten):
    pareto = _by(customers.customer_pareto(ten), "customer_name")
    assert [pareto[n]["rank"] for n in ("Ada", "Dee", "Ben", "Eli", "Cy")] == [1, 2, 3, 4, 5]
    assert [round(pareto[n]["cumulative_pct"], 4) for n in ("Ada", "Dee", "Ben", "Eli", "Cy")] == [
        34.2857, 68.5714, 91.4286, 97.1429, 100.0]
    tiers = _by(customers.customer_tiers(ten), "customer_name")
    assert [n for n, r in tiers.items() if r["tier"] == "Top 20%"] == ["Ada"]
    assert [r.customer_name for r in customers.top_customers(ten).collect()] == ["Ada"]
    top = [(r.product_name, r.total_profit) for r in rankings.top_products(ten).orderBy("rank").collect()]
    assert top == [("Paper B", 80), ("Phone A", 80), ("Label D", 15), ("Table C", -90), ("Shelf E", -150)]
    tb = rankings.top_bottom_subcategories(ten).orderBy("side", "rank").collect()
    assert [r.sub_category for r in tb if r.side == "top"] == ["Paper", "Labels", "Phones"]
    assert [r.sub_category for r in tb if r.side == "bottom"] == ["Bookcases", "Tables", "Phones"]
    assert tuple(rankings.best_region(ten).collect()[0]) == ("South", 40)
    seg = rankings.best_segment(ten).collect()[0]
    assert seg.segment == "Corporate" and seg.avg_order_value == pytest.approx(333.3333, abs=1e-4)


def test_band_edges_and_bucket_ties(spark):
    values = [-0.001, 0.0, 0.099, 0.0995, 0.1, 0.2, 0.3, 1.0, 1.01, None, float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_id long, discount double")
    got = [r.band_order for r in prepare.discount_bands(df).orderBy("row_id").collect()]
    assert got == [None, 1, 1, 2, 2, 3, 4, 4, None, None, None]
    ties = spark.createDataFrame([(i, v) for i, v in enumerate([0.05, 0.15, 0.25, 0.35, 0.45, -0.05])],
                                 "row_id long, discount double")
    assert [r.discount_bucket for r in prepare.discount_buckets(ties).orderBy("row_id").collect()] == [
        0.0, 0.2, 0.2, 0.4, 0.4, 0.0]


@pytest.mark.parametrize("n,top", [(1, 1), (4, 1), (10, 2), (793, 158)])
def test_tier_size(spark, n, top):
    df = spark.createDataFrame([(i, f"c{i:04d}", float(i % 7)) for i in range(n)],
                               "row_id long, customer_name string, sales double")
    assert customers.customer_tiers(df).where("tier = 'Top 20%'").count() == top


def test_empty_selection(ten):
    empty = selections.filter_selection(ten, years=[], regions=["West"])
    assert empty.count() == 0
    r = breakdowns.kpi_metrics(empty).collect()[0]
    assert (r.total_revenue, r.total_profit, r.profit_margin_pct, r.avg_order_value) == (0, 0, None, None)
    with pytest.raises(model.EmptySplitError):
        model.fit_profit_model(empty)


def test_constant_discount(ten):
    flat = ten.withColumn("discount", F.lit(0.2))
    corr = _by(profiling.correlation_matrix(flat), "variable")
    assert corr["discount"]["profit"] is None and corr["discount"]["discount"] is None
    assert corr["sales"]["sales"] == 1.0
    bins = profiling.histograms(flat).where("measure = 'discount' AND line_count > 0").collect()
    assert len(bins) == 1 and bins[0].line_count == 10


def test_strict_enrichment_rejects_bad_dates(spark, ten):
    assert prepare.enrich_order_lines(ten, strict=True).count() == 10
    bad = ten.withColumn("order_date", F.when(F.col("row_id") == 3, F.lit("2/30/2016")).otherwise(F.col("order_date")))
    with pytest.raises(prepare.InvalidDateError):
        prepare.enrich_order_lines(bad, strict=True)
    assert prepare.enrich_order_lines(bad).where("order_date IS NULL").count() == 1


def test_ranked_bars_and_estimated_counts(ten):
    bars = {}
    for r in sorted(rankings.ranked_breakdowns(ten).collect(), key=lambda r: (r.breakdown, r["rank"])):
        bars.setdefault(r.breakdown, []).append((r.name, round(r.value, 2)))
    assert bars == {
        "category": [("Office Supplies", 250), ("Technology", 500), ("Furniture", 1000)],
        "region": [("Central", -26.67), ("East", -7.86), ("West", 32.5), ("South", 40)],
        "ship_mode": [("Standard", -5.79), ("Express", -1.25)],
    }
    east = _by(breakdowns.approx_region_analysis(ten), "region")["East"]
    assert (east["sales"], east["profit"]) == (700, -55)
    assert [v for k, v in east.items() if k.endswith(("orders", "customers"))] == [3, 2]


def test_order_totals_shares_and_flags(ten):
    totals = {r.order_id: r.order_sales for r in breakdowns.order_totals(ten).collect()}
    assert totals == {"O1": 300, "O2": 400, "O3": 50, "O4": 300, "O5": 600, "O6": 100, "O7": 0}
    margins = [r.line_margin_pct for r in prepare.line_margin_nullable(ten).orderBy("row_id").collect()]
    assert margins == [25, 40, -20, 40, 10, -30, -10, 40, 40, None]


def test_business_findings(ten):
    rows = {(r.finding, r["rank"]): (r.name, r.value) for r in rankings.business_findings(ten).collect()}
    value = {k: v for k, (_, v) in rows.items()}
    assert {k: n for k, (n, _) in rows.items()} == {
        ("top_subcategory", 1): "Paper", ("top_subcategory", 2): "Labels", ("top_subcategory", 3): "Phones",
        ("bottom_subcategory", 1): "Bookcases", ("bottom_subcategory", 2): "Tables", ("bottom_subcategory", 3): "Phones",
        ("best_region", 1): "South", ("best_segment", 1): "Corporate", ("breakeven_discount", 1): None}
    assert value["top_subcategory", 1] == 40 and value["bottom_subcategory", 1] == -30
    assert value["best_region", 1] == 40 and value["best_segment", 1] == pytest.approx(333.3333, abs=1e-4)
    assert value["breakeven_discount", 1] == 0.3
    assert [tuple(r) for r in rankings.business_findings(ten.limit(0)).collect()] == [("breakeven_discount", 1, None, None)]


def test_duplicates_of_odd_values(ten):
    """Null equals null, NaN equals NaN and zero equals negative zero; a value in another column is another row."""
    odd = ten.where("row_id = 1").drop("sales", "customer_name", "segment")
    copies = [("NaN", None, "x"), ("NaN", None, "x"), ("0.0", "x", None), ("-0.0", "x", None), ("0.0", None, "x"), ("0.0", "x ", None)]
    rows = odd.join(ten.sparkSession.createDataFrame(copies, "s string, customer_name string, segment string")).withColumn(
        "sales", F.col("s").cast("double"))
    assert profiling.duplicate_rows(rows).collect()[0][0] == 2
    assert profiling.duplicate_rows(rows.limit(0)).collect()[0][0] == 0

"""Forecast monthly sales from trend and season.

The model of a sub-category is a straight line plus one constant per calendar month, fitted
by least squares. Its slope is that of sales against time after both have lost their
calendar-month means, and each constant follows from those means, so the fit takes windows over
the monthly table only: a few rows per sub-category and month, however many order lines there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import money_sum, parse_date, to_double
from orderlens.operators.loyalty import month_number, month_text
from orderlens.operators.prepare import clean_measures

HORIZON = 12
LEAST_MONTHS = 24


def _with_model(months: DataFrame, last: Column, name: str) -> DataFrame:
    """Add the model's value for every month, fitted on the months up to ``last``.

    Null where fewer than ``LEAST_MONTHS`` months are there to fit.
    """
    known = F.col("month") <= last
    season = Window.partitionBy("sub_category", F.col("month") % 12)
    series = Window.partitionBy("sub_category")
    time, sales = F.col("month") - F.col("_time"), F.col("sales") - F.col("_level")
    slope = F.try_divide(F.sum(F.when(known, time * sales)).over(series), F.sum(F.when(known, time * time)).over(series))
    return (
        months.withColumns({"_time": F.avg(F.when(known, F.col("month"))).over(season),
                            "_level": F.avg(F.when(known, F.col("sales"))).over(season)})
        .withColumns({"_slope": slope, "_fitted": F.sum(known.cast("int")).over(series)})
        .withColumn(name, F.when(F.col("_fitted") >= LEAST_MONTHS, F.col("_level") + F.col("_slope") * time))
        .drop("_time", "_level", "_slope", "_fitted")
    )


def sales_forecast(lines: DataFrame) -> DataFrame:
    """Sales of every sub-category in the twelve months after the last, and the method's past error.

    Lines without a valid order date are left out, and months without sales count as 0. The
    error is the mean absolute one over the last twelve known months, forecast without them.
    """
    monthly = (
        clean_measures(lines)
        .select("sub_category", "sales", month_number(parse_date("order_date")).alias("month"))
        .where("month IS NOT NULL")
        .groupBy("sub_category", "month")
        .agg(money_sum("sales").alias("_sales"))
    )
    everything = Window.partitionBy()  # one row per sub-category and month
    monthly = monthly.withColumns({"_first": F.min("month").over(everything), "_last": F.max("month").over(everything)})
    known = F.map_from_entries(F.collect_list(F.struct("month", to_double("_sales").alias("sales"))))
    months = (
        monthly.where("sub_category IS NOT NULL")
        .groupBy("sub_category", "_first", "_last").agg(known.alias("_known"))
        .select("sub_category", "_last", "_known", F.explode(F.sequence("_first", F.col("_last") + HORIZON)).alias("month"))
        .withColumn("sales", F.when(F.col("month") <= F.col("_last"), F.coalesce(F.try_element_at("_known", "month"), F.lit(0.0))))
        .drop("_known")
    )
    fitted = _with_model(_with_model(months, F.col("_last"), "forecast_sales"), F.col("_last") - HORIZON, "_past")
    tested = (F.col("month") > F.col("_last") - HORIZON) & (F.col("month") <= F.col("_last"))
    error = F.avg(F.when(tested, F.abs(F.col("sales") - F.col("_past")))).over(Window.partitionBy("sub_category"))
    return fitted.withColumn("backtest_mae", error).where(F.col("month") > F.col("_last")).select(
        "sub_category", month_text("month").alias("year_month"), "forecast_sales", "backtest_mae")

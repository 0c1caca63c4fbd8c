"""Column expressions shared by every operator.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.

Money is summed as ``decimal(18, 4)``: a sum of doubles depends on the order
in which partitions are merged, while a decimal sum does not, and the source
keeps money at no more than four decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE = 4
MONEY_TYPE = f"decimal(18,{MONEY_SCALE})"
MONEY_SUM_TYPE = f"decimal(28,{MONEY_SCALE})"

# Accepted text forms of a date: month/day/year with one- or two-digit month
# and day, and ISO year-month-day.
SLASH_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Text date in ``M/d/yyyy`` or ``yyyy-MM-dd`` form to a date.

    Anything else, including impossible calendar dates such as ``2/30/2016``,
    becomes null instead of failing the job.
    """
    c = col(c)
    return (
        F.when(c.rlike(SLASH_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))
        .when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null so that aggregates skip it the same way as a null."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY_TYPE)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column; 0 when the group has no values."""
    return F.coalesce(F.sum(money(c)), F.lit(0).cast(MONEY_SUM_TYPE))


def to_double(c: str | Column) -> Column:
    return col(c).cast("double")


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """``100 * numerator / denominator`` in double; null when the denominator is 0 or null."""
    return F.try_divide(F.lit(100.0) * to_double(numerator), to_double(denominator))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    return F.try_divide(to_double(numerator), to_double(denominator))


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Round a decimal with halves away from zero, exactly."""
    return F.round(col(c), digits)


def line_margin(sales: str | Column = "sales", profit: str | Column = "profit") -> Column:
    """Line margin in percent, null where it is undefined (sales 0 or a missing input)."""
    return percent(profit, sales)


def line_margin_filled(sales: str | Column = "sales", profit: str | Column = "profit") -> Column:
    """Line margin in percent, 0 where it is undefined."""
    return F.coalesce(line_margin(sales, profit), F.lit(0.0))

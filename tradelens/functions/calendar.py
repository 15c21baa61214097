"""Declaration year and month handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_year(year_raw: Column | str) -> Column:
    """Two-digit years are years of this century: 24 means 2024, 99 means 2099."""
    y = F.col(year_raw) if isinstance(year_raw, str) else year_raw
    return F.when(y < 100, y + 2000).otherwise(y).cast("int")


def period_key(year: Column | str, month: Column | str) -> Column:
    """'YYYY-MM' with the month zero-padded but not range-checked; null if either is null."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%d-%02d", y, m))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0 (year × 12 + month), so calendar arithmetic is integer arithmetic."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m


def month_place(year: Column, month: Column) -> Column:
    """Twice the month's number, so that declared months 0 and 13 fall between the months around them.

    Places order months by year and then month: month 13 of 2024 comes before January 2025.
    """
    within = F.greatest(F.least(month, F.lit(12)), F.lit(1))
    return 2 * (year * 12 + within) + F.signum(month.cast("int") - within).cast("int")

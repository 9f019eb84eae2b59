"""Calendar arithmetic as column expressions and small exact helpers."""

from __future__ import annotations

import calendar as _cal
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_in_year(year: Column) -> Column:
    """365 or 366 for a year column (proleptic Gregorian)."""
    return F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)), F.make_date(year, F.lit(1), F.lit(1)))


def days_in_month(year: Column, month: Column) -> Column:
    """Number of days of a (year, month)."""
    first = F.make_date(year, month, F.lit(1))
    return F.dayofmonth(F.last_day(first))


def period_days(first_year: int, last_year: int) -> int:
    """Calendar days from 1 January of first_year to 31 December of last_year."""
    return (date(last_year, 12, 31) - date(first_year, 1, 1)).days + 1


def month_days_over_years(first_year: int, last_year: int, month: int) -> int:
    """Days of one calendar month summed over the years, leap days included."""
    return sum(_cal.monthrange(y, month)[1] for y in range(first_year, last_year + 1))


def month_days_column(month: Column, first_year: int, last_year: int) -> Column:
    """Per-month day totals over a year range, as a literal lookup on a month column."""
    out = None
    for m in range(1, 13):
        n = F.lit(month_days_over_years(first_year, last_year, m))
        out = F.when(month == m, n) if out is None else out.when(month == m, n)
    return out


def year_range_filter(date_col: Column, first_year: int | None, last_year: int | None) -> Column:
    """A plain date-range predicate, which Parquet can push down (unlike year(date))."""
    cond = date_col.isNotNull()
    if first_year is not None:
        cond = cond & (date_col >= F.lit(date(first_year, 1, 1)))
    if last_year is not None:
        cond = cond & (date_col <= F.lit(date(last_year, 12, 31)))
    return cond

"""Date arithmetic. Ages and tenures count calendar boundaries crossed, not full periods."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import add_months, lit, month, quarter, year

from carestrata.domain import RECENT_DAYS


def recent_window_start(as_of: date, days: int = RECENT_DAYS) -> date:
    """Return the inclusive start date of the lookback window."""
    return as_of - timedelta(days=days)


def calendar_year_diff(start: Column, end: Column) -> Column:
    """Return the difference in calendar years: December 31 to January 1 is 1."""
    return (year(end) - year(start)).cast("long")


def month_index(date_col: Column) -> Column:
    """Return the number of months since year 0, so consecutive months differ by 1."""
    return year(date_col) * 12 + month(date_col) - 1


def month_index_to_date(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return add_months(lit(date(2000, 1, 1)), index - 2000 * 12)


def calendar_month_diff(start: Column, end: Column) -> Column:
    """Return the signed difference in calendar months: January 31 to February 1 is 1."""
    return (month_index(end) - month_index(start)).cast("long")


def calendar_parts(date_col: Column, prefix: str) -> list[Column]:
    """Return the columns ``<prefix>_year``, ``<prefix>_month`` and ``<prefix>_quarter``."""
    parts = {"year": year, "month": month, "quarter": quarter}
    return [
        fn(date_col).cast("long").alias(f"{prefix}_{name}")
        for name, fn in parts.items()
    ]

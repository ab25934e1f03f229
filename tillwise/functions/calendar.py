"""Date helpers and calendar dimension attributes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    explode,
    format_string,
    lit,
    quarter,
    sequence,
    weekday,
)

from tillwise.functions.columns import ColumnOrName

# The months of each retail season.
FESTIVE_MONTHS = (10, 11)
SUMMER_MONTHS = (4, 5, 6)
BACK_TO_SCHOOL_MONTHS = (6, 7)

_SATURDAY = 5


def date_literal(day: date | None) -> Column:
    """Return a date literal, or null if ``day`` is None (e.g. the last date of an empty table)."""
    return lit(day and str(day)).cast("date")


def days_before(day: date | None, num_days: int) -> date | None:
    """Return the date ``num_days`` before ``day``, or None if ``day`` is None."""
    return day and day - timedelta(num_days)


def to_month_starts(dates: Iterable[date | None]) -> set[date | None]:
    """Truncate dates to the first of the month and return the distinct values, preserving None."""
    return {day and day.replace(day=1) for day in dates}


def explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive."""
    return explode(sequence(start, end))


def month_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Format a year and month as a sortable string, such as ``2024-03``."""
    return format_string("%d-%02d", year, month)


def calendar_attributes(date_col: ColumnOrName) -> list[Column]:
    """Derive the non-key columns of ``dim_date`` from a date column."""
    month = F.month(date_col)
    return [
        dayofmonth(date_col).alias("day"),
        month.alias("month"),
        date_format(date_col, "MMMM").alias("month_name"),
        quarter(date_col).alias("quarter"),
        F.year(date_col).alias("year"),
        date_format(date_col, "EEEE").alias("day_of_week"),
        (weekday(date_col) >= _SATURDAY).cast("int").alias("is_weekend"),
        month.isin(*FESTIVE_MONTHS).cast("int").alias("is_festive_season"),
        month.isin(*SUMMER_MONTHS).cast("int").alias("is_summer"),
        month.isin(*BACK_TO_SCHOOL_MONTHS).cast("int").alias("is_back_to_school"),
    ]

"""Reporting periods and fiscal labels. Weeks are ISO weeks, and a fiscal period is a calendar month."""

import calendar
from collections.abc import Collection
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import date_add, expr, trunc

from orderlens.functions.numeric import ColumnOrName, as_column


class Period(NamedTuple):
    """An inclusive date range from ``start`` to ``end``. The range is open-ended if ``end`` is None."""

    start: date
    end: date | None = None

    def holds(self, date_col: ColumnOrName) -> Column:
        """Build a range predicate on the untransformed column, so Spark can push it down to the Parquet scan."""
        date_col = as_column(date_col)
        return (
            date_col >= self.start
            if self.end is None
            else date_col.between(self.start, self.end)
        )


def covering_period(periods: Collection[Period | None]) -> Period | None:
    """Return the shortest period that covers all ``periods``. None means all dates, including nulls."""
    if None in periods:
        return None
    starts, ends = zip(*periods, strict=True)
    return Period(min(starts), None if None in ends else max(ends))


def week_start_date(day: date) -> date:
    return day - timedelta(days=day.weekday())


def months_before(day: date, months: int) -> date:
    """Subtract ``months`` from a date, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(
        year,
        month_index + 1,
        min(day.day, calendar.monthrange(year, month_index + 1)[1]),
    )


def this_month(as_of: date) -> Period:
    return Period(
        as_of.replace(day=1),
        as_of.replace(day=calendar.monthrange(as_of.year, as_of.month)[1]),
    )


def last_month(as_of: date) -> Period:
    return this_month(months_before(as_of, 1))


def this_year(as_of: date) -> Period:
    return Period(date(as_of.year, 1, 1), date(as_of.year, 12, 31))


def rolling_quarter(as_of: date, until: date | None = None) -> Period:
    """Return the period starting three months before ``as_of``. Includes future dates unless ``until`` is set."""
    return Period(months_before(as_of, 3), until)


def recent_days(as_of: date, days: int, until: date | None = None) -> Period:
    """Return the period starting ``days`` days before ``as_of``. Includes future dates unless ``until`` is set."""
    return Period(as_of - timedelta(days=days), until)


def weeks_ending(as_of: date, weeks: int) -> Period:
    """Return the last ``weeks`` full weeks, including the week of ``as_of``."""
    monday = week_start_date(as_of)
    return Period(monday - timedelta(weeks=weeks - 1), monday + timedelta(days=6))


def weeks_after(as_of: date, weeks: int) -> Period:
    """Return the ``weeks`` full weeks after the week of ``as_of``."""
    monday = week_start_date(as_of)
    return Period(monday + timedelta(weeks=1), monday + timedelta(weeks=weeks, days=6))


def trunc_to_week(date_col: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def trunc_to_month(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def add_days(date_col: ColumnOrName, days: ColumnOrName) -> Column:
    """Add a possibly fractional number of days, truncated toward zero."""
    return date_add(date_col, as_column(days).try_cast("int"))


_ISO_YEAR = "extract(YEAROFWEEK FROM {day})"

# Week labels use the ISO year and month labels the calendar year. The examples are for Sunday, 2023-01-01.
_LABELS = {
    "cal_year": "year({day})",  # 2023
    "cal_month": "month({day})",  # 1
    "day_of_week": "date_format({day}, 'EEEE')",  # Sunday
    "iso_year": _ISO_YEAR,  # 2022
    "iso_week": "weekofyear({day})",  # 52
    "fisc_yr_wk_num": _ISO_YEAR
    + " || '_wk' || lpad(weekofyear({day}), 2, '0')",  # 2022_wk52
    "calweek": _ISO_YEAR + " || lpad(weekofyear({day}), 2, '0')",  # 202252
    "fisc_yr_mo_num": "year({day}) || '_' || lpad(month({day}), 2, '0')",  # 2023_01
    "fiscper": "year({day}) || lpad(month({day}), 3, '0')",  # 2023001
    "monthyear": "month({day}) || '/' || year({day})",  # 1/2023
}


def date_label(date_col: str, style: str) -> Column:
    """Format ``date_col`` as a calendar or fiscal label."""
    return expr(_LABELS[style].format(day=f"`{date_col}`"))


def date_labels(date_col: str, *styles: str) -> list[Column]:
    """Return one label column per style for ``date_col``, aliased to the style name."""
    return [date_label(date_col, style).alias(style) for style in styles]

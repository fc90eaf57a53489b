"""Calendar features and period labels as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of the day types and peak periods used by the emission maps.
WORKDAY = "工作日"
WEEKEND = "双休日"
MORNING_PEAK = "早高峰"
EVENING_PEAK = "晚高峰"
MORNING_PEAK_HOURS = (7, 8, 9)
EVENING_PEAK_HOURS = (17, 18, 19)


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """DATE for real calendar dates, NULL otherwise (never an error)."""
    return F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")


def weekday(date: Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(date)


def season(month: Column) -> Column:
    """Mar-May 0, Jun-Aug 1, Sep-Nov 2, Dec-Feb 3; NULL for an invalid month."""
    return F.when(month.between(1, 12), F.floor(F.pmod(month - F.lit(3), F.lit(12)) / F.lit(3)).cast("int"))


def week_of_month(date: Column) -> Column:
    """ISO week of the date minus ISO week of the first of its month.

    Goes negative across an ISO year boundary (2021-01-04 gives -52); that is
    the feature the traffic models are trained on.
    """
    return F.weekofyear(date) - F.weekofyear(F.trunc(date, "MM"))


def week_of_month_calendar(date: Column) -> Column:
    """(day - 1 + weekday of the first of the month) div 7: a calendar week index."""
    first = F.trunc(date, "MM")
    return F.floor((F.dayofmonth(date) - F.lit(1) + F.weekday(first)) / F.lit(7)).cast("int")


def day_type(weekday_col: Column) -> Column:
    """Workday for weekday 0-4, weekend for 5-6, NULL otherwise."""
    return F.when(weekday_col.between(0, 4), F.lit(WORKDAY)).when(weekday_col.between(5, 6), F.lit(WEEKEND))


def peak(hour: Column) -> Column:
    """Morning or evening peak label, NULL outside the peak hours."""
    return (F.when(hour.isin(*MORNING_PEAK_HOURS), F.lit(MORNING_PEAK))
            .when(hour.isin(*EVENING_PEAK_HOURS), F.lit(EVENING_PEAK)))


def hour_timestamp(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Naive timestamp of the start of an hour."""
    return F.make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0))

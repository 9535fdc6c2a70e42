"""Calendar periods in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def whole_periods(elapsed_micros: Column, period: timedelta) -> Column:
    """Return the number of whole periods in ``elapsed_micros``, using floor division."""
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, period_micros), period_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    epoch_days = whole_periods(F.unix_micros(timestamp), timedelta(days=1))
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def month_name(date: Column | str) -> Column:
    """Return the full English month name. An array lookup is far cheaper than a date formatter."""
    return F.get(F.lit(list(MONTH_NAMES)), F.month(date) - 1)

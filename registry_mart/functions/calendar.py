"""UTC date and time helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return F.trunc(utc_date(timestamp), "week")


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of month start dates from ``start`` to ``end`` inclusive, or null if ``end`` is earlier."""
    month_diff = F.months_between(end, start).cast("int")
    return F.when(
        month_diff >= 0,
        F.transform(
            F.sequence(F.lit(0), month_diff), lambda offset: F.add_months(start, offset)
        ),
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``, unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)

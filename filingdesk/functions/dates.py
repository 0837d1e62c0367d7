"""UTC calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
_MONDAY_BEFORE_EPOCH = -3


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def report_day(run_time: Column | str) -> Column:
    """Return the filing day that a run or batch covers: the UTC date before ``run_time``."""
    return F.date_sub(utc_day(run_time), 1)


def weekdays_between(start: Column | str, end: Column | str) -> Column:
    """Count the weekdays from ``start`` (exclusive) to ``end`` (inclusive)."""
    return (_business_day_index(end) - _business_day_index(start)).cast("int")


def _business_day_index(day: Column | str) -> Column:
    """Return a running index of weekdays; weekends share the preceding Friday's index."""
    weeks = F.floor((F.unix_date(day) - _MONDAY_BEFORE_EPOCH) / 7)
    return weeks * 5 + F.least(F.weekday(day), F.lit(4))

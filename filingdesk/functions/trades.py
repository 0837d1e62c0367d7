"""Predicates and measures over trade columns."""

import operator
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingdesk.functions.dates import utc_day, utc_midnight, weekdays_between

BUY = "Buy"
SALE = "Sale"

# A trade must be filed within this many weekdays.
FILING_DEADLINE_WEEKDAYS = 2

# Keeps a filter on thousands of days small enough for Spark to plan and compile.
_MAX_TIME_RANGES = 32


def is_buy() -> Column:
    """Return whether the trade is a buy."""
    return F.col("transaction_type") == BUY


def is_sale() -> Column:
    """Return whether the trade is a sale."""
    return F.col("transaction_type") == SALE


def is_buy_or_sale() -> Column:
    """Return whether the trade is a buy or sale, rather than a grant, gift or option exercise."""
    return F.col("transaction_type").isin(BUY, SALE)


def is_attributed() -> Column:
    """Return whether both the ticker and the owner are non-empty."""
    return (F.col("ticker") != "") & (F.col("owner") != "")


def is_finite(number: Column | str) -> Column:
    """Return whether the number is neither infinite nor NaN (which Spark orders above infinity)."""
    return F.abs(number) < float("inf")


def is_priced() -> Column:
    """Return whether the trade has a finite, positive price per share."""
    return is_finite("cost") & (F.col("cost") > 0)


def is_filed_on(day: date) -> Column:
    """Return whether the trade was filed on ``day``, including at 00:00 UTC.

    The predicates are deliberately redundant: the date filter prunes partitions in the store,
    and the timestamp filter prunes row groups in an unpartitioned export.
    """
    start = utc_midnight(F.lit(day))
    end = utc_midnight(F.date_add(F.lit(day), 1))
    filed_at = F.col("notification_date")
    return (
        (F.col("notification_day") == F.lit(day))
        & (filed_at >= start)
        & (filed_at < end)
    )


def is_filed_on_any(days: Iterable[date]) -> Column:
    """Return whether the trade was filed on any of ``days``, pruning like :func:`is_filed_on`.

    For long lists, adjacent days are grouped into timestamp ranges. The date filter stays exact.
    """
    days = sorted(days)
    chunk_size = len(days) // _MAX_TIME_RANGES + 1
    chunks = (
        days[start : start + chunk_size] for start in range(0, len(days), chunk_size)
    )
    filed_at = F.col("notification_date")
    range_filters = (
        (filed_at >= utc_midnight(F.lit(chunk[0])))
        & (filed_at < utc_midnight(F.date_add(F.lit(chunk[-1]), 1)))
        for chunk in chunks
    )
    return F.col("notification_day").isin(days) & reduce(
        operator.or_, range_filters, F.lit(False)
    )


def signed(col_name: str) -> Column:
    """Return the column unchanged for buys, negated for sales, and 0 for other trade types."""
    return (
        F.when(is_buy(), F.col(col_name)).when(is_sale(), -F.col(col_name)).otherwise(0)
    )


def trade_day() -> Column:
    """Return the UTC date on which the trade was executed."""
    return utc_day("transaction_date").alias("trade_day")


def filing_day() -> Column:
    """Return the UTC date on which the trade was filed."""
    return utc_day("notification_date").alias("notification_day")


def filing_month() -> Column:
    """Return the first day of the month in which the trade was filed."""
    return F.trunc("notification_day", "month").alias("filing_month")


def filing_delay() -> Column:
    """Return the number of weekdays between a trade and its filing."""
    return weekdays_between(trade_day(), "notification_day")


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def count_and_value() -> list[Column]:
    """Return the transaction count and total value aggregates used by most reports."""
    return [
        F.count("*").alias("transaction_count"),
        F.sum("value").alias("total_value"),
    ]


def sum_columns(*col_names: str) -> list[Column]:
    """Sum each column under its original name, for rolling up partial aggregates."""
    return [F.sum(name).alias(name) for name in col_names]

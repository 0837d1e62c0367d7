"""Parsers for the cells of a listing row. Malformed input returns null instead of raising.

Spark's casts accept values that are invalid in a listing (``1.5d``, lower-case ``pm``) and reject
some that are valid (repeated spaces, hour 0). Each cell is therefore validated with a regex
before it is split and cast; a failed cast is far more expensive than a regex match.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingdesk.functions.text import trimmed, remove_commas
from filingdesk.functions.trades import BUY, SALE, is_finite

# Month names and cell formats: "Jun 4 '24", "Nov 3 9:17 PM", integers and prices.
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_TRADE_DATE_PATTERN = r"^[A-Za-z]{3} +\d\d? +'\d\d\z"
_FILING_TIME_PATTERN = r"^[A-Za-z]{3} +\d\d? +(0?\d|1[0-2]):[0-5]\d +[AP]M\z"
_GROUPED_INTEGER_PATTERN = r"^,*+[+-]?,*+\d[\d,]*+\z"
_DECIMAL_PATTERN = r"(\d++\.?\d*|\.\d+)(e[+-]?\d+)?"
_HEXADECIMAL_PATTERN = r"0x([\da-f]++\.?[\da-f]*|\.[\da-f]+)p[+-]?\d+"
_FINITE_PRICE_PATTERN = rf"(?i)^[+-]?({_DECIMAL_PATTERN}|{_HEXADECIMAL_PATTERN})\z"
_NON_FINITE_PRICE_PATTERN = r"(?i)^([+-]?inf(inity)?|nan)\z"

# Two-digit years at or above this value map to the 1900s.
_CENTURY_PIVOT = 69


def cell_text(position: int) -> Column:
    """Return the trimmed element of ``cells`` at 1-based ``position``, or '' if missing."""
    return trimmed(F.get("cells", position - 1))


def trade_date(text: Column) -> Column:
    """Parse a date like ``Jun 4 '24`` into a timestamp at midnight UTC."""
    month, day = _parse_month_and_day(text, tail=len("'24"))
    year = (
        (_parse_int_at(text, -2) + 100 - _CENTURY_PIVOT) % 100 + 1900 + _CENTURY_PIVOT
    )
    return F.when(
        text.rlike(_TRADE_DATE_PATTERN),
        _make_utc_timestamp(year, month, day, F.lit(0), F.lit(0)),
    )


def parse_filing_time(
    text: Column, fetch_day: Column, roll_year: bool = False
) -> Column:
    """Parse text like ``Nov 3 9:17 PM`` into a UTC timestamp in the year of ``fetch_day``.

    With ``roll_year``, a month and day later than ``fetch_day`` use the previous year, so that
    December filings fetched in January are not dated in the future.
    """
    before_colon = F.substring_index(text, ":", 1)
    after_colon = F.substring_index(text, ":", -1)
    month, day = _parse_month_and_day(before_colon, tail=len(" 9"))
    hour = _parse_int_at(before_colon, -2) % 12 + text.endswith("PM").cast("int") * 12
    year = F.year(fetch_day)
    if roll_year:
        is_future = month * 100 + day > F.month(fetch_day) * 100 + F.dayofmonth(
            fetch_day
        )
        year = year - is_future.cast("int")
    timestamp = _make_utc_timestamp(
        year, month, day, hour, _parse_int_at(after_colon, 1)
    )
    return F.when(text.rlike(_FILING_TIME_PATTERN), timestamp)


def price(text: Column) -> Column:
    """Parse a double, rejecting commas, suffixes and overflow but allowing literal inf and NaN."""
    number = text.try_cast("double")
    is_finite_price = text.rlike(_FINITE_PRICE_PATTERN) & is_finite(number)
    return F.when(is_finite_price | text.rlike(_NON_FINITE_PRICE_PATTERN), number)


def grouped_integer(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring commas in any position."""
    return F.when(
        text.rlike(_GROUPED_INTEGER_PATTERN), remove_commas(text).try_cast("long")
    )


def parse_trade_type(text: Column) -> Column:
    """Return ``Buy`` or ``Sale`` on an exact match, and '' for any other trade type."""
    return F.when(text.isin(BUY, SALE), text).otherwise("")


def _parse_month_and_day(text: Column, tail: int) -> tuple[Column, Column]:
    """Parse a month name and day, ignoring the last ``tail`` characters."""
    month_name = F.translate(F.substring(text, 1, 3), ascii_uppercase, ascii_lowercase)
    return F.find_in_set(month_name, F.lit(_MONTHS)), _parse_int_at(
        text, 4, F.length(text) - (3 + tail)
    )


def _parse_int_at(text: Column, start: int, width: Column | int = 2) -> Column:
    return F.substring(text, start, width).try_cast("int")


def _make_utc_timestamp(
    year: Column, month: Column, day: Column, hour: Column, minute: Column
) -> Column:
    return F.try_make_timestamp_ltz(
        year, month, day, hour, minute, F.lit(0), F.lit("UTC")
    )

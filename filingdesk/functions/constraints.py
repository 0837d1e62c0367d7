"""Not-null and length constraints for stored trades, which Parquet does not enforce."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingdesk.schemas import TRADE_FIELDS

# Maximum length of each string column, in code points.
MAX_LENGTHS = {
    "ticker": 20,
    "owner": 2000,
    "relationship": 2000,
    "transaction_type": 2000,
    "url": 2000,
}

NULL = "null"
TOO_LONG = "too_long"


def violations() -> dict[tuple[str, str], Column]:
    """Map each ``(field, rule)`` to a non-nullable predicate that is true on violation."""
    null_checks = {(name, NULL): F.col(name).isNull() for name in TRADE_FIELDS}
    length_checks = {
        (name, TOO_LONG): F.col(name).isNotNull() & (F.length(name) > max_length)
        for name, max_length in MAX_LENGTHS.items()
    }
    return null_checks | length_checks


def is_invalid() -> Column:
    """Return whether the trade violates any constraint."""
    return reduce(operator.or_, violations().values())


def first_violation() -> Column:
    """Return the first violation, such as ``ticker too_long``, or null for a valid trade."""
    return F.coalesce(
        *(
            F.when(violated, f"{name} {rule}")
            for (name, rule), violated in violations().items()
        )
    )

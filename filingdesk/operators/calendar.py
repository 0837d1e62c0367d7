"""Calendar-day operators for tables that are already aggregated by day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per calendar day from the earliest to the latest ``date_col`` in ``df``."""
    date_range = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return date_range.select(F.explode("days").alias(date_col))


def trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    num_days: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate a rolling window of ``num_days`` calendar days ending on each date a key has rows.

    Each row is exploded into the windows it belongs to, and the aggregates can read its offset from
    the window end as ``days_ago``. Unlike a window function, this supports distinct counts and
    sketches, partially aggregates before the shuffle, and never needs a whole key in one task.
    """
    exploded = df.withColumn(
        "days_ago", F.explode(F.sequence(F.lit(0), F.lit(num_days - 1)))
    )
    return (
        exploded.groupBy(*keys, F.date_add(date_col, F.col("days_ago")).alias(date_col))
        .agg(F.min("days_ago").alias("nearest_row"), *aggregates)
        .filter(F.col("nearest_row") == 0)
        .drop("nearest_row")
    )

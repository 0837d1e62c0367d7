"""Top-k per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group as ``rank``. Each group is sorted by a single task."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank``.

    Spark applies the limit in every task before the shuffle (for ``k`` up to 1,000 by default),
    so even a skewed group shuffles at most ``k`` rows per task.
    """
    return with_rank(df, keys, order).filter(F.col("rank") <= k)

"""Multiset operations. Trades have no natural key, so duplicate rows must be preserved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 10_000


def count_copies(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return one row per distinct ``keys``, with its row count in ``count_col``."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def find_missing_copies(
    expected: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows with too few copies in ``existing``, adding ``held`` and ``missing`` counts.

    Args:
        expected: One row per distinct ``keys``, with the expected count in ``wanted``.
        existing: One row per copy.
    """
    return (
        expected.join(count_copies(existing, keys, "held"), list(keys), "left")
        .fillna({"held": 0})
        .withColumn("missing", F.col("wanted") - F.col("held"))
        .filter(F.col("missing") > 0)
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row ``count_col`` times, splitting large counts across tasks."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "first_copy", F.explode(F.sequence(F.lit(1), count_col, F.lit(chunk)))
    )
    copy_indices = F.sequence(
        "first_copy", F.least(F.col("first_copy") + chunk - 1, count_col)
    )
    # An explicit partition count stops AQE from coalescing chunks, which are tiny until exploded.
    repartitioned = chunks.repartition(num_partitions, *chunks.columns)
    return repartitioned.withColumn("copy", F.explode(copy_indices)).select(*df.columns)

"""Running totals over groups that may be too large for one task to sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filingdesk.workspace import materialize


def range_partition_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order``, adding the ascending partition ID as ``slice``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def running_slice_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a window from the start of a group's slice through the current row."""
    window = Window.partitionBy(*keys, "slice").orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def aggregate_preceding_slices(aggregate: Column, keys: Sequence[str]) -> Column:
    """Aggregate over a group's preceding slices, defaulting to 0. Expects one row per slice."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(aggregate.over(window), F.lit(0))


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: Column
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``amount`` within each group.

    Each slice is summed independently, then offset by the preceding slices. Keys must not be null.
    """
    sliced = range_partition_groups(df, keys, order)
    offsets = (
        sliced.groupBy(*keys, "slice")
        .agg(F.sum(amount).alias("slice_total"))
        .select(
            *keys,
            "slice",
            aggregate_preceding_slices(F.sum("slice_total"), keys).alias("carried"),
            F.sum("slice_total").over(Window.partitionBy(*keys)).alias("group_total"),
        )
    )
    running_total = F.col("carried") + F.sum(amount).over(
        running_slice_window(keys, order)
    )
    return sliced.join(offsets, [*keys, "slice"]).select(
        *df.columns, running_total.alias("running_total"), "group_total"
    )

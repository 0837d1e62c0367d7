"""Merge staged trades into daily partitions that may already exist in the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.dates import report_day
from filingdesk.operators.copies import count_copies, repeat_rows, find_missing_copies
from filingdesk.plans.audit.batches import summarize_batch_days
from filingdesk.schemas import TRADE_FIELDS
from filingdesk.sources.inputs import (
    read_staged_batches,
    read_staged_trades,
    read_trades,
)
from filingdesk.sources.warehouse import Warehouse
from filingdesk.workspace import materialize_table


def reload_days(
    batches: DataFrame, staged: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite each report day from its latest valid batch; return the days and their batch ids.

    A batch only covers the day before its submission; late rows for other days are ignored.
    """
    is_report_day = F.col("notification_day") == report_day("submitted_at")
    latest_batches = materialize_table(
        summarize_batch_days(batches, staged)
        .filter(F.col("is_valid") & is_report_day)
        .groupBy("notification_day")
        .agg(
            F.max_by("batch_id", F.struct("submitted_at", "batch_id")).alias("batch_id")
        )
    )
    warehouse.trades.replace_partitions(
        staged.join(latest_batches, latest_batches.columns, "left_semi")
    )
    return latest_batches


def merge_late_trades(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert missing copies of valid staged trades into the store, leaving existing rows unchanged.

    Batches overlap, but identical trades within one batch are legitimate, so a trade's target count
    is its maximum count in any single batch. Only the affected partitions are read.

    Returns:
        Each trade that had copies inserted, with ``stored_before`` and ``inserted`` counts.
    """
    keys = ["notification_day", *TRADE_FIELDS]
    valid = warehouse.set_aside_invalid(staged)
    batch_counts = count_copies(valid, ["batch_id", *keys], "copies")
    target_counts = batch_counts.groupBy(*keys).agg(F.max("copies").alias("wanted"))
    warehouse.trades.finish_rewrites()
    existing = warehouse.trades.read_partitions(warehouse.trades.partitions_of(valid))
    missing = materialize_table(find_missing_copies(target_counts, existing, keys))
    warehouse.trades.append(repeat_rows(missing, "missing"))
    return missing.select(
        *keys, F.col("held").alias("stored_before"), F.col("missing").alias("inserted")
    )


def day_reload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace or insert whole days from their latest batches, then summarize every filing day."""
    history = read_trades(spark, data_dir)
    warehouse = Warehouse.scratch(spark, history)
    batches = read_staged_batches(spark, data_dir)
    staged = read_staged_trades(spark, data_dir)
    latest_batches = reload_days(batches, staged, warehouse)
    action = (
        F.when(F.isnull("batch_id"), "kept")
        .when(F.col("rows_before") == 0, "inserted")
        .otherwise("replaced")
    )
    day_column = "notification_day"
    return (
        warehouse.trades.read()
        .groupBy(day_column)
        .agg(F.count("*").alias("rows_after"), F.sum("value").alias("total_value"))
        .join(count_copies(history, [day_column], "rows_before"), day_column, "left")
        .join(latest_batches, day_column, "left")
        .fillna({"rows_before": 0})
        .select(
            day_column,
            action.alias("action"),
            "batch_id",
            "rows_before",
            "rows_after",
            "total_value",
        )
    )


def late_filing_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late and re-sent trades into the store and return those that had copies inserted."""
    warehouse = Warehouse.scratch(spark, read_trades(spark, data_dir))
    inserted = merge_late_trades(read_staged_trades(spark, data_dir), warehouse)
    return inserted.drop("notification_day")

"""Pre-load validation of staged batches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingdesk.functions.constraints import TOO_LONG, is_invalid, violations
from filingdesk.operators.copies import count_copies
from filingdesk.operators.joins import broadcast_if_small
from filingdesk.schemas import TRADE_FIELDS
from filingdesk.sources.inputs import read_staged_trades, read_trades
from filingdesk.workspace import materialize_table


def summarize_batch_days(batches: DataFrame, trades: DataFrame) -> DataFrame:
    """Return ``day_rows`` and a batch-level ``is_valid`` flag per listed batch and filing day.

    A single constraint violation on any day invalidates the whole batch.
    """
    return (
        trades.groupBy("batch_id", "notification_day")
        .agg(
            F.count("*").alias("day_rows"), F.bool_and(~is_invalid()).alias("is_valid")
        )
        .withColumn(
            "is_valid", F.bool_and("is_valid").over(Window.partitionBy("batch_id"))
        )
        .join(batches.select("batch_id", "submitted_at"), "batch_id")
    )


def count_constraint_violations(staged: DataFrame) -> DataFrame:
    """Count the rows that violate warehouse constraints, per batch, column and rule."""
    findings = (
        F.when(
            is_violated,
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"),
                (F.length(column) if rule == TOO_LONG else F.lit(None))
                .cast("int")
                .alias("length"),
            ),
        )
        for (column, rule), is_violated in violations().items()
    )
    return (
        staged.filter(is_invalid())
        .select("batch_id", F.inline(F.array_compact(F.array(*findings))))
        .groupBy("batch_id", "column_name", "rule")
        .agg(F.count("*").alias("bad_rows"), F.max("length").alias("max_length"))
    )


def count_stored_trade_copies(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct stored trades of the staged filings, with row counts as ``stored``."""
    urls = materialize_table(staged.select("url").distinct())
    matched = stored.join(
        broadcast_if_small(urls, 32 + F.octet_length("url")), "url", "left_semi"
    )
    return count_copies(matched, TRADE_FIELDS, "stored")


def find_changed_filings(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Find, per batch, the loaded filings whose staged and stored trades differ as multisets."""
    staged = staged.filter(~is_invalid() & (F.col("url") != ""))
    stored_counts = materialize_table(count_stored_trade_copies(staged, stored))
    stored_filings = stored_counts.groupBy("url").agg(
        F.sum("stored").alias("stored_rows"),
        F.sum(F.col("stored") * F.col("value")).alias("stored_value"),
    )
    staged_filings = (
        count_copies(staged, ["batch_id", *TRADE_FIELDS], "staged")
        .join(stored_counts, list(TRADE_FIELDS), "left")
        .groupBy("batch_id", "url")
        .agg(
            F.sum("staged").alias("staged_rows"),
            F.sum(F.col("staged") * F.col("value")).alias("staged_value"),
            F.sum(F.least("staged", F.zeroifnull("stored"))).alias("paired"),
        )
    )
    return (
        staged_filings.join(stored_filings, "url")
        .select(
            "batch_id",
            "url",
            "staged_rows",
            "stored_rows",
            (F.col("staged_rows") - F.col("paired")).alias("only_staged"),
            (F.col("stored_rows") - F.col("paired")).alias("only_stored"),
            (F.col("staged_value") - F.col("stored_value")).alias("value_change"),
        )
        .filter(F.col("only_staged") + F.col("only_stored") > 0)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null and length violations that would cause the warehouse to reject a batch."""
    return count_constraint_violations(read_staged_trades(spark, data_dir))


def amended_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the filings whose staged trades differ from those already loaded."""
    return find_changed_filings(
        read_staged_trades(spark, data_dir), read_trades(spark, data_dir)
    )

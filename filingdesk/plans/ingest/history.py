"""Trade history reconstructed from overlapping listings, compared with daily ingest coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.dates import report_day
from filingdesk.functions.trades import filing_day, sum_if
from filingdesk.plans.ingest.records import (
    LENIENT,
    accepted_rows,
    is_from_report_day,
    recovered_by,
)
from filingdesk.schemas import TRADE_FIELDS
from filingdesk.sources.inputs import read_listing_rows


def listed_trades(listing_rows: DataFrame) -> DataFrame:
    """Deduplicate trades across listings and summarize the runs in which each appeared.

    Runs overlap and rows can be delivered twice, but identical trades on one page are legitimate,
    so ``copies`` is the trade's maximum number of distinct row positions on any single page.
    """
    # The collected sets are bounded by the rows per page and by the number of runs.
    per_page = (
        accepted_rows(listing_rows, LENIENT)
        .groupBy(*TRADE_FIELDS, "listing_id")
        .agg(
            F.size(F.collect_set("row_index")).alias("copies"),
            F.collect_set("fetched_at").alias("runs"),
        )
    )
    return (
        per_page.withColumn("fetched_at", F.explode("runs"))
        .groupBy(*TRADE_FIELDS)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.size(F.collect_set("fetched_at")).cast("long").alias("runs_seen"),
            F.max("copies").cast("long").alias("copies"),
        )
    )


def summarize_ingest_losses(listing_rows: DataFrame) -> DataFrame:
    """Count the distinct listed trades a strict ingest captures or misses, by filing day and cause.

    A missed trade counts as ``lost_to_rules`` if a lenient ingest would keep it. Otherwise, either
    there was no run on the following day, or the trade was not yet listed in that day's runs.
    """
    is_on_time = is_from_report_day(LENIENT)
    trades = (
        accepted_rows(listing_rows, LENIENT)
        .groupBy(*TRADE_FIELDS)
        .agg(
            F.bool_or(is_on_time).alias("in_time"),
            F.bool_or(is_on_time & (recovered_by() == "none")).alias("is_captured"),
        )
    )
    daily_stats = trades.groupBy(filing_day()).agg(
        F.count("*").alias("listed_trades"),
        F.count_if("is_captured").alias("captured"),
        F.count_if(F.col("in_time") & ~F.col("is_captured")).alias("lost_to_rules"),
        F.count_if(~F.col("in_time")).alias("unseen"),
        sum_if(~F.col("is_captured"), "value").alias("missed_value"),
    )
    report_days = listing_rows.select(
        report_day("fetched_at").alias("notification_day"), F.lit(True).alias("had_run")
    ).distinct()
    had_run = F.col("had_run")
    unseen_count = F.col("unseen")
    return daily_stats.join(report_days, "notification_day", "left").select(
        "notification_day",
        "listed_trades",
        "captured",
        "lost_to_rules",
        F.when(had_run, 0).otherwise(unseen_count).alias("lost_no_run"),
        F.when(had_run, unseen_count).otherwise(0).alias("lost_not_listed"),
        "missed_value",
    )


def missed_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listed trades missed by the previous-day-only ingest, by filing day and cause."""
    return summarize_ingest_losses(read_listing_rows(spark, data_dir))

"""Data quality checks that report how the ingest handled each listing row."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingdesk.functions.dates import report_day, utc_day, weekdays_between
from filingdesk.functions.trades import is_buy, is_sale, sum_if
from filingdesk.operators.ranking import top_k
from filingdesk.plans.ingest.pages import BUY_FEED, SALE_FEED
from filingdesk.plans.ingest.records import (
    LENIENT,
    REJECT_REASONS,
    STRICT,
    IngestRules,
    accepted_rows,
    field_cell,
    is_header,
    is_rejected,
    is_too_new,
    is_too_old,
    parse_rows,
    parse_body_rows,
)
from filingdesk.sources.inputs import read_listing_rows
from filingdesk.workspace import materialize

# Number of trailing filing timestamps used to determine where a listing ends.
CLOSING_TIMES = 5

_ROW_OUTCOMES = ("skipped", "rejected", "too_old", "too_new", "kept")


def count_row_outcomes(rows: DataFrame, rules: IngestRules = STRICT) -> DataFrame:
    """Count rows by outcome for each run and feed. The outcome counts sum to ``matched_rows``."""
    outcome = (
        F.when(is_header(rules), "skipped")
        .when(is_rejected(), "rejected")
        .when(is_too_old(rules), "too_old")
        .when(is_too_new(), "too_new")
        .otherwise("kept")
    )
    return (
        parse_rows(rows, rules)
        .withColumn("fate", outcome)
        .groupBy("fetched_at", "feed")
        .agg(
            F.count_distinct("listing_id").alias("pages"),
            F.count("*").alias("matched_rows"),
            *(
                F.count_if(F.col("fate") == name).alias(f"{name}_rows")
                for name in _ROW_OUTCOMES
            ),
        )
    )


def count_parse_failures(rows: DataFrame, rules: IngestRules = STRICT) -> DataFrame:
    """Count parse failures per fetch day and field, checking each field independently."""
    fields = F.lit(list(REJECT_REASONS.values()))
    failures = F.array(
        *(F.when(F.isnull(name), field_cell(name)) for name in REJECT_REASONS)
    )
    cell_counts = (
        parse_body_rows(rows, rules)
        .select(
            utc_day("fetched_at").alias("fetch_day"),
            F.inline(F.arrays_zip(fields, failures)).alias("field", "failure"),
        )
        .groupBy("fetch_day", "field", "failure")
        .agg(F.count("*").alias("cells"))
    )
    is_failure = F.col("failure").isNotNull()
    most_frequent = F.min(F.when(is_failure, F.struct(-F.col("cells"), "failure")))
    return cell_counts.groupBy("fetch_day", "field").agg(
        F.sum("cells").alias("checked_cells"),
        sum_if(is_failure, "cells").alias("failed_cells"),
        F.count("failure").alias("distinct_failures"),
        most_frequent["failure"].alias("top_failure"),
        F.max(F.when(is_failure, F.col("cells")).otherwise(0)).alias(
            "top_failure_cells"
        ),
    )


def count_types_per_feed(rows: DataFrame, rules: IngestRules = STRICT) -> DataFrame:
    """Count accepted rows per feed and raw transaction type, with each type's share of its feed."""
    feed = F.col("feed")
    feed_row_count = F.sum("row_count").over(Window.partitionBy(feed))
    wrong_feed = ((feed == BUY_FEED) & is_sale()) | ((feed == SALE_FEED) & is_buy())
    return (
        accepted_rows(rows, rules)
        .groupBy(
            "feed", field_cell("transaction_type").alias("raw_type"), "transaction_type"
        )
        .agg(F.count("*").alias("row_count"), F.sum("value").alias("total_value"))
        .withColumns(
            {
                "feed_share": F.col("row_count") / feed_row_count,
                "wrong_feed": wrong_feed,
            }
        )
    )


def compute_listing_coverage(rows: DataFrame) -> DataFrame:
    """Compute the listing's time range per run and feed, and whether it covers the report day.

    A listing shows only the latest trades, newest first. Unless that sequence ends before the
    report day, the day's earlier filings may have dropped off the listing before it was fetched.
    ``oldest_filing`` marks the end of the sequence, excluding late-arriving and misdated rows.
    """
    keys = ["fetched_at", "feed"]
    report_date = report_day("fetched_at")
    filed_at = F.when(~is_rejected(), F.col("notification_date")).alias("filed_at")
    filing_times = materialize(
        parse_rows(rows, LENIENT)
        .groupBy(*keys, "listing_id", filed_at)
        .agg(
            F.count_if(~is_rejected()).alias("trades"),
            F.max("row_index").alias("row_index"),
        )
    )
    totals = filing_times.groupBy(*keys).agg(
        F.sum("trades").alias("listed_rows"),
        sum_if(utc_day("filed_at") == report_date, "trades").alias("report_day_rows"),
        F.max("filed_at").alias("newest_filing"),
    )
    return totals.join(
        _find_sequence_ends(filing_times.dropna(subset="filed_at"), keys), keys, "left"
    ).select(
        *keys,
        "listed_rows",
        "report_day_rows",
        "oldest_filing",
        "newest_filing",
        F.coalesce(utc_day("oldest_filing") < report_date, F.lit(False)).alias(
            "covers_report_day"
        ),
    )


def _find_sequence_ends(filing_times: DataFrame, keys: list[str]) -> DataFrame:
    """Find each listing's final filing timestamp, ignoring outliers.

    A trailing timestamp is an outlier if a gap of a full weekday separates it from the newer ones.
    Pages may be saved out of order, so the last page is identified by its median filing time.
    """
    median = F.median(F.unix_seconds("filed_at")).over(
        Window.partitionBy(*keys, "listing_id")
    )
    reverse_order = ["page_time", F.desc("listing_id"), F.desc("row_index")]
    recency_window = Window.partitionBy(*keys).orderBy(F.desc("filed_at"))
    gap = weekdays_between(
        utc_day("filed_at"), utc_day(F.lag("filed_at").over(recency_window))
    )
    return (
        top_k(
            filing_times.withColumn("page_time", median),
            keys,
            reverse_order,
            CLOSING_TIMES,
        )
        .withColumn("gap", F.zeroifnull(gap))
        .withColumn("widest_gap", F.max("gap").over(recency_window))
        .filter(F.col("widest_gap") <= 1)
        .groupBy(*keys)
        .agg(F.min_by("filed_at", "rank").alias("oldest_filing"))
    )


def ingest_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped, rejected, too old, too new and kept rows for each run and feed."""
    return count_row_outcomes(read_listing_rows(spark, data_dir))


def unparsed_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile parse failures per fetch day and field to detect source format changes."""
    return count_parse_failures(read_listing_rows(spark, data_dir))


def feed_type_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's raw trade types and total values, flagging types on the wrong feed."""
    return count_types_per_feed(read_listing_rows(spark, data_dir))


def listing_depth_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's listings cover the entire previous day."""
    return compute_listing_coverage(read_listing_rows(spark, data_dir))

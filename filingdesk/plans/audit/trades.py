"""Data quality checks on stored trades: implausible values, outliers and late filings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingdesk.functions.trades import (
    FILING_DEADLINE_WEEKDAYS,
    filing_delay,
    is_buy_or_sale,
    is_finite,
    sum_if,
    sum_columns,
    trade_day,
)
from filingdesk.operators.joins import lookup_join
from filingdesk.operators.slices import with_running_total
from filingdesk.sources.inputs import read_trades


def failed_plausibility_checks() -> Column:
    """Return an array column naming the plausibility checks that a trade fails."""
    cost = F.col("cost")
    value = F.col("value").cast("double")
    exceeds_tolerance = F.abs(value - cost * F.col("shares")) > 1 + F.abs(value) / 100
    checks = {
        "bad_cost": ~is_finite(cost) | (cost < 0),
        "bad_shares": F.col("shares") <= 0,
        "negative_value": value < 0,
        "negative_holding": F.col("shares_total") < 0,
        "value_mismatch": is_finite(cost) & exceeds_tolerance,
        "filed_before_trade": F.col("notification_date") < F.col("transaction_date"),
        "empty_ticker": F.col("ticker") == "",
        "empty_owner": F.col("owner") == "",
        "empty_url": F.col("url") == "",
    }
    failed_checks = (
        F.when(condition, name).otherwise("") for name, condition in checks.items()
    )
    return F.array_remove(F.array(*failed_checks), "")


def find_implausible_trades(trades: DataFrame) -> DataFrame:
    """Return one row per trade and failed plausibility check."""
    return trades.select(
        "id",
        F.explode(failed_plausibility_checks()).alias("finding"),
        "ticker",
        "value",
    )


def find_value_outliers(
    trades: DataFrame, factor: int = 20, min_peers: int = 10
) -> DataFrame:
    """Find trades worth at least ``factor`` times the exact median for their ticker and side."""
    keys = ["ticker", "transaction_type"]
    eligible_trades = trades.filter(is_buy_or_sale() & (F.col("value") > 0))
    histogram = eligible_trades.groupBy(*keys, "value").agg(
        F.count("*").alias("trades")
    )
    cum_count = F.col("running_total")
    peer_count = F.col("group_total")
    is_median = (cum_count * 2 >= peer_count) & (
        (cum_count - F.col("trades")) * 2 < peer_count
    )
    medians = (
        with_running_total(histogram, keys, ["value"], F.col("trades"))
        .filter(is_median & (peer_count >= min_peers))
        .select(
            *keys, peer_count.alias("peer_count"), F.col("value").alias("median_value")
        )
    )
    return (
        lookup_join(eligible_trades, medians, keys)
        .filter(F.col("value") >= F.try_multiply("median_value", F.lit(factor)))
        .select("id", *keys, "value", "peer_count", "median_value")
        .withColumn("times_median", F.col("value") / F.col("median_value"))
    )


def compute_filing_delay_stats(trades: DataFrame) -> DataFrame:
    """Compute late filing totals and exact percentiles of the delay in weekdays, per ticker.

    Percentiles come from a histogram with one row per delay, regardless of the number of trades.
    """
    delay = F.when(F.col("notification_day") >= trade_day(), filing_delay())
    is_late = F.col("delay") > FILING_DEADLINE_WEEKDAYS
    has_valid_dates = F.col("delay").isNotNull()
    per_ticker = Window.partitionBy("ticker")
    histogram = (
        trades.withColumn("delay", delay)
        .groupBy("ticker", "delay")
        .agg(F.count("*").alias("trades"), sum_if(is_late, "value").alias("late_value"))
        .withColumn(
            "reached",
            sum_if(has_valid_dates, "trades").over(per_ticker.orderBy("delay")),
        )
        .withColumn("dated", sum_if(has_valid_dates, "trades").over(per_ticker))
    )

    def delay_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("dated") * percent, F.col("delay"))
        )

    return histogram.groupBy("ticker").agg(
        F.sum("trades").alias("transaction_count"),
        sum_if(~has_valid_dates, "trades").alias("misdated_count"),
        sum_if(is_late, "trades").alias("late_count"),
        *sum_columns("late_value"),
        delay_percentile(50).alias("median_delay"),
        delay_percentile(90).alias("p90_delay"),
        F.max("delay").alias("max_delay"),
    )


def trade_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored trades that satisfy warehouse constraints but fail plausibility checks."""
    return find_implausible_trades(read_trades(spark, data_dir))


def unusual_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trades whose value is far above the median for their ticker and side."""
    return find_value_outliers(read_trades(spark, data_dir))


def filing_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report insider filing delays and the number of late-filed trades per ticker."""
    return compute_filing_delay_stats(read_trades(spark, data_dir))

"""Patterns by trade day: cluster buying, trading campaigns and subsequent price moves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingdesk.functions.trades import (
    count_and_value,
    is_attributed,
    is_buy,
    is_buy_or_sale,
    is_priced,
    signed,
    sum_columns,
    trade_day,
)
from filingdesk.operators.calendar import trailing_window
from filingdesk.sources.inputs import read_trades


def find_buying_clusters(
    trades: DataFrame, days: int = 7, min_buyers: int = 3
) -> DataFrame:
    """Find each ticker's buy days with at least ``min_buyers`` buyers in the last ``days`` days."""
    daily_buys = (
        trades.filter(is_buy() & is_attributed())
        .groupBy("ticker", "owner", trade_day())
        .agg(*count_and_value(), F.max("notification_date").alias("known_at"))
    )
    aggs = [
        F.count_distinct("owner").alias("buyer_count"),
        *sum_columns("transaction_count", "total_value"),
        F.max("known_at").alias("known_at"),
    ]
    rolling_totals = trailing_window(daily_buys, ["ticker"], "trade_day", days, aggs)
    return rolling_totals.filter(F.col("buyer_count") >= min_buyers)


def find_trading_campaigns(trades: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionize trades by ticker, insider and side into campaigns of two or more trade days.

    A gap of more than ``max_gap_days`` days starts a new campaign.
    """
    keys = ["ticker", "owner", "transaction_type"]
    window = Window.partitionBy(*keys).orderBy("trade_day")
    gap_days = F.datediff("trade_day", F.lag("trade_day").over(window))
    return (
        trades.filter(is_buy_or_sale() & is_attributed())
        .groupBy(*keys, trade_day())
        .agg(*count_and_value(), F.sum("shares").alias("total_shares"))
        .withColumn("starts_anew", gap_days > max_gap_days)
        .withColumn("campaign", F.count_if("starts_anew").over(window))
        .groupBy(*keys, "campaign")
        .agg(
            F.min("trade_day").alias("first_day"),
            F.max("trade_day").alias("last_day"),
            F.count("*").alias("trade_days"),
            *sum_columns("transaction_count", "total_shares", "total_value"),
        )
        .filter(F.col("trade_days") > 1)
        .drop("campaign")
    )


def compute_price_moves(
    trades: DataFrame, min_days: int = 30, max_days: int = 60
) -> DataFrame:
    """Compare each daily volume-weighted average price with the ticker's forward price.

    The forward price is the first one available ``min_days`` to ``max_days`` days later.
    """
    daily_prices = (
        trades.filter(is_buy_or_sale() & is_priced() & (F.col("shares") > 0))
        .filter(F.col("ticker") != "")
        .groupBy("ticker", trade_day())
        .agg(
            (F.sum(F.col("cost") * F.col("shares")) / F.sum("shares")).alias("price"),
            F.sum(signed("shares")).alias("net_shares"),
        )
    )
    ticker_window = Window.partitionBy("ticker").orderBy(F.unix_date("trade_day"))
    forward_window = ticker_window.rangeBetween(min_days, max_days)
    return daily_prices.select(
        "*",
        F.first("trade_day").over(forward_window).alias("later_day"),
        F.first("price").over(forward_window).alias("later_price"),
    ).withColumn("price_ratio", F.try_divide("later_price", "price"))


def cluster_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which several insiders of one company have bought within a week."""
    return find_buying_clusters(read_trades(spark, data_dir))


def trading_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each insider's repeated buying or selling of one stock into campaigns."""
    return find_trading_campaigns(read_trades(spark, data_dir))


def price_move_after_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price moves 30 to 60 days after insider trades, based on later trade prices."""
    return compute_price_moves(read_trades(spark, data_dir))

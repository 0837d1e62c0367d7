"""Net buying over time. Windows run over daily aggregates, regardless of a ticker's volume."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingdesk.functions.trades import sum_if
from filingdesk.operators.calendar import trailing_window
from filingdesk.plans.reports.daily import (
    LIST_LENGTH,
    compute_ticker_net,
    rank_top_tickers,
)
from filingdesk.sources.inputs import read_trades

MIN_STREAK = 2


def compute_rolling_net(trades: DataFrame) -> DataFrame:
    """Compute each ticker's daily, rolling (7 and 30 calendar days) and cumulative net buying."""
    ticker_window = Window.partitionBy("ticker").orderBy(
        F.unix_date("notification_day")
    )

    def sum_net_since(start_offset: int) -> Column:
        return F.sum("net_value").over(
            ticker_window.rangeBetween(start_offset, Window.currentRow)
        )

    return compute_ticker_net(trades).select(
        "ticker",
        "notification_day",
        "net_value",
        sum_net_since(-6).alias("net_7d"),
        sum_net_since(-29).alias("net_30d"),
        sum_net_since(Window.unboundedPreceding).alias("net_to_date"),
    )


def find_top_list_streaks(trades: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """Find streaks of consecutive report days on which a ticker stayed on a daily top list."""
    # Numbering the report days only sorts the top lists, at most ``length`` rows per day each.
    day_num = F.dense_rank().over(
        Window.partitionBy("kind").orderBy("notification_day")
    )
    row_num = F.row_number().over(
        Window.partitionBy("kind", "ticker").orderBy("notification_day")
    )
    return (
        rank_top_tickers(
            compute_ticker_net(trades), ["notification_day"], length=length
        )
        .withColumn("streak", day_num - row_num)
        .groupBy("kind", "ticker", "streak")
        .agg(
            F.min("notification_day").alias("first_day"),
            F.max("notification_day").alias("last_day"),
            F.count("*").alias("report_days"),
            F.min("rank").alias("best_rank"),
            F.sum("net_value").alias("net_value"),
        )
        .filter(F.col("report_days") >= MIN_STREAK)
        .drop("streak")
    )


def compute_market_breadth(trades: DataFrame) -> DataFrame:
    """Count net-bought and net-sold tickers per filing day, with the 30-day sale-to-buy ratio."""
    net_value = F.col("net_value")
    metrics = {
        "net_bought": F.count_if(net_value > 0),
        "net_sold": F.count_if(net_value < 0),
        "flat": F.count_if(net_value == 0),
        "buy_value": F.sum(F.zeroifnull("buy_value")),
        "sale_value": F.sum(F.zeroifnull("sale_value")),
    }
    daily_df = (
        compute_ticker_net(trades)
        .groupBy("notification_day")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    current_day_aggs = [
        sum_if(F.col("days_ago") == 0, name).alias(name) for name in metrics
    ]
    ratio = F.when(F.sum("buy_value") > 0, F.sum("sale_value") / F.sum("buy_value"))
    return trailing_window(
        daily_df,
        [],
        "notification_day",
        30,
        [*current_day_aggs, ratio.alias("sale_buy_ratio_30d")],
    )


def rolling_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's 7-day, 30-day and cumulative net insider buying."""
    return compute_rolling_net(read_trades(spark, data_dir))


def top_list_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers that stay on the top-buy or top-sell list for consecutive report days."""
    return find_top_list_streaks(read_trades(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market-wide insider sentiment per filing day."""
    return compute_market_breadth(read_trades(spark, data_dir))

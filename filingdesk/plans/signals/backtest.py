"""Backtest of the daily top lists against a baseline of all tickers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingdesk.functions.trades import filing_month, sum_if
from filingdesk.operators.slices import with_running_total
from filingdesk.plans.reports.daily import compute_ticker_net, rank_top_tickers
from filingdesk.plans.signals.patterns import compute_price_moves
from filingdesk.sources.inputs import read_trades
from filingdesk.workspace import materialize

BASELINE = "all"
ENTRY_DAYS = 14


def compute_pick_outcomes(trades: DataFrame, entry_days: int = ENTRY_DAYS) -> DataFrame:
    """Compute the ``outcome`` for each day's top tickers, and for all its tickers as a baseline.

    The outcome is the price ratio from the ticker's first priced trade day within ``entry_days``
    days after the list is published. Picks are matched to prices in one window per ticker, whose
    size is bounded by the number of calendar days.
    """
    net_df = materialize(compute_ticker_net(trades))
    picks = rank_top_tickers(net_df, ["notification_day"]).unionByName(
        net_df.withColumn("kind", F.lit(BASELINE)), allowMissingColumns=True
    )
    events = picks.select("ticker", "notification_day", "kind").unionByName(
        compute_price_moves(trades).select("ticker", "trade_day", "price_ratio"),
        allowMissingColumns=True,
    )
    event_day = F.unix_date(F.coalesce("notification_day", "trade_day"))
    entry_window = (
        Window.partitionBy("ticker").orderBy(event_day).rangeBetween(1, entry_days)
    )
    outcome = F.min_by("price_ratio", "trade_day").over(entry_window).alias("outcome")
    return events.select("notification_day", "kind", "ticker", outcome).dropna(
        subset="kind"
    )


def compute_monthly_quartiles(outcomes: DataFrame) -> DataFrame:
    """Compute exact outcome quartiles per month and kind, and compare medians to the baseline."""
    keys = ["filing_month", "kind"]
    is_priced = F.col("outcome").isNotNull()
    histogram = outcomes.groupBy(filing_month(), "kind", "outcome").agg(
        F.count("*").alias("picks")
    )
    priced_picks = F.when(is_priced, F.col("picks")).otherwise(0)

    def quartile(number: int) -> Column:
        is_reached = F.col("running_total") * 4 >= F.col("group_total") * number
        return F.min(F.when(is_reached, F.col("outcome")))

    baseline = F.max(F.when(F.col("kind") == BASELINE, F.col("median_ratio")))
    vs_baseline = F.try_divide(
        "median_ratio", baseline.over(Window.partitionBy("filing_month"))
    )
    return (
        with_running_total(histogram, keys, ["outcome"], priced_picks)
        .groupBy(*keys)
        .agg(
            F.sum("picks").alias("picks"),
            sum_if(is_priced, "picks").alias("priced_picks"),
            quartile(1).alias("p25_ratio"),
            quartile(2).alias("median_ratio"),
            quartile(3).alias("p75_ratio"),
        )
        .withColumn("versus_all", vs_baseline)
    )


def top_list_backtest(
    spark: SparkSession, data_dir: str, entry_days: int = ENTRY_DAYS
) -> DataFrame:
    """Compare subsequent price moves of the top buys and top sells to all tickers, per month."""
    return compute_monthly_quartiles(
        compute_pick_outcomes(read_trades(spark, data_dir), entry_days)
    )

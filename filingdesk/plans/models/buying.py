"""Predict which companies will report insider buying in a given month."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingdesk.functions.trades import filing_month, is_buy
from filingdesk.plans.models.logistic import fit_log_odds, log_odds, sigmoid
from filingdesk.sources.inputs import read_trades
from filingdesk.workspace import materialize

DEFAULT_MONTH = date(2024, 11, 1)


def forecast_buying(trades: DataFrame, month: date = DEFAULT_MONTH) -> DataFrame:
    """Return the buy probability and actual outcome in ``month`` for each previously seen ticker.

    Each earlier ticker-month is a training example, with features from preceding months only.
    """
    target_month = F.lit(month.replace(day=1))
    panel = materialize(_build_monthly_panel(trades, target_month))
    first_month = panel.agg(F.min("filing_month")).first()[0] or month
    num_months = F.round(F.months_between("filing_month", F.lit(first_month))) + 1

    # Trading windows open after quarterly results, so the month of the quarter matters.
    month_of_quarter = F.month("filing_month") % 3
    features = {
        "buy_rate": F.log((F.col("prior_buys") + 0.5) / num_months),
        "trade_rate": F.log(F.col("prior_trades") / num_months),
        "buying_months": log_odds(
            (F.col("prior_buying_months") + 0.5) / (num_months + 1)
        ),
        "first_of_quarter": month_of_quarter == 1,
        "second_of_quarter": month_of_quarter == 2,
    }
    had_buy = F.col("buys") > 0
    # Weight examples by history length: those with more history better resemble the target month.
    logit = fit_log_odds(
        panel.filter(F.col("filing_month") < target_month),
        features,
        had_buy,
        num_months,
    )
    return panel.filter(F.col("filing_month") == target_month).select(
        "ticker",
        "prior_buys",
        had_buy.alias("had_buy"),
        sigmoid(logit).alias("buy_probability"),
    )


def _build_monthly_panel(trades: DataFrame, last_month: Column) -> DataFrame:
    """Build a gap-filled ticker-month panel with cumulative totals over prior months.

    Covers every month after a ticker's first, through ``last_month``.
    """
    keys = ["ticker", "filing_month"]
    month = F.col("filing_month")
    ticker_window = Window.partitionBy("ticker").orderBy(month)
    history_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_end = F.coalesce(
        F.add_months(F.lead(month).over(ticker_window), -1), last_month
    )
    is_observed_month = F.col("months_on") == 0
    return (
        trades.filter(F.col("ticker") != "")
        .groupBy("ticker", filing_month())
        .agg(F.count("*").alias("trades"), F.count_if(is_buy()).alias("buys"))
        .filter(month <= last_month)
        .withColumn("quiet_months", F.months_between(gap_end, month).cast("int"))
        .withColumn("months_on", F.explode(F.sequence(F.lit(0), "quiet_months")))
        .select(
            "ticker",
            F.add_months(month, F.col("months_on")).alias("filing_month"),
            F.when(is_observed_month, F.col("trades")).otherwise(0).alias("trades"),
            F.when(is_observed_month, F.col("buys")).otherwise(0).alias("buys"),
        )
        .select(
            *keys,
            "buys",
            F.sum("trades").over(history_window).alias("prior_trades"),
            F.sum("buys").over(history_window).alias("prior_buys"),
            F.count_if(F.col("buys") > 0)
            .over(history_window)
            .alias("prior_buying_months"),
        )
        .filter(F.col("prior_trades") > 0)
    )


def next_month_buying_model(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Predict each company's probability of insider buying in ``month`` from prior filings only."""
    return forecast_buying(read_trades(spark, data_dir), month)

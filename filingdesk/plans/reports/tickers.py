"""Ticker lists and their links."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.links import (
    DEFAULT_LINKS,
    LinkStyle,
    quote_link,
    screener_link,
)
from filingdesk.functions.trades import BUY, SALE, is_buy_or_sale
from filingdesk.sources.inputs import read_trades


def compute_side_totals(trades: DataFrame) -> DataFrame:
    """Compute gross value per filing day, side and ticker."""
    return (
        trades.filter(is_buy_or_sale())
        .groupBy("notification_day", "transaction_type", "ticker")
        .agg(F.sum("value").alias("total_value"))
    )


def traded_tickers(trades: DataFrame, side: str) -> DataFrame:
    """Return the distinct tickers with a trade of type ``side`` on each filing day."""
    side_trades = trades.filter(F.col("transaction_type") == side)
    return side_trades.select("notification_day", "ticker").distinct()


def build_screener_links(
    trades: DataFrame, links: LinkStyle = DEFAULT_LINKS
) -> DataFrame:
    """Build a sorted ticker list and screener link for each filing day and side.

    Each side's tickers are collected into one row, so they are deduplicated first to bound the
    array size by the number of companies rather than the number of trades.
    """
    # Emit a null ticker for the opposite side so a side without trades still gets an empty list.
    side_ticker = F.when(F.col("side") == F.col("transaction_type"), F.col("ticker"))
    ticker_lists = (
        compute_side_totals(trades)
        .withColumn("side", F.explode(F.lit([BUY, SALE])))
        .groupBy("notification_day", "side")
        .agg(F.sort_array(F.collect_list(side_ticker)).alias("tickers"))
    )
    return ticker_lists.select(
        "notification_day",
        F.col("side").alias("transaction_type"),
        F.size("tickers").cast("long").alias("ticker_count"),
        "tickers",
        screener_link(F.col("tickers"), links).alias("link"),
    )


def build_escaped_quote_links(
    trades: DataFrame, host: str = DEFAULT_LINKS.host
) -> DataFrame:
    """Build an escaped quote link per ticker and flag links that differ from the unescaped form."""
    escaped_link = quote_link(F.col("ticker"), LinkStyle(host, escape=True))
    unescaped_link = quote_link(F.col("ticker"), LinkStyle(host))
    return (
        trades.groupBy("ticker")
        .agg(F.count("*").alias("transaction_count"))
        .withColumn("link", escaped_link)
        .withColumn("needs_escaping", F.col("link") != unescaped_link)
    )


def ticker_side_total(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return gross buy and sale values per filing day and ticker."""
    return compute_side_totals(read_trades(spark, data_dir, day))


def buy_tickers(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return one row per filing day and ticker with at least one buy."""
    return traded_tickers(read_trades(spark, data_dir, day), BUY)


def sale_tickers(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return one row per filing day and ticker with at least one sale."""
    return traded_tickers(read_trades(spark, data_dir, day), SALE)


def daily_screener_links(
    spark: SparkSession,
    data_dir: str,
    links: LinkStyle = DEFAULT_LINKS,
    day: date | None = None,
) -> DataFrame:
    """Return the tickers bought and sold on each filing day, with a screener link per side."""
    return build_screener_links(read_trades(spark, data_dir, day), links)


def escaped_ticker_links(
    spark: SparkSession, data_dir: str, host: str = DEFAULT_LINKS.host
) -> DataFrame:
    """Return an HTML- and URL-safe quote link per ticker, flagging those that need escaping."""
    return build_escaped_quote_links(read_trades(spark, data_dir), host)

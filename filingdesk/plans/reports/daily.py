"""Reports per filing day, covering the full history or a single ``day`` if one is given."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.trades import (
    count_and_value,
    is_buy,
    is_buy_or_sale,
    is_filed_on,
    is_sale,
    signed,
)
from filingdesk.operators.ranking import top_k, with_rank
from filingdesk.sources.inputs import read_trades

TOP_BUY = "top_buy"
TOP_SELL = "top_sell"
LIST_LENGTH = 20
DEFAULT_RUN_DATE = date(2024, 6, 25)


def type_totals(trades: DataFrame) -> DataFrame:
    """Compute count and value per filing day and type, ranked by type.

    Unknown types are grouped under ''.
    """
    totals = trades.groupBy("notification_day", "transaction_type").agg(
        *count_and_value()
    )
    return with_rank(totals, ["notification_day"], ["transaction_type"])


def relationship_totals(trades: DataFrame) -> DataFrame:
    """Compute count and value per filing day, raw relationship and type, ranked by value."""
    keys = ["relationship", "transaction_type"]
    totals = trades.groupBy("notification_day", *keys).agg(*count_and_value())
    return with_rank(totals, ["notification_day"], [F.desc("total_value"), *keys])


def compute_ticker_net(trades: DataFrame) -> DataFrame:
    """Compute buy, sale and net value per filing day and ticker; a side without trades is null.

    Equivalent to a full outer join of the buy and sale totals, but with one scan and one shuffle.
    """
    return (
        trades.filter(is_buy_or_sale())
        .groupBy("notification_day", "ticker")
        .agg(
            F.sum(F.when(is_buy(), F.col("value"))).alias("buy_value"),
            F.sum(F.when(is_sale(), F.col("value"))).alias("sale_value"),
            F.sum(signed("value")).alias("net_value"),
            F.count("*").alias("transaction_count"),
        )
    )


def list_order(kind: Column) -> list[Column]:
    """Return the sort order: ``net_value`` descending for top buys, ascending for top sells."""
    return [
        F.when(kind == TOP_BUY, F.col("net_value")).desc(),
        F.col("net_value"),
        F.col("ticker"),
    ]


def with_list_kinds(
    net_df: DataFrame, kinds: Sequence[str] = (TOP_BUY, TOP_SELL)
) -> DataFrame:
    """Replicate each row per list kind so that all lists can be ranked in one pass."""
    return net_df.withColumn("kind", F.explode(F.lit(list(kinds))))


def rank_top_tickers(
    net_df: DataFrame,
    keys: Sequence[str],
    kinds: Sequence[str] = (TOP_BUY, TOP_SELL),
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top ``length`` tickers by ``net_value`` per ``keys`` and list kind.

    There is no sign filter: on low-activity days, top buys can include net sellers and vice versa.
    """
    return top_k(
        with_list_kinds(net_df, kinds),
        [*keys, "kind"],
        list_order(F.col("kind")),
        length,
    )


def top_tickers(trades: DataFrame, kind: str, length: int = LIST_LENGTH) -> DataFrame:
    """Return the ticker ranking of the given ``kind`` for each filing day in ``trades``."""
    return rank_top_tickers(
        compute_ticker_net(trades), ["notification_day"], [kind], length
    ).select(
        "notification_day", "rank", "ticker", F.col("net_value").alias("total_value")
    )


def filter_previous_day_filings(trades: DataFrame, run_date: date) -> DataFrame:
    """Filter to trades filed on the day before ``run_date``."""
    return trades.filter(is_filed_on(run_date - timedelta(days=1)))


def yesterday_top_buy(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return the tickers with the highest net insider buying on the day before the run date."""
    trades = filter_previous_day_filings(read_trades(spark, data_dir), run_date)
    return top_tickers(trades, TOP_BUY, length).drop("notification_day")


def yesterday_top_sell(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return the tickers with the highest net insider selling on the day before the run date."""
    trades = filter_previous_day_filings(read_trades(spark, data_dir), run_date)
    return top_tickers(trades, TOP_SELL, length).drop("notification_day")


def daily_type_totals(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return trade count and value per filing day and transaction type."""
    return type_totals(read_trades(spark, data_dir, day))


def daily_relationship_totals(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Rank insider roles by traded value on each filing day."""
    return relationship_totals(read_trades(spark, data_dir, day))


def daily_ticker_net(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return each ticker's daily buy, sale and net totals."""
    return compute_ticker_net(read_trades(spark, data_dir, day)).drop(
        "transaction_count"
    )


def daily_top_buy(
    spark: SparkSession,
    data_dir: str,
    length: int = LIST_LENGTH,
    day: date | None = None,
) -> DataFrame:
    """Return the tickers with the highest net insider buying on each filing day."""
    return top_tickers(read_trades(spark, data_dir, day), TOP_BUY, length)


def daily_top_sell(
    spark: SparkSession,
    data_dir: str,
    length: int = LIST_LENGTH,
    day: date | None = None,
) -> DataFrame:
    """Return the tickers with the highest net insider selling on each filing day."""
    return top_tickers(read_trades(spark, data_dir, day), TOP_SELL, length)

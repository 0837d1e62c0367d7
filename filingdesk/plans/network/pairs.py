"""Find insiders who trade together and companies that share insiders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.trades import is_attributed, is_buy_or_sale, trade_day
from filingdesk.operators.overlap import shared_elements, top_overlaps
from filingdesk.plans.network.structure import build_affiliations
from filingdesk.sources.inputs import read_trades
from filingdesk.workspace import materialize, materialize_table


def find_co_traders(trades: DataFrame) -> DataFrame:
    """Find owner pairs that share at least two trading events (same ticker, trade day and side)."""
    event_key = F.struct("ticker", trade_day(), "transaction_type")
    memberships = materialize(
        trades.filter(is_buy_or_sale() & is_attributed())
        .select(F.col("owner").alias("item"), event_key.alias("element"))
        .distinct()
    )
    pairs = (
        shared_elements(memberships)
        .groupBy("item", "other")
        .agg(
            F.count("*").alias("shared"),
            F.count_distinct("element.ticker").alias("shared_tickers"),
            F.max("element.trade_day").alias("last_day"),
        )
        .filter(F.col("shared") > 1)
    )
    return _with_jaccard_index(pairs, memberships).select(
        F.col("item").alias("owner_a"),
        F.col("other").alias("owner_b"),
        F.col("shared").alias("shared_occasions"),
        "shared_tickers",
        "last_day",
        "overlap",
    )


def find_top_interlocks(trades: DataFrame, k: int = 5) -> DataFrame:
    """For each ticker, find the top ``k`` other tickers by number of shared owners."""
    memberships = (
        build_affiliations(trades).select("ticker", "owner").toDF("item", "element")
    )
    return _with_jaccard_index(top_overlaps(memberships, k), memberships).select(
        F.col("item").alias("ticker"),
        "rank",
        F.col("other").alias("other_ticker"),
        F.col("shared").alias("shared_owners"),
        "overlap",
    )


def _with_jaccard_index(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add each pair's Jaccard index (intersection size over union size) as ``overlap``."""
    sizes = materialize_table(
        memberships.groupBy("item").agg(F.count("*").alias("size"))
    )
    pairs = pairs.join(sizes, "item").join(sizes.toDF("other", "other_size"), "other")
    union_size = F.col("size") + F.col("other_size") - F.col("shared")
    return pairs.withColumn("overlap", F.col("shared") / union_size)


def co_trading_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of insiders who repeatedly trade the same stock on the same day and side."""
    return find_co_traders(read_trades(spark, data_dir))


def ticker_interlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each company, return the five companies with which it shares the most insiders."""
    return find_top_interlocks(read_trades(spark, data_dir))

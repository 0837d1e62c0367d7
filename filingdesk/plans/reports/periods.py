"""Weekly, monthly, quarterly and per-filing reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingdesk.functions.text import role_name
from filingdesk.functions.trades import (
    count_and_value,
    filing_month,
    is_buy,
    is_buy_or_sale,
    is_sale,
    signed,
    sum_if,
    sum_columns,
    trade_day,
)
from filingdesk.plans.reports.daily import (
    LIST_LENGTH,
    compute_ticker_net,
    rank_top_tickers,
)
from filingdesk.sources.inputs import read_trades

PERIODS = ["week", "month", "quarter"]


def rank_top_tickers_by_period(
    trades: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Rank top buys and sells per week (starting Monday), month and quarter from daily totals."""
    keys = ["period", "period_start"]
    period_starts = F.array(
        *(F.trunc("notification_day", period) for period in PERIODS)
    )
    net_df = (
        compute_ticker_net(trades)
        .select("*", F.inline(F.arrays_zip(F.lit(PERIODS), period_starts)).alias(*keys))
        .groupBy(*keys, "ticker")
        .agg(*sum_columns("net_value", "transaction_count"))
    )
    return rank_top_tickers(net_df, keys, length=length).select(
        *keys, "kind", "rank", "ticker", "net_value", "transaction_count"
    )


def build_role_cube(trades: DataFrame) -> DataFrame:
    """Build a cube of totals and exact distinct counts over month, role and type.

    Trades are pre-aggregated per owner and per ticker. Every grouping set is a prefix of one of
    three dimension orderings, so three rollups that share one shuffle produce the full cube.
    """
    month_col = "filing_month"
    role_col = "role_name"
    type_col = "transaction_type"
    member_keys = ["is_owner", "member"]
    member_map = F.create_map(F.lit(True), "owner", F.lit(False), "ticker")
    member_totals = (
        trades.select("*", F.explode(member_map).alias(*member_keys))
        .groupBy(filing_month(), "relationship", "transaction_type", *member_keys)
        .agg(*count_and_value())
        .withColumn("role_name", role_name("relationship"))
    )
    is_owner = F.col("is_owner")
    return (
        _rollup(member_totals, [month_col, role_col, type_col], depths=[0, 1, 2, 3])
        .unionByName(
            _rollup(member_totals, [role_col, type_col, month_col], depths=[1, 2])
        )
        .unionByName(
            _rollup(member_totals, [type_col, month_col, role_col], depths=[1, 2])
        )
        .groupBy(month_col, role_col, type_col)
        .agg(
            sum_if(is_owner, "transaction_count").alias("transaction_count"),
            sum_if(is_owner, "total_value").alias("total_value"),
            sum_if(is_owner, "members").alias("owner_count"),
            sum_if(~is_owner, "members").alias("ticker_count"),
        )
    )


def _rollup(member_totals: DataFrame, dims: list[str], depths: list[int]) -> DataFrame:
    """Compute partial aggregates for each prefix of ``dims`` whose length is in ``depths``.

    A member is counted only on its first row in a group, starting at the depth where that row
    differs from the previous one. This makes distinct counts additive, so only aggregated rows,
    rather than individual members, are replicated for each subtotal.
    """
    member_window = Window.partitionBy("member", "is_owner").orderBy(*dims)
    min_depth = F.when(F.row_number().over(member_window) == 1, 0)
    for level, name in enumerate(dims, 1):
        min_depth = min_depth.when(
            ~F.lag(name).over(member_window).eqNullSafe(F.col(name)), level
        )
    depth = F.col("depth")
    return (
        member_totals.withColumn("new_from", min_depth)
        .groupBy(*dims, "is_owner", "new_from")
        .agg(
            *sum_columns("transaction_count", "total_value"), F.count("*").alias("rows")
        )
        .withColumn("depth", F.explode(F.lit(depths)))
        .select(
            *(
                F.when(depth > level, F.col(name)).alias(name)
                for level, name in enumerate(dims)
            ),
            "is_owner",
            "transaction_count",
            "total_value",
            F.when(depth >= F.col("new_from"), F.col("rows"))
            .otherwise(0)
            .alias("members"),
        )
    )


def compute_filing_totals(trades: DataFrame) -> DataFrame:
    """Aggregate trades by filing URL, taking the ticker and owner from the earliest filed trade."""
    first_trade = F.min(F.struct("notification_date", "id", "ticker", "owner"))
    return (
        trades.filter(F.col("url") != "")
        .groupBy("url")
        .agg(
            first_trade["notification_date"].alias("filed_at"),
            first_trade["ticker"].alias("ticker"),
            first_trade["owner"].alias("owner"),
            F.min(trade_day()).alias("first_trade_day"),
            F.max(trade_day()).alias("last_trade_day"),
            F.count("*").alias("transaction_count"),
            sum_if(is_buy(), "value").alias("buy_value"),
            sum_if(is_sale(), "value").alias("sale_value"),
            sum_if(~is_buy_or_sale(), "value").alias("other_value"),
            F.sum(signed("shares")).alias("net_shares"),
        )
    )


def period_top_tickers(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Return the most bought and most sold tickers per week, month and quarter."""
    return rank_top_tickers_by_period(read_trades(spark, data_dir), length)


def role_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades, value, insiders and companies by month, role and type, with subtotals."""
    return build_role_cube(read_trades(spark, data_dir))


def filing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades to one row per filing."""
    return compute_filing_totals(read_trades(spark, data_dir))

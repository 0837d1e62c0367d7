"""Reported holdings per ticker and owner: latest values, history and reconciliation breaks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingdesk.functions.trades import is_attributed, is_buy_or_sale, signed, trade_day
from filingdesk.operators.joins import lookup_join
from filingdesk.operators.ranking import top_k
from filingdesk.plans.network.names import resolve_names
from filingdesk.sources.inputs import read_trades
from filingdesk.workspace import materialize

POSITION_KEYS = ["ticker", "owner"]


def recency_key(*time_cols: str) -> Column:
    """Build a sort key whose maximum is the latest report, breaking ties by smallest holding."""
    return F.struct(*time_cols, F.bitwise_not("shares_total").alias("smallness"))


def get_latest_holdings(trades: DataFrame) -> DataFrame:
    """Return each position's holding after its latest trade, by trade date and then filing time."""
    time_cols = ["transaction_date", "notification_date"]
    latest = F.max_by(F.struct("shares_total", *time_cols), recency_key(*time_cols))
    return (
        trades.groupBy(*POSITION_KEYS)
        .agg(latest.alias("latest"))
        .select(*POSITION_KEYS, "latest.*")
    )


def build_holding_history(trades: DataFrame) -> DataFrame:
    """Build each position's SCD Type 2 holding history over ``[valid_from, valid_to)``."""
    position_window = Window.partitionBy(*POSITION_KEYS).orderBy("valid_from")
    change = F.col("shares_total") - F.lag("shares_total").over(position_window)
    return (
        trades.groupBy(*POSITION_KEYS, trade_day().alias("valid_from"))
        .agg(
            F.max_by("shares_total", recency_key("notification_date")).alias(
                "shares_total"
            )
        )
        .withColumn("shares_change", change)
        .filter(~F.col("shares_change").eqNullSafe(0))
        .withColumn("valid_to", F.lead("valid_from").over(position_window))
        .select(
            *POSITION_KEYS, "valid_from", "valid_to", "shares_total", "shares_change"
        )
    )


def compute_monthly_ownership(trades: DataFrame) -> DataFrame:
    """Compute month-end insider holdings per ticker, from its first month to the dataset's last.

    Variants of an insider's name resolve to one holder. Each position contributes only its deltas,
    and only ticker-level totals are forward-filled through months without trades.
    """
    changes = materialize(_monthly_changes(trades))
    last_month = F.lit(changes.agg(F.max("month")).first()[0]).cast("date")
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    valid_to = F.coalesce(
        F.add_months(F.lead("month").over(ticker_window), -1), last_month
    )
    totals = changes.select(
        "ticker",
        F.sequence("month", valid_to, F.expr("INTERVAL 1 MONTH")).alias("months"),
        F.sum("new_holders").over(ticker_window).alias("holders"),
        F.sum("shares_change").over(ticker_window).alias("shares_held"),
        "shares_change",
    )
    change = F.when(F.col("quiet_months") > 0, 0).otherwise(F.col("shares_change"))
    return totals.select(
        "*", F.posexplode("months").alias("quiet_months", "month")
    ).select(
        "ticker",
        F.last_day("month").alias("month_end"),
        "holders",
        "shares_held",
        change.alias("shares_change"),
    )


def _monthly_changes(trades: DataFrame) -> DataFrame:
    holder_keys = ["ticker", "canonical_owner"]
    report = F.struct(
        recency_key("transaction_date", "notification_date"), "shares_total"
    )
    reports = trades.groupBy(
        *POSITION_KEYS, F.trunc(trade_day(), "month").alias("month")
    ).agg(F.max(report).alias("report"))
    holder_window = Window.partitionBy(*holder_keys).orderBy("month")
    holding = F.col("held")
    prev_holding = F.col("before")
    return (
        reports.join(resolve_names(trades), POSITION_KEYS)
        .groupBy(*holder_keys, "month")
        .agg(F.max("report")["shares_total"].alias("held"))
        .withColumn("before", F.lag(holding, default=0).over(holder_window))
        .groupBy("ticker", "month")
        .agg(
            F.sum(holding - prev_holding).alias("shares_change"),
            (F.count_if(holding > 0) - F.count_if(prev_holding > 0)).alias(
                "new_holders"
            ),
        )
    )


def find_unexplained_holdings(trades: DataFrame) -> DataFrame:
    """Find buys and sales whose implied prior holding no other trade had reported by that day.

    Trades on a position's first day are excluded because they have no prior history.
    """
    trades = trades.filter(is_attributed())
    day = F.col("transaction_date")
    implied = F.col("implied_before")

    # A zero-share trade would match its own holding, so it requires a second report.
    join_keys = [*POSITION_KEYS, "implied_before"]
    reports = trades.select(
        *POSITION_KEYS, F.col("shares_total").alias("implied_before"), day
    )
    first_reports = (
        top_k(reports, join_keys, [day], 2)
        .groupBy(*join_keys)
        .agg(
            F.min(day).alias("first"),
            F.max(F.when(F.col("rank") == 2, day)).alias("second"),
        )
    )
    first_seen = F.when(implied == F.col("shares_total"), F.col("second")).otherwise(
        F.col("first")
    )

    candidates = trades.filter(is_buy_or_sale()).withColumn(
        "implied_before", F.col("shares_total") - signed("shares")
    )
    unexplained = lookup_join(candidates, first_reports, join_keys, "left").filter(
        first_seen.isNull() | (first_seen > day)
    )
    opening_dates = trades.groupBy(*POSITION_KEYS).agg(F.min(day).alias("opened"))
    return (
        lookup_join(unexplained, opening_dates, POSITION_KEYS)
        .filter(day > F.col("opened"))
        .select("id", *POSITION_KEYS, day, "shares_total", implied)
    )


def holdings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insider's holding history as validity intervals, for point-in-time lookups."""
    return build_holding_history(read_trades(spark, data_dir))


def month_end_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's insider holder count and shares held at each month end."""
    return compute_monthly_ownership(read_trades(spark, data_dir))


def holding_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades with unreconciled holdings, suggesting a missed filing or an unlisted grant."""
    return find_unexplained_holdings(read_trades(spark, data_dir))

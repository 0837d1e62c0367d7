"""Short-swing profits and FIFO gains from matching an insider's sales to their buys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingdesk.functions.trades import (
    is_attributed,
    is_buy,
    is_buy_or_sale,
    is_priced,
    is_sale,
    sum_if,
    trade_day,
)
from filingdesk.operators.joins import lookup_join
from filingdesk.operators.slices import (
    range_partition_groups,
    aggregate_preceding_slices,
    running_slice_window,
)
from filingdesk.plans.positions.holdings import POSITION_KEYS
from filingdesk.sources.inputs import read_trades

SWING_DAYS = 182

# "Buy" sorts before "Sale", so shares bought can be sold within the same filing.
_TRADE_ORDER = ["transaction_date", "notification_date", "transaction_type", "id"]


def find_short_swing_profits(trades: DataFrame, days: int = SWING_DAYS) -> DataFrame:
    """Find sales priced above the insider's cheapest buy within ``days`` days before or after.

    Buys are pre-aggregated per day to avoid joining sales to individual buys.
    """
    priced_trades = _filter_priced_trades(trades).select("*", trade_day())
    keys = [*POSITION_KEYS, "trade_day"]
    position_window = Window.partitionBy(*POSITION_KEYS).orderBy(
        F.unix_date("trade_day")
    )
    swing_window = position_window.rangeBetween(-days, days)
    swing_days = (
        priced_trades.groupBy(*keys)
        .agg(
            F.count_if(is_buy()).alias("buys"),
            F.min(F.when(is_buy(), F.col("cost"))).alias("cheapest_buy"),
            F.max(F.when(is_sale(), F.col("cost"))).alias("dearest_sale"),
        )
        .withColumn("cheapest_buy_cost", F.min("cheapest_buy").over(swing_window))
        .withColumn("nearby_buys", F.sum("buys").over(swing_window))
        .filter(F.col("dearest_sale") > F.col("cheapest_buy_cost"))
        .select(*keys, "cheapest_buy_cost", "nearby_buys")
    )
    return (
        lookup_join(priced_trades.filter(is_sale()), swing_days, keys)
        .filter(F.col("cost") > F.col("cheapest_buy_cost"))
        .select(
            "id",
            *keys,
            F.col("cost").alias("sale_cost"),
            "cheapest_buy_cost",
            "nearby_buys",
        )
    )


def compute_realized_gains(trades: DataFrame) -> DataFrame:
    """Compute the proceeds and FIFO cost basis of each position's matched shares.

    No queue of lots is needed: unmatched sold shares equal the peak cumulative deficit (sold minus
    bought), and matched shares are the earliest shares bought. Both derive from running totals,
    which are computed per slice so that no single task has to process an entire position.
    """
    lots = _filter_priced_trades(trades).filter(F.col("shares") > 0)
    lots = lots.select(*POSITION_KEYS, *_TRADE_ORDER, "shares", "cost")
    running_window = running_slice_window(POSITION_KEYS, _TRADE_ORDER)
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    deficit = F.col("sold") - F.col("bought")
    lots = (
        range_partition_groups(lots, POSITION_KEYS, _TRADE_ORDER)
        .withColumn("bought", sum_if(is_buy(), "shares").over(running_window))
        .withColumn("sold", sum_if(is_sale(), "shares").over(running_window))
        .withColumn("deepest", F.max(deficit).over(preceding_window))
    )

    shares = F.col("shares")
    unmatched = _at_least_zero(deficit - F.greatest("deepest", "stock"))
    remaining_to_match = _at_least_zero(F.col("to_take") - (F.col("bought") - shares))
    matched = F.when(is_sale(), shares - unmatched).otherwise(
        F.least(shares, remaining_to_match)
    )
    return (
        lots.join(_slice_opening_balances(lots), [*POSITION_KEYS, "slice"])
        .withColumn("matched", matched)
        .withColumn("amount", F.col("matched") * F.col("cost"))
        .groupBy(*POSITION_KEYS)
        .agg(
            sum_if(is_sale(), "shares").alias("sold_shares"),
            sum_if(is_sale(), "matched").alias("matched_shares"),
            (sum_if(is_buy(), "shares") - sum_if(is_buy(), "matched")).alias(
                "open_shares"
            ),
            sum_if(is_sale(), "amount").alias("proceeds"),
            sum_if(is_buy(), "amount").alias("cost_basis"),
        )
        .filter(F.col("sold_shares") > 0)
    )


def _slice_opening_balances(lots: DataFrame) -> DataFrame:
    """Compute each slice's opening shares (``stock``) and shares left to match (``to_take``)."""
    slice_totals = lots.groupBy(*POSITION_KEYS, "slice").agg(
        F.max("bought").alias("bought"),
        F.max("sold").alias("sold"),
        F.max(F.col("sold") - F.col("bought")).alias("deepest"),
    )
    position_window = Window.partitionBy(*POSITION_KEYS)
    unmatched = _at_least_zero(F.col("opening_deficit") + F.col("deepest"))
    matched = F.sum("sold").over(position_window) - F.max(unmatched).over(
        position_window
    )
    opening_deficit = aggregate_preceding_slices(
        F.sum(F.col("sold") - F.col("bought")), POSITION_KEYS
    )
    return slice_totals.withColumn("opening_deficit", opening_deficit).select(
        *POSITION_KEYS,
        "slice",
        (
            aggregate_preceding_slices(F.max(unmatched), POSITION_KEYS)
            - F.col("opening_deficit")
        ).alias("stock"),
        (matched - aggregate_preceding_slices(F.sum("bought"), POSITION_KEYS)).alias(
            "to_take"
        ),
    )


def _filter_priced_trades(trades: DataFrame) -> DataFrame:
    return trades.filter(is_buy_or_sale() & is_priced() & is_attributed())


def _at_least_zero(value: Column) -> Column:
    return F.greatest(value, F.lit(0))


def short_swing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales where the insider bought the same stock for less within about six months."""
    return find_short_swing_profits(read_trades(spark, data_dir))


def fifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return proceeds and cost basis per position, matching sales to earlier buys in FIFO order."""
    return compute_realized_gains(read_trades(spark, data_dir))

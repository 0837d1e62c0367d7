"""Streaming jobs over stored trades. None uses a watermark, as late trades must not be dropped."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.dates import utc_day, utc_midnight
from filingdesk.functions.trades import count_and_value, filing_day, sum_columns
from filingdesk.plans.reports.daily import (
    LIST_LENGTH,
    TOP_BUY,
    compute_ticker_net,
    rank_top_tickers,
)
from filingdesk.sources.inputs import read_trades
from filingdesk.sources.warehouse import Warehouse
from filingdesk.streaming.job import StreamJob, split_into_deliveries
from filingdesk.workspace import materialize

REPORTED_FIELDS = (
    "ticker STRING, transaction_type STRING, value BIGINT, notification_date TIMESTAMP"
)

_WINDOW = "window_start TIMESTAMP, window_end TIMESTAMP"
DAILY_TOTALS = f"{_WINDOW}, transaction_type STRING, transaction_count BIGINT, total_value BIGINT, month DATE"
NET_FLOWS = "notification_day DATE, ticker STRING, net_value BIGINT, epoch BIGINT"
LEADERS = f"{_WINDOW}, rank INT, ticker STRING, net_value BIGINT, month DATE"
ALERTS = "ticker STRING, notification_day DATE, alert_number INT, balance BIGINT"
BALANCES = "ticker STRING, balance BIGINT, alerts_raised INT, slot INT"

ALERT_THRESHOLD = 1_000_000


class DailyTotals(StreamJob):
    """Maintains trade count and value per one-day window and type, with one state row per group."""

    name = "daily_totals"
    input_schema = REPORTED_FIELDS
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.totals = warehouse.table("daily_totals", DAILY_TOTALS, "month")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.groupBy(
                F.window("notification_date", "1 day"), "transaction_type"
            )
            .agg(*count_and_value())
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )

    def commit(self, batch_df: DataFrame, epoch: int) -> None:
        self.totals.upsert(_with_month(batch_df), ["window_start", "transaction_type"])

    def result(self) -> DataFrame:
        return self.totals.read().drop("month")


class SlidingLeaders(StreamJob):
    """Maintains the top tickers by net buying for each sliding window of ``days`` days.

    A sale can drop a ticker out of the top N, so daily net values are stored for all tickers.
    Each window affected by a micro-batch is re-ranked from those daily values.
    """

    name = "sliding_leaders"
    input_schema = REPORTED_FIELDS

    def __init__(self, warehouse: Warehouse, days: int = 7, length: int = LIST_LENGTH):
        super().__init__(warehouse)
        self.days = days
        self.length = length
        self.flows = warehouse.table(
            "net_flows", NET_FLOWS, "notification_day", "epoch"
        )
        self.leaders = warehouse.table("sliding_leaders", LEADERS, "month")

    def commit(self, batch_df: DataFrame, epoch: int) -> None:
        flows_df = materialize(compute_ticker_net(batch_df.select("*", filing_day())))
        self.flows.replace_partitions(flows_df.withColumn("epoch", F.lit(epoch)))
        offsets = [timedelta(days=offset) for offset in range(self.days)]
        starts = {
            day - offset
            for day in self.flows.partitions_of(flows_df)
            for offset in offsets
        }
        covered_days = {start + offset for start in starts for offset in offsets}

        day = F.col("notification_day")
        window_net_df = (
            self.flows.read_partitions(covered_days)
            .withColumn(
                "start", F.explode(F.sequence(F.date_sub(day, self.days - 1), day))
            )
            .filter(F.col("start").isin(*starts))
            .groupBy("start", "ticker")
            .agg(*sum_columns("net_value"))
        )
        leaders_df = (
            rank_top_tickers(window_net_df, ["start"], [TOP_BUY], self.length)
            .withColumn("window_start", utc_midnight("start"))
            .withColumn("window_end", utc_midnight(F.date_add("start", self.days)))
        )
        self.leaders.upsert(_with_month(leaders_df), ["window_start"])

    def result(self) -> DataFrame:
        return self.leaders.read().drop("month")


class BuyingAlerts(StreamJob):
    """Emits an alert whenever a ticker's running net buying balance reaches ``threshold``.

    The balance is floored at 0 and resets to 0 after an alert. Filing days must arrive complete
    and in order. Balances are stored in a table rather than in a stateful operator, which
    would send every individual trade of a hot ticker to a single task.
    """

    name = "buying_alerts"
    input_schema = REPORTED_FIELDS

    def __init__(self, warehouse: Warehouse, threshold: int = ALERT_THRESHOLD):
        super().__init__(warehouse)
        self.threshold = threshold
        self.alerts = self.epoch_table("buying_alerts", ALERTS)
        self.balances = warehouse.table("buying_balances", BALANCES, "slot")

    def commit(self, batch_df: DataFrame, epoch: int) -> None:
        # Alternate between two partitions so a retried epoch can still read its starting balances.
        current_slot = epoch % 2
        previous_slot = (epoch + 1) % 2
        daily_flows = F.sort_array(
            F.collect_list(F.struct("notification_day", "net_value"))
        )
        ticker_state_df = materialize(
            compute_ticker_net(batch_df.select("*", filing_day()))
            .groupBy("ticker")
            .agg(daily_flows.alias("days"))
            .join(self.balances.read_partitions([previous_slot]), "ticker", "full")
            .fillna({"balance": 0, "alerts_raised": 0})
            .select("ticker", "alerts_raised", self._after_days().alias("after"))
        )
        prior_count = F.col("alerts_raised")
        alerts_df = ticker_state_df.select(
            "ticker",
            prior_count,
            F.posexplode("after.alerts").alias("position", "alert"),
        ).select(
            "ticker",
            "alert.*",
            (prior_count + F.col("position") + 1).alias("alert_number"),
        )
        balances_df = ticker_state_df.select(
            "ticker",
            "after.balance",
            (prior_count + F.size("after.alerts")).alias("alerts_raised"),
        )
        self.alerts.replace_partition(epoch, alerts_df)
        self.balances.replace_partition(current_slot, balances_df)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("epoch")

    def _after_days(self) -> Column:
        """Reduce a ticker's ``days`` (one entry per filing day) to its new balance and alerts."""
        empty_alerts = F.array().cast(
            "array<struct<notification_day: date, balance: bigint>>"
        )
        initial_state = F.struct("balance", empty_alerts.alias("alerts"))
        return F.aggregate(
            F.coalesce("days", F.array()), initial_state, self._close_day
        )

    def _close_day(self, state: Column, daily_flow: Column) -> Column:
        balance = F.greatest(state["balance"] + daily_flow["net_value"], F.lit(0))
        is_alert = balance >= self.threshold
        alert = daily_flow.dropFields("net_value").withField("balance", balance)
        alerts = state["alerts"]
        return F.struct(
            F.when(is_alert, 0).otherwise(balance).alias("balance"),
            F.when(is_alert, F.array_append(alerts, alert))
            .otherwise(alerts)
            .alias("alerts"),
        )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc(utc_day("window_start"), "month"))


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per transaction type from trades streamed out of filing order."""
    batches = split_into_deliveries(
        read_trades(spark, data_dir), F.unix_seconds("transaction_date")
    )
    return DailyTotals(Warehouse.scratch(spark)).replay(batches)


def stream_sliding_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top tickers by net buying per sliding seven-day window from out-of-order trades."""
    batches = split_into_deliveries(
        read_trades(spark, data_dir), F.unix_seconds("transaction_date")
    )
    return SlidingLeaders(Warehouse.scratch(spark)).replay(batches)


def stream_buying_alerts(
    spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Emit an alert each time a ticker's accumulated insider net buying reaches ``threshold``."""
    batches = split_into_deliveries(
        read_trades(spark, data_dir), F.unix_date("notification_day")
    )
    return BuyingAlerts(Warehouse.scratch(spark), threshold).replay(batches)

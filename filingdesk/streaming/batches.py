"""Streaming jobs for staged trades.

New batches are listed while a stream runs, so each job takes a callable that re-reads the list.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk import schemas
from filingdesk.functions.dates import report_day
from filingdesk.functions.trades import filing_day, sum_if, sum_columns
from filingdesk.jobs.loading import load_earliest_valid_batches
from filingdesk.operators.joins import lookup_join
from filingdesk.plans.audit.batches import summarize_batch_days
from filingdesk.sources.inputs import (
    read_load_log,
    read_staged_batches,
    read_staged_trades,
)
from filingdesk.sources.warehouse import INVALID_TRADES, Warehouse
from filingdesk.streaming.job import StreamJob, split_into_deliveries
from filingdesk.workspace import materialize

LATE_TRADES = f"{schemas.STAGED_TRADES}, submitted_at TIMESTAMP"
TIMELINESS = (
    "notification_day DATE, transaction_type STRING, "
    "transaction_count BIGINT, total_value BIGINT, late_count BIGINT, late_value BIGINT"
)
OFFERED_DAYS = "notification_day DATE, batch_id BIGINT, day_rows BIGINT"

UNLISTED_BATCH = "unlisted_batch"
INVALID_BATCH = "invalid_batch"


class LateFilingSplit(StreamJob):
    """Aggregates trades that arrive by the day after filing and routes late ones to a side table.

    Lateness is based on each batch's submission time. A watermark would make it depend on
    micro-batch boundaries, and would drop the late rows instead of keeping them.
    """

    name = "late_filing_split"
    input_schema = schemas.STAGED_TRADES

    def __init__(self, warehouse: Warehouse, read_batches: Callable[[], DataFrame]):
        super().__init__(warehouse)
        self.read_batches = read_batches
        self.totals = self.epoch_table("timeliness", TIMELINESS)
        self.late = self.epoch_table("late_trades", LATE_TRADES)
        self.set_aside = self.epoch_table("untimed_trades", INVALID_TRADES)

    def commit(self, rows: DataFrame, epoch: int) -> None:
        required_cols = ("notification_date", "transaction_type", "value")
        reason = F.coalesce(
            F.when(F.isnull("submitted_at"), UNLISTED_BATCH),
            *(F.when(F.isnull(name), f"{name} null") for name in required_cols),
        )
        rows = rows.join(self.read_batches(), "batch_id", "left").withColumn(
            "reason", reason
        )
        valid_trades = rows.filter(F.isnull("reason")).select("*", filing_day())
        is_late = F.col("notification_day") < report_day("submitted_at")
        totals = valid_trades.groupBy("notification_day", "transaction_type").agg(
            F.count_if(~is_late).alias("transaction_count"),
            sum_if(~is_late, "value").alias("total_value"),
            F.count_if(is_late).alias("late_count"),
            sum_if(is_late, "value").alias("late_value"),
        )
        self.set_aside.replace_partition(epoch, rows.filter(F.isnotnull("reason")))
        self.late.replace_partition(epoch, valid_trades.filter(is_late))
        self.totals.replace_partition(epoch, totals)

    def result(self) -> DataFrame:
        aggs = sum_columns(
            "transaction_count", "total_value", "late_count", "late_value"
        )
        return (
            self.totals.read()
            .groupBy("notification_day", "transaction_type")
            .agg(*aggs)
        )


class ReplaySuppression(StreamJob):
    """Loads each filing day from the first valid batch that contains it.

    Batches must arrive complete and in order. The load log tracks which days are already loaded.
    """

    name = "replay_suppression"
    input_schema = schemas.STAGED_TRADES

    def __init__(self, warehouse: Warehouse, read_batches: Callable[[], DataFrame]):
        super().__init__(warehouse)
        self.read_batches = read_batches
        self.offered = self.epoch_table("offered_days", OFFERED_DAYS)
        self.set_aside = self.epoch_table("refused_batches", INVALID_TRADES)

    def commit(self, rows: DataFrame, epoch: int) -> None:
        trades = rows.select("*", filing_day())
        batch_days = materialize(summarize_batch_days(self.read_batches(), trades))
        validity = batch_days.select("batch_id", "is_valid").distinct()
        is_valid = F.col("is_valid")
        reason = F.when(is_valid.isNull(), UNLISTED_BATCH).when(
            ~is_valid, INVALID_BATCH
        )
        annotated = lookup_join(trades, validity, ["batch_id"], "left").withColumn(
            "reason", reason
        )
        self.set_aside.replace_partition(epoch, annotated.filter(F.isnotnull("reason")))
        self.offered.replace_partition(epoch, batch_days.filter(is_valid))
        load_earliest_valid_batches(batch_days, trades, self.warehouse)

    def result(self) -> DataFrame:
        keys = ["notification_day", "batch_id"]
        loaded_totals = (
            self.warehouse.trades.read()
            .groupBy(*keys)
            .agg(
                F.count("*").alias("loaded_rows"), F.sum("value").alias("loaded_value")
            )
        )
        is_loaded = F.isnotnull("loaded_rows")
        return (
            self.offered.read()
            .join(loaded_totals, keys, "left")
            .groupBy("notification_day")
            .agg(
                F.max(F.when(is_loaded, F.col("batch_id"))).alias("batch_id"),
                F.zeroifnull(F.max("loaded_rows")).alias("loaded_rows"),
                F.zeroifnull(F.max("loaded_value")).alias("loaded_value"),
                (F.sum("day_rows") - F.zeroifnull(F.max("loaded_rows"))).alias(
                    "suppressed_rows"
                ),
            )
        )


def _batches_in_order(staged: DataFrame, batches: DataFrame) -> Iterator[DataFrame]:
    """Split trades into deliveries of complete batches, ordered by submission time.

    Unlisted batches are included in the first delivery.
    """
    joined = staged.join(batches, "batch_id", "left")
    return split_into_deliveries(joined, F.zeroifnull(F.unix_seconds("submitted_at")))


def stream_late_filing_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late trade totals per filing day and transaction type."""
    job = LateFilingSplit(
        Warehouse.scratch(spark), partial(read_staged_batches, spark, data_dir)
    )
    return job.replay(
        _batches_in_order(read_staged_trades(spark, data_dir), job.read_batches())
    )


def stream_replay_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch that loaded each filing day and the number of replayed rows suppressed."""
    warehouse = Warehouse.scratch(spark, log=read_load_log(spark, data_dir))
    job = ReplaySuppression(warehouse, partial(read_staged_batches, spark, data_dir))
    return job.replay(
        _batches_in_order(read_staged_trades(spark, data_dir), job.read_batches())
    )

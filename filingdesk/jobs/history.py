"""Warehouse bootstrap and historical trade import."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.sources.inputs import read_trades
from filingdesk.sources.warehouse import INITIAL_SEQ, Warehouse, is_real_load

DEFAULT_SETUP_DATE = date(2024, 1, 3)
DEFAULT_SECOND_LOAD = date(2024, 7, 1)

_UUID_PATTERN = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def store_unlogged_days(trades: DataFrame, warehouse: Warehouse) -> list[date]:
    """Write the days missing from the load log and return them (the first phase of an import).

    Each day's partition is overwritten rather than appended to, so retries create no duplicates.
    """
    logged_days = warehouse.log.state().loaded_days
    days = [
        day for day in warehouse.trades.partitions_of(trades) if day not in logged_days
    ]
    if days:
        warehouse.trades.replace_partitions(
            trades.filter(~F.col("notification_day").isin(*logged_days))
        )
    return days


def import_history(
    trades: DataFrame, warehouse: Warehouse, seq: int | None = None
) -> list[date]:
    """Write the unlogged days, then log them under ``seq`` (default: the next sequence number)."""
    days = store_unlogged_days(trades, warehouse)
    seq = warehouse.log.state().next_seq if seq is None else seq
    warehouse.log.record((seq, day) for day in days)
    return days


def store_bootstrap(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_SETUP_DATE
) -> DataFrame:
    """Run store setup and history import twice, then return the load log with trade totals."""
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        warehouse.initialise(run_date)
        import_history(read_trades(spark, data_dir), warehouse, seq=INITIAL_SEQ + 1)

    state = warehouse.log.state()
    is_marker = (F.col("seq") == state.next_seq - 1) & (
        F.col("updated_at") == F.lit(state.marker)
    )
    daily_totals = (
        warehouse.trades.read()
        .groupBy("notification_day")
        .agg(F.count("*").alias("stored_rows"), F.sum("value").alias("total_value"))
    )
    return (
        warehouse.log.read()
        .join(
            daily_totals,
            is_real_load() & (F.col("updated_at") == F.col("notification_day")),
            "left",
        )
        .fillna({"stored_rows": 0, "total_value": 0})
        .select(
            "seq",
            "updated_at",
            "stored_rows",
            "total_value",
            is_marker.alias("is_marker"),
        )
    )


def load_crash_recovery(
    spark: SparkSession, data_dir: str, second_load_from: date = DEFAULT_SECOND_LOAD
) -> DataFrame:
    """Simulate a crash before the second of two loads is logged, then rerun both loads.

    Returns each filing day's log entry, row and distinct id counts and total value after recovery.
    """
    trades = read_trades(spark, data_dir).drop("id")
    is_first_load = F.col("notification_day") < F.lit(second_load_from)
    first_load = trades.filter(is_first_load)
    second_load = trades.filter(~is_first_load)

    crashed = Warehouse.scratch(spark)
    import_history(first_load, crashed, seq=1)
    store_unlogged_days(second_load, crashed)

    restarted = Warehouse(spark, crashed.root)
    import_history(first_load, restarted, seq=1)
    import_history(second_load, restarted, seq=2)

    log_stats = (
        restarted.log.read()
        .groupBy(F.col("updated_at").alias("notification_day"))
        .agg(F.max("seq").alias("seq"), F.count("*").alias("log_entries"))
    )
    trade_stats = (
        restarted.trades.read()
        .groupBy("notification_day")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct(
                F.when(F.col("id").rlike(_UUID_PATTERN), F.col("id"))
            ).alias("distinct_ids"),
            F.sum("value").alias("total_value"),
        )
    )
    return log_stats.join(trade_stats, "notification_day", "full")

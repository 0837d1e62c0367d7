"""Post-load audits of the warehouse and its load log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.operators.calendar import build_date_spine
from filingdesk.operators.joins import lookup_join
from filingdesk.operators.slices import with_running_total
from filingdesk.schemas import TRADE_FIELDS
from filingdesk.sources.inputs import read_load_log, read_trades
from filingdesk.sources.warehouse import is_real_load, latest_load_marker
from filingdesk.workspace import materialize


def reconcile_daily_loads(trades: DataFrame, load_log: DataFrame) -> DataFrame:
    """Reconcile stored trades with the load log for every day in their combined date range."""
    loads = load_log.filter(is_real_load())
    records = (
        trades.select("notification_day", F.lit("trade").alias("fact"))
        .union(loads.select("updated_at", F.lit("entry")))
        .union(loads.agg(latest_load_marker()["updated_at"], F.lit("marker")))
    )
    record_type = F.col("fact")
    daily_counts = materialize(
        records.groupBy("notification_day").agg(
            F.count_if(record_type == "trade").alias("stored_rows"),
            F.count_if(record_type == "entry").alias("log_entries"),
            F.bool_or(record_type == "marker").alias("is_marker"),
        )
    )
    has_trades = F.col("stored_rows") > 0
    entry_count = F.col("log_entries")
    status = (
        F.when(entry_count > 1, "logged_twice")
        .when(has_trades & (entry_count == 1), "ok")
        .when(has_trades, "unlogged")
        .when(entry_count == 1, "logged_empty")
        .when(F.weekday("notification_day") >= 5, "weekend")
        .otherwise("missing")
    )
    return (
        build_date_spine(daily_counts, "notification_day")
        .join(daily_counts, "notification_day", "left")
        .fillna({"stored_rows": 0, "log_entries": 0, "is_marker": False})
        .select(
            "notification_day",
            "stored_rows",
            entry_count,
            status.alias("status"),
            "is_marker",
        )
    )


def id_fingerprint() -> Column:
    """Aggregate IDs into a checksum. Checksums of disjoint sets can be combined with XOR."""
    return F.bit_xor(F.xxhash64("id"))


def compute_daily_checksums(trades: DataFrame) -> DataFrame:
    """Compute the row count (``trades``) and XOR of trade hashes (``odd``) per filing day.

    ``ids`` is the day's :func:`id_fingerprint`.
    """
    return trades.groupBy("notification_day").agg(
        F.count("*").alias("trades"),
        F.bit_xor(F.xxhash64(*TRADE_FIELDS)).alias("odd"),
        id_fingerprint().alias("ids"),
    )


def find_candidate_duplicate_days(checksums: DataFrame) -> DataFrame:
    """Filter :func:`compute_daily_checksums` output to days whose trade hashes XOR to zero.

    Duplicate pairs cancel out, so this finds every double-loaded day without shuffling trades.
    :func:`find_double_loaded_trades` confirms the candidates.
    """
    return checksums.filter(F.col("odd") == 0).drop("odd")


def find_double_loaded_trades(trades: DataFrame) -> DataFrame:
    """Return the later half, by ID, of each trade's copies on days where all counts are even."""
    keys = ["notification_day", *TRADE_FIELDS]
    numbered = materialize(
        with_running_total(trades.select(*keys, "id"), keys, ["id"], F.lit(1)).select(
            "id",
            "notification_day",
            "ticker",
            "value",
            F.col("group_total").alias("copies_before"),
            F.col("running_total").alias("copy"),
        )
    )
    copy_number = F.col("copy")
    count = F.col("copies_before")
    odd_count_days = (
        numbered.filter(count.bitwiseAND(1) == 1).select("notification_day").distinct()
    )
    duplicates = numbered.filter(copy_number * 2 > count).drop("copy")
    return lookup_join(duplicates, odd_count_days, ["notification_day"], "left_anti")


def load_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps, unlogged loads, double loads and the latest load marker for the warehouse."""
    return reconcile_daily_loads(
        read_trades(spark, data_dir), read_load_log(spark, data_dir)
    )

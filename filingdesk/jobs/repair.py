"""Deduplicate filing days that were loaded twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.operators.joins import lookup_join
from filingdesk.plans.audit.loads import (
    compute_daily_checksums,
    id_fingerprint,
    find_candidate_duplicate_days,
    find_double_loaded_trades,
)
from filingdesk.sources.inputs import read_trades
from filingdesk.sources.table import PartitionedTable, PartitionRewrite
from filingdesk.sources.warehouse import Warehouse
from filingdesk.workspace import materialize_table, scratch_scope

REMOVED_DUPLICATES = (
    "id STRING, notification_day DATE, ticker STRING, value BIGINT, copies_before BIGINT, "
    "repair INT, ids_before BIGINT, ids_after BIGINT"
)

_DAY_COLUMN = "notification_day"
_JOB_NAME = "repair"


def removed_copies(warehouse: Warehouse) -> PartitionedTable:
    """Return the audit table of all removed rows, with per-day repair numbers and fingerprints."""
    return warehouse.table("removed_copies", REMOVED_DUPLICATES, _DAY_COLUMN)


def repair_doubled_days(warehouse: Warehouse) -> DataFrame:
    """Remove half the copies of each trade on days where every trade has an even count.

    If a day's counts are still even afterwards, it is not repaired again unless its rows change.

    Returns:
        The rows removed by the latest repair of each day.
    """
    if rewrite := stage_repair(warehouse):
        rewrite.finish()
    removed = removed_copies(warehouse).read()
    latest_repairs = removed.groupBy(_DAY_COLUMN).agg(F.max("repair").alias("repair"))
    return lookup_join(
        removed, latest_repairs, latest_repairs.columns, "left_semi"
    ).select("id", _DAY_COLUMN, "ticker", "value", "copies_before")


def stage_repair(warehouse: Warehouse) -> PartitionRewrite | None:
    """Run the first repair phase: record the duplicates and stage the partitions without them.

    A repair interrupted in its second phase has already scanned the store. Unless there have been
    writes since, the restart scans only the partitions that were being rewritten.
    """
    store = warehouse.trades
    audit_table = removed_copies(warehouse)
    pending_days = store.unfinished_partitions(_JOB_NAME)
    store.finish_rewrites()
    audit_table.finish_rewrites()
    trades = store.read_partitions(pending_days) if pending_days else store.read()
    with scratch_scope(warehouse.spark):
        candidates = materialize_table(
            _find_repair_candidates(trades, audit_table.read())
        )
        if not (days := store.partitions_of(candidates)):
            return None
        duplicates = materialize_table(
            find_double_loaded_trades(store.read_partitions(days))
        )
        repairs = (
            duplicates.groupBy(_DAY_COLUMN)
            .agg(id_fingerprint().alias("ids_removed"))
            .join(candidates, _DAY_COLUMN)
            .withColumn(
                "ids_after", F.col("ids_before").bitwiseXOR(F.col("ids_removed"))
            )
        )
        audit_table.upsert(
            lookup_join(duplicates, repairs, [_DAY_COLUMN]),
            [_DAY_COLUMN, "repair", "id"],
        )
        affected_trades = store.read_partitions(store.partitions_of(duplicates))
        return PartitionRewrite(
            store, affected_trades.join(duplicates, "id", "left_anti")
        ).signed(_JOB_NAME)


def _find_repair_candidates(trades: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the days that may have been loaded twice, each with its next repair number.

    Days whose fingerprint matches the result of their last repair are excluded.
    """
    last_repair = F.max(F.struct("repair", "ids_before", "ids_after")).alias("last")
    # Reuse the repair number if the last attempt was interrupted before it modified the store.
    increment = F.when(F.col("ids") == F.col("last.ids_before"), 0).otherwise(1)
    return (
        find_candidate_duplicate_days(compute_daily_checksums(trades))
        .join(removed.groupBy(_DAY_COLUMN).agg(last_repair), _DAY_COLUMN, "left")
        .filter(~F.col("ids").eqNullSafe(F.col("last.ids_after")))
        .withColumn("repair", F.zeroifnull("last.repair") + increment)
        .select(_DAY_COLUMN, "repair", F.col("ids").alias("ids_before"))
    )


def doubled_day_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and return the duplicates from double-loaded days, preserving legitimate repeats."""
    return repair_doubled_days(Warehouse.scratch(spark, read_trades(spark, data_dir)))

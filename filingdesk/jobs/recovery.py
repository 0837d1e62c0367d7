"""Simulate crashes during partition rewrites to show that a repair and an upsert can recover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingdesk.functions.trades import filing_day, sum_columns
from filingdesk.jobs.holdings import read_holdings, stage_compaction, upsert_holdings
from filingdesk.jobs.repair import repair_doubled_days, stage_repair
from filingdesk.sources.inputs import read_staged_trades, read_trades
from filingdesk.sources.table import PartitionRewrite
from filingdesk.sources.warehouse import Warehouse
from filingdesk.workspace import materialize_table

_HOLDING_KEYS = ["ticker", "owner", "transaction_date", "notification_date"]


def rewrite_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a repair and a holdings upsert midway through their rewrites, then rerun both.

    Returns, per table and filing day, the row counts before and after, the unchanged row count,
    and the final total value or total shares held.
    """
    trades = read_trades(spark, data_dir)
    staged = read_staged_trades(spark, data_dir)
    interrupted = Warehouse.scratch(spark, trades)
    upsert_holdings(trades, interrupted, revision=0)
    holdings = materialize_table(read_holdings(interrupted))

    if repair := stage_repair(interrupted):
        _simulate_partial_rewrite(repair)
    upsert_holdings(interrupted.set_aside_invalid(staged), interrupted, revision=1)
    _simulate_partial_rewrite(stage_compaction(interrupted))

    restarted = Warehouse(spark, interrupted.root)
    repair_doubled_days(restarted)
    upsert_holdings(restarted.set_aside_invalid(staged), restarted, revision=1)
    return _compare_snapshots(
        "trades", trades, restarted.trades.read(), ["id"], "value"
    ).union(
        _compare_snapshots(
            "holdings",
            holdings,
            read_holdings(restarted),
            _HOLDING_KEYS,
            "shares_total",
        )
    )


def _simulate_partial_rewrite(rewrite: PartitionRewrite) -> None:
    """Simulate a worst-case crash: old rows are deleted and only some new rows are written."""
    is_written = F.xxhash64(*rewrite.rows.columns) < 0
    rewrite.table.swap_in(rewrite.rows.filter(is_written))


def _compare_snapshots(
    table_name: str,
    before: DataFrame,
    after: DataFrame,
    keys: list[str],
    amount_column: str,
) -> DataFrame:
    def tag_snapshot(snapshot: DataFrame, is_final: bool) -> DataFrame:
        return snapshot.select(
            filing_day(), *keys, amount_column, F.lit(is_final).alias("is_final")
        )

    count_before = F.count_if(~F.col("is_final"))
    count_after = F.count_if("is_final")
    return (
        tag_snapshot(before, False)
        .union(tag_snapshot(after, True))
        .groupBy("notification_day", *keys, amount_column)
        .agg(
            count_before.alias("rows_before"),
            count_after.alias("rows_after"),
            F.when(count_before > 0, count_after).otherwise(0).alias("rows_kept"),
            (count_after * F.col(amount_column)).alias("total_after"),
        )
        .groupBy(F.lit(table_name).alias("table_name"), "notification_day")
        .agg(*sum_columns("rows_before", "rows_after", "rows_kept", "total_after"))
    )

"""Tests for the data read by initial builds and restarts, and their handling of edge-case rows."""

from unittest.mock import patch

import pytest

from filingdesk.jobs.holdings import read_holdings, upsert_holdings
from filingdesk.jobs.repair import repair_doubled_days, stage_repair
from filingdesk.sources.table import PartitionRewrite
from filingdesk.sources.warehouse import Warehouse
from tests.support.compare import to_sorted_tuples
from tests.support.plans import recorded_queries
from tests.support.rows import trade, make_trades_frame


def copies(filing_day, ids, **overrides):
    return [
        trade(filed=f"2024-06-{filing_day} 10:00", id=trade_id, **overrides)
        for trade_id in ids
    ]


def stored_ids(warehouse):
    return "".join(
        trade_id for (trade_id,) in to_sorted_tuples(warehouse.trades.read(), "id")
    )


def test_restarted_repair_reads_only_partitions_being_rewritten(spark, warehouse):
    rows = [*copies(21, "ab"), *copies(20, "c"), *copies(19, "de", owner=None)]
    warehouse.trades.append(make_trades_frame(spark, rows))
    stage_repair(warehouse)

    restarted = Warehouse(spark, warehouse.root)
    trades_table = restarted.trades
    with patch.object(
        trades_table, "_read_folders", wraps=trades_table._read_folders
    ) as read_spy:
        assert to_sorted_tuples(repair_doubled_days(restarted), "id") == [("b",)]
    assert stored_ids(restarted) == "acde"
    read_paths = [folder for call in read_spy.call_args_list for folder in call.args[0]]
    assert read_paths == [f"{trades_table.path}/notification_day=2024-06-21"]


@pytest.mark.parametrize("is_write_stopped", [False, True])
def test_restarted_repair_detects_day_duplicated_after_failure(
    spark, warehouse, is_write_stopped
):
    trades_table = warehouse.trades
    trades_table.append(make_trades_frame(spark, copies(21, "ab")))
    stage_repair(warehouse)
    new_duplicates = make_trades_frame(spark, copies(24, "cd"))
    if is_write_stopped:
        trades_table.finish_rewrites()
        PartitionRewrite(trades_table, trades_table._declared_columns(new_duplicates))
    else:
        trades_table.append(new_duplicates)

    repair_doubled_days(Warehouse(spark, warehouse.root))
    assert stored_ids(warehouse) == "ac"


def test_restart_rechecks_repaired_partition_with_duplicate_ids(spark, warehouse):
    warehouse.trades.append(
        make_trades_frame(spark, [*copies(21, "aa", value=1), *copies(21, "bcde")])
    )
    stage_repair(warehouse)
    repair_doubled_days(Warehouse(spark, warehouse.root))
    assert stored_ids(warehouse) == "b"


def test_initial_holdings_upsert_runs_single_query(spark, warehouse):
    rows = [
        trade(owner=owner, shares_total=shares)
        for owner in (None, "", "Ann")
        for shares in (5, 9)
    ]
    with recorded_queries() as plans:
        upsert_holdings(make_trades_frame(spark, rows * 2), warehouse, revision=3)
    holdings = read_holdings(warehouse).select(
        "owner", "shares_total", "inserted_in", "updated_in"
    )
    assert set(holdings.collect()) == {(owner, 5, 3, 3) for owner in (None, "", "Ann")}
    assert len(plans) == 1

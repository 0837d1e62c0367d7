"""Merge, repair and refresh jobs must be idempotent and leave unaffected data untouched."""

import math
import shutil

import pytest

from filingdesk.jobs import curation, holdings, merging, publishing, repair, reporting
from filingdesk.sources.warehouse import Warehouse
from tests.support.compare import list_data_files, to_sorted_tuples
from tests.support.rows import (
    parse_time,
    batch,
    day,
    make_frame,
    trade,
    make_trades_frame,
)
from tests.support.stops import stopped_at

QUIET_DAY = "notification_day=2024-06-20"


@pytest.fixture
def stocked(spark, warehouse):
    seed_rows = [
        trade("AAA", cost=math.nan),
        trade("BBB"),
        trade("OLD", filed="2024-06-20 10:00"),
    ]
    warehouse.trades.append(make_trades_frame(spark, seed_rows))
    return warehouse


def test_merge_inserts_only_missing_occurrences(spark, stocked):
    duplicate_trade = trade("AAA", cost=math.nan)
    rows = [{**duplicate_trade, "batch_id": batch_id} for batch_id in (1, 1, 1, 2, 2)]
    staged_df = make_frame(
        spark, "staged_trades", [*rows, trade("BAD", owner=None, batch_id=1)]
    )
    existing_ids = set(to_sorted_tuples(stocked.trades.read(), "id"))

    inserted_df = merging.merge_late_trades(staged_df, stocked)
    assert to_sorted_tuples(inserted_df, "ticker", "stored_before", "inserted") == [
        ("AAA", 1, 2)
    ]
    assert merging.merge_late_trades(staged_df, stocked).isEmpty()
    assert len(set(to_sorted_tuples(stocked.trades.read(), "id")) - existing_ids) == 2
    assert stocked.trades.read().count() == len(existing_ids) + 2
    assert to_sorted_tuples(stocked.invalid_trades.read(), "ticker", "reason") == [
        ("BAD", "owner null")
    ]


def test_reload_overwrites_only_target_partition(spark, stocked):
    batches_df = make_frame(
        spark, "staged_batches", [batch(n, "2024-06-25 09:00") for n in (1, 2)]
    )
    late_trade = trade("LATE", filed="2024-06-20 11:00", batch_id=2)
    staged_df = make_frame(
        spark,
        "staged_trades",
        [trade(batch_id=1), trade("NEW", batch_id=2), late_trade],
    )
    unaffected_files = list_data_files(f"{stocked.trades.path}/{QUIET_DAY}")
    for _ in range(2):
        merging.reload_days(batches_df, staged_df, stocked)
        assert to_sorted_tuples(stocked.trades.read(), "ticker") == [("NEW",), ("OLD",)]
    assert list_data_files(f"{stocked.trades.path}/{QUIET_DAY}") == unaffected_files


def test_republishing_overwrites_only_target_partition(stocked):
    assert publishing.publish(stocked.trades.read(), stocked) == []
    unaffected_files = list_data_files(f"{stocked.outbox.path}/{QUIET_DAY}")
    days = [day("2024-06-23"), day("2024-06-24")]
    assert publishing.publish_days(days, stocked) == [day("2024-06-23")]
    assert stocked.outbox.read().count() == 6
    assert list_data_files(f"{stocked.outbox.path}/{QUIET_DAY}") == unaffected_files


def test_refresh_returns_only_changed_messages(spark, stocked):
    publishing.publish(stocked.trades.read(), stocked)
    unaffected_files = list_data_files(f"{stocked.outbox.path}/{QUIET_DAY}")
    stocked.trades.append(make_trades_frame(spark, [trade(side="")]))
    days = [day("2024-06-20"), day("2024-06-24")]
    assert to_sorted_tuples(
        publishing.refresh_days(days, stocked), "seq", "action"
    ) == [(1, "updated")]
    assert publishing.refresh_days(days, stocked).isEmpty()
    assert stocked.outbox.read().count() == 6
    assert list_data_files(f"{stocked.outbox.path}/{QUIET_DAY}") == unaffected_files


@pytest.mark.parametrize("stop_after_rewrite", [False, True])
def test_double_loaded_day_is_repaired_exactly_once(spark, stocked, stop_after_rewrite):
    duplicates = [
        trade("FOUR", filed="2024-06-21 10:00", id=trade_id) for trade_id in "dbca"
    ]
    stocked.trades.append(make_trades_frame(spark, [*duplicates, trade("BBB")]))
    unaffected_files = list_data_files(f"{stocked.trades.path}/{QUIET_DAY}")
    with stopped_at(stocked.trades, "swap_in", after=stop_after_rewrite):
        repair.repair_doubled_days(stocked)

    assert to_sorted_tuples(repair.repair_doubled_days(stocked), "id") == [
        ("c",),
        ("d",),
    ]
    assert to_sorted_tuples(stocked.trades.read_partitions(["2024-06-21"]), "id") == [
        ("a",),
        ("b",),
    ]
    assert stocked.trades.read().count() == 6
    assert list_data_files(f"{stocked.trades.path}/{QUIET_DAY}") == unaffected_files


def test_holdings_upsert_ignores_stale_and_duplicate_trades(spark, warehouse):
    latest_trade = trade(shares_total=7)
    holdings.upsert_holdings(
        make_trades_frame(spark, [latest_trade]), warehouse, revision=0
    )
    files_before = list_data_files(warehouse.root)
    stale_trade = trade(
        shares_total=1,
        transaction_date=parse_time("2024-06-01"),
        filed="2024-06-30 10:00",
    )
    incoming_rows = [stale_trade, latest_trade, trade(shares_total=8)]
    holdings.upsert_holdings(
        make_trades_frame(spark, incoming_rows), warehouse, revision=1
    )
    assert list_data_files(warehouse.root) == files_before
    assert to_sorted_tuples(
        holdings.holdings_table(warehouse).read(), "shares_total"
    ) == [(7,)]


def make_duplicate_trades_frame(spark, trade_ids):
    return make_trades_frame(
        spark, [trade(filed="2024-06-21 10:00", id=trade_id) for trade_id in trade_ids]
    )


def test_repair_handles_repeated_double_loads_of_same_day(spark, warehouse):
    for added_ids, removed_ids in (("abcd", "cd"), ("ef", "ef")):
        warehouse.trades.append(make_duplicate_trades_frame(spark, added_ids))
        assert to_sorted_tuples(repair.repair_doubled_days(warehouse), "id") == [
            (trade_id,) for trade_id in removed_ids
        ]
        assert to_sorted_tuples(warehouse.trades.read(), "id") == [("a",), ("b",)]
    assert to_sorted_tuples(repair.removed_copies(warehouse).read(), "repair") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


@pytest.mark.parametrize("next_job", ["repair", "load"])
def test_recovers_from_failure_between_partition_delete_and_replace(
    spark, warehouse, next_job
):
    warehouse.trades.append(make_duplicate_trades_frame(spark, "ab"))
    with stopped_at(warehouse.trades, "swap_in"):
        repair.repair_doubled_days(warehouse)
    shutil.rmtree(f"{warehouse.trades.path}/notification_day=2024-06-21")

    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert reopened_warehouse.trades.read().isEmpty()
    if next_job == "repair":
        assert to_sorted_tuples(
            repair.repair_doubled_days(reopened_warehouse), "id"
        ) == [("b",)]
    for trade_id in "yz":
        reopened_warehouse.trades.append(make_duplicate_trades_frame(spark, trade_id))
    assert to_sorted_tuples(reopened_warehouse.trades.read(), "id") == [
        ("a",),
        ("y",),
        ("z",),
    ]


def test_small_upsert_is_append_only_until_compaction(spark, warehouse):
    def upsert(revision, rows):
        holdings.upsert_holdings(make_trades_frame(spark, rows), warehouse, revision)

    upsert(0, [trade(owner=f"owner {number}") for number in range(100)])
    files_before = list_data_files(warehouse.root)
    upsert(1, [trade(owner=f"owner {number}", shares_total=5) for number in range(40)])
    assert list_data_files(warehouse.root) > files_before
    holding_counts_df = (
        holdings.read_holdings(warehouse).groupBy("shares_total").count()
    )
    assert to_sorted_tuples(holding_counts_df) == [(5, 40), (1000, 60)]

    upsert(holdings.REVISIONS_PER_COMPACTION, [trade(owner="owner 0", shares_total=1)])
    version_counts_df = (
        holdings.holdings_table(warehouse).read().groupBy("shares_total").count()
    )
    assert to_sorted_tuples(version_counts_df) == [(1, 1), (5, 39), (1000, 60)]


def test_curation_quarantines_with_reasons_and_is_idempotent(spark, warehouse):
    rows = [
        trade("aaé", owner=name, id=name, url="") for name in ("Ann Lee", "ann lee.")
    ]
    rows += [trade("AAé", owner="Ann Lee", id="third"), trade(id="wrong", shares=0)]
    trades_df = make_trades_frame(spark, rows).union(
        make_duplicate_trades_frame(spark, "ab")
    )
    for _ in range(2):
        curation.curate(trades_df, warehouse)
    assert to_sorted_tuples(
        curation.curated_table(warehouse).read(), "id", "ticker", "canonical_owner"
    ) == [
        ("Ann Lee", "AAé", "Ann Lee"),
        ("a", "AAA", "Owner"),
        ("ann lee.", "AAé", "Ann Lee"),
        ("third", "AAé", "Ann Lee"),
    ]
    assert to_sorted_tuples(
        curation.quarantined_trades_table(warehouse).read(), "id", "reasons"
    ) == [
        ("b", ["second_copy"]),
        ("wrong", ["bad_shares", "value_mismatch"]),
    ]


def test_resaving_reports_overwrites_only_target_partition(stocked):
    for run_date in ("2024-06-21", "2024-06-25", "2024-06-25"):
        reporting.save_reports(stocked.trades.read(), stocked, day(run_date))
    line_counts_df = (
        reporting.report_table(stocked).read().groupBy("notification_day").count()
    )
    assert to_sorted_tuples(line_counts_df) == [
        (day("2024-06-20"), 5),
        (day("2024-06-24"), 8),
    ]

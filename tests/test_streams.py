"""Streaming jobs must be idempotent when a micro-batch is replayed after a post-write failure."""

import pytest

from filingdesk.streaming import batches, runs, trades
from tests.support.compare import to_sorted_tuples
from tests.support.rows import (
    parse_time,
    batch,
    to_cells,
    day,
    make_frame,
    make_run_pages,
    trade,
)
from tests.support.stops import stopped_at

BATCHES = [
    batch(1, "2024-06-25 09:00"),
    batch(2, "2024-06-26 09:00"),
    batch(3, "2024-06-26 08:00"),
]


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job on two input batches, failing once after the second is written and restarting."""

    def run_job(job, table, first_batch, second_batch):
        landing_dir = str(tmp_path / "landing")
        make_frame(spark, table, first_batch).write.parquet(f"{landing_dir}/first")
        job.start(landing_dir).awaitTermination()
        make_frame(spark, table, second_batch).write.parquet(f"{landing_dir}/second")
        with stopped_at(job, "commit", after=True):
            job.start(landing_dir).awaitTermination()
        job.start(landing_dir).awaitTermination()
        return job.result()

    return run_job


def test_daily_totals_include_very_late_trades(feed, warehouse):
    first_batch = [trade(), trade(filed="2025-01-01 00:00")]
    second_batch = [trade(value=5)]
    result_df = feed(
        trades.DailyTotals(warehouse), "insider_trades", first_batch, second_batch
    )
    assert to_sorted_tuples(
        result_df, "window_start", "transaction_count", "total_value"
    ) == [
        (parse_time("2024-06-24"), 2, 105),
        (parse_time("2025-01-01"), 1, 100),
    ]


def test_late_sale_updates_top_ticker_in_affected_windows(feed, warehouse):
    first_batch = [trade("AAA", value=100), trade("BBB", value=50)]
    second_batch = [trade("AAA", "Sale", 80, "2024-06-23 10:00")]
    job = trades.SlidingLeaders(warehouse, days=2, length=1)
    result_df = feed(job, "insider_trades", first_batch, second_batch)
    assert to_sorted_tuples(result_df, "window_start", "ticker", "net_value") == [
        (parse_time("2024-06-22"), "AAA", -80),
        (parse_time("2024-06-23"), "BBB", 50),
        (parse_time("2024-06-24"), "AAA", 100),
    ]


def test_balances_and_alert_numbers_persist_across_batches(feed, warehouse):
    flows = [("Sale", 500), ("Buy", 100), ("Buy", 60), ("Buy", 45), ("Buy", 99)]
    rows = [trade("AAA", *flow, f"2024-06-2{n} 10:00") for n, flow in enumerate(flows)]
    result_df = feed(
        trades.BuyingAlerts(warehouse, 100), "insider_trades", rows[:3], rows[3:]
    )
    assert to_sorted_tuples(
        result_df, "alert_number", "notification_day", "balance"
    ) == [
        (1, day("2024-06-21"), 100),
        (2, day("2024-06-23"), 105),
    ]


def test_run_is_complete_once_both_feeds_arrive(feed, warehouse):
    buy_page, sale_page = make_run_pages("2024-06-25 09:00")
    unmatched_page = make_run_pages("2024-06-26 09:00")[1]
    result_df = feed(
        runs.FeedPairing(warehouse),
        "page_snapshots",
        [buy_page, unmatched_page],
        [sale_page],
    )
    assert to_sorted_tuples(result_df, "status", "sale_pages") == [
        ("complete", 1),
        ("missing_buy", 1),
    ]


def test_new_filings_are_deduplicated_by_url_keeping_first_row(feed, warehouse):
    def make_row(fetched_at, row_index, ticker, url):
        metadata = {
            "listing_id": 1,
            "feed": "buy",
            "fetched_at": parse_time(fetched_at),
            "row_index": row_index,
        }
        return {**metadata, "cells": to_cells(trade(ticker)), "href": url}

    first_batch = [
        make_row("2024-06-25", 2, "SECOND", "/a"),
        make_row("2024-06-25", 1, "FIRST", " /a"),
    ]
    second_batch = [
        make_row("2024-12-25", 1, "AGAIN", "/a"),
        make_row("2024-12-25", 2, "NEW", "/b"),
    ]
    result_df = feed(
        runs.NewFilings(warehouse), "listing_rows", first_batch, second_batch
    )
    assert to_sorted_tuples(result_df, "url", "ticker") == [
        ("/a", "FIRST"),
        ("/b", "NEW"),
    ]


def test_daily_cycle_loads_and_publishes_each_day_once(feed, warehouse):
    first_batch = make_run_pages("2024-06-25 09:00", [trade("FIRST")])
    second_batch = make_run_pages("2024-06-25 15:00", [trade("RERUN")])
    second_batch += make_run_pages(
        "2024-06-26 09:00", [trade("NEXT", filed="2024-06-25 10:00")]
    )
    assert (
        feed(
            runs.DailyCycle(warehouse), "page_snapshots", first_batch, second_batch
        ).count()
        == 6
    )
    assert to_sorted_tuples(warehouse.trades.read(), "ticker") == [
        ("FIRST",),
        ("NEXT",),
    ]
    assert to_sorted_tuples(warehouse.log.read()) == [
        (1, day("2024-06-24")),
        (2, day("2024-06-25")),
    ]


def test_late_and_invalid_trades_are_routed_to_separate_tables(spark, feed, warehouse):
    job = batches.LateFilingSplit(
        warehouse, lambda: make_frame(spark, "staged_batches", BATCHES)
    )
    second_batch = [
        trade("LATE", value=7, batch_id=2),
        trade(value=None, batch_id=2),
        trade(batch_id=9),
    ]
    result_df = feed(job, "staged_trades", [trade(batch_id=1)], second_batch)
    assert to_sorted_tuples(result_df) == [(day("2024-06-24"), "Buy", 1, 100, 1, 7)]
    assert to_sorted_tuples(job.late.read(), "ticker") == [("LATE",)]
    assert to_sorted_tuples(job.set_aside.read(), "reason") == [
        ("unlisted_batch",),
        ("value null",),
    ]


def test_replay_suppression_loads_new_days_and_skips_replayed_days(
    spark, feed, warehouse
):
    job = batches.ReplaySuppression(
        warehouse, lambda: make_frame(spark, "staged_batches", BATCHES)
    )
    next_day = "2024-06-25 10:00"
    second_batch = [trade(batch_id=2), trade(value=7, filed=next_day, batch_id=2)]
    second_batch += [trade(filed=next_day, batch_id=3), trade(url=None, batch_id=3)]
    assert to_sorted_tuples(
        feed(job, "staged_trades", [trade(batch_id=1)], second_batch)
    ) == [
        (day("2024-06-24"), 1, 1, 100, 1),
        (day("2024-06-25"), 2, 1, 7, 0),
    ]
    assert (
        to_sorted_tuples(job.set_aside.read(), "batch_id", "reason")
        == [(3, "invalid_batch")] * 2
    )

"""Tests for the curation job's table scans and its handling of edge-case rows."""

from datetime import timedelta

import pytest

from filingdesk.functions.trades import is_filed_on_any
from filingdesk.jobs.curation import curate, curated_table, quarantined_trades_table
from filingdesk.sources.inputs import read_trades
from tests.support.compare import to_sorted_tuples
from tests.support.plans import recorded_queries
from tests.support.rows import parse_time, day, trade, make_trades_frame, write_tables


def make_duplicate_trades(ids, **overrides):
    return [
        trade(filed="2024-06-21 00:00", id=trade_id, **overrides) for trade_id in ids
    ]


def test_suspect_days_are_read_once_and_row_counts_need_no_extra_scan(
    spark, settings, warehouse, tmp_path
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    input_dir = write_tables(
        tmp_path, insider_trades=[*make_duplicate_trades("ab"), trade(id="c")]
    )
    with recorded_queries() as plans:
        curate(read_trades(spark, input_dir), warehouse)
    scans = [plan for plan in plans if f"{input_dir}/insider_trades.parquet" in plan]
    assert len(scans) == 5
    assert not any("rangepartitioning" in plan for plan in scans)
    assert sum("LessThan(notification_date" in plan for plan in scans) == 1
    assert to_sorted_tuples(curated_table(warehouse).read(), "id") == [("a",), ("c",)]


def test_keeps_duplicates_with_nulls_and_quarantines_all_rows_with_a_flagged_id(
    spark, warehouse
):
    null_date_rows = [trade(id=trade_id, notification_date=None) for trade_id in "ef"]
    edge_case_rows = [
        trade("BBB", id="b"),
        trade(id="g"),
        trade(id="g"),
        trade(id="h", owner=""),
    ]
    rows = [
        *make_duplicate_trades("ab"),
        *make_duplicate_trades("cd", relationship=None),
        *null_date_rows,
        *edge_case_rows,
    ]
    curate(make_trades_frame(spark, rows), warehouse)
    assert to_sorted_tuples(curated_table(warehouse).read(), "id") == [
        (trade_id,) for trade_id in "acdefgg"
    ]
    assert to_sorted_tuples(
        quarantined_trades_table(warehouse).read(), "id", "ticker", "reasons"
    ) == [
        ("b", "AAA", ["second_copy"]),
        ("b", "BBB", ["second_copy"]),
        ("h", "AAA", ["empty_owner"]),
    ]


def test_raises_when_a_trade_is_neither_curated_nor_quarantined(spark, warehouse):
    with pytest.raises(
        RuntimeError, match="1 trades were kept or set aside, but 2 are stored"
    ):
        curate(make_trades_frame(spark, [trade(), trade(owner=None)]), warehouse)


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_filing_day_filter_is_exact_for_any_number_of_days(spark, count):
    days = [day("2024-06-21") + timedelta(days=2 * i) for i in range(count)]
    midnights = [parse_time("2024-06-21") + timedelta(days=i) for i in range(400)]
    timestamps = midnights + [ts - timedelta(microseconds=1) for ts in midnights]
    trades_df = make_trades_frame(
        spark, [trade(notification_date=ts) for ts in timestamps]
    )
    actual = to_sorted_tuples(
        trades_df.filter(is_filed_on_any(reversed(days))), "notification_date"
    )
    assert actual == sorted((ts,) for ts in timestamps if ts.date() in days)

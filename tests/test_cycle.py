"""End-to-end tests for the daily run, backfill and streaming job, from raw pages to the outbox."""

from datetime import timedelta
from unittest.mock import patch

import pytest

from filingdesk.jobs import cycle, ingest
from filingdesk.statements import load_statement
from filingdesk.streaming.runs import incremental_run_stream
from tests.support import by_hand
from tests.support.compare import (
    assert_same_rows,
    list_data_files,
    read_records,
    to_records,
    run_sql,
    to_sorted_tuples,
)
from tests.support.rows import (
    parse_time,
    day,
    make_frame,
    page,
    make_run_pages,
    trade,
    make_trades_frame,
    write_tables,
)
from tests.support.stops import stopped_at

RUN_TIME = "2024-06-25 09:00"
PAGES = make_run_pages(RUN_TIME, [trade("AAA"), trade("AAA")], [trade("BBB", "Sale")])
FAILURE_POINTS = [
    ("log", "record"),
    ("rejected_rows", "replace_partitions"),
    ("outbox", "replace_partitions"),
]


def expected_digest(trades, folder):
    return to_records(
        run_sql(
            load_statement("daily_digest"), write_tables(folder, insider_trades=trades)
        )
    )


def run_day(warehouse, pages=PAGES, run_time=RUN_TIME):
    return cycle.run_day(
        make_frame(warehouse.spark, "page_snapshots", pages),
        warehouse,
        parse_time(run_time),
    )


def backfill(warehouse, pages=PAGES):
    return cycle.backfill(
        make_frame(warehouse.spark, "page_snapshots", pages), warehouse
    )


def test_daily_run_matches_reference(spark, sample_dir, tmp_path):
    ingested = by_hand.reference_ingest(read_records(sample_dir, "page_snapshots"))
    trades = [
        row for row in ingested if row["fetched_at"] == parse_time("2024-12-24 09:00")
    ]
    assert trades
    assert_same_rows(
        to_records(cycle.daily_run(spark, sample_dir)),
        expected_digest(trades, tmp_path),
    )


def test_backfill_matches_reference(spark, data_dir):
    logged_days = {
        entry["updated_at"]
        for entry in read_records(data_dir, "load_log")
        if entry["seq"]
    }
    trades_by_day = by_hand.loaded_days(read_records(data_dir, "page_snapshots"))
    expected = [
        {"notification_day": d, **row}
        for d in trades_by_day.keys() - logged_days
        for row in trades_by_day[d]
    ]
    assert expected
    assert_same_rows(to_records(cycle.archive_backfill(spark, data_dir)), expected)


def test_incremental_run_stream_matches_reference(spark, data_dir, tmp_path):
    trades_by_day = by_hand.loaded_days(read_records(data_dir, "page_snapshots"))
    expected = expected_digest(
        [row for trades in trades_by_day.values() for row in trades], tmp_path
    )
    assert_same_rows(to_records(incremental_run_stream(spark, data_dir)), expected)


def test_run_is_idempotent_and_digest_includes_existing_trades(spark, warehouse):
    warehouse.trades.append(make_trades_frame(spark, [trade("OLD")]))
    assert run_day(warehouse) == cycle.RunResult(day("2024-06-24"), True, None)
    assert (
        "Buy: 3 (300)" in to_sorted_tuples(warehouse.outbox.read(), "seq", "text")[0][1]
    )

    files_before = list_data_files(warehouse.root)
    assert run_day(warehouse) == cycle.RunResult(
        day("2024-06-24"), False, "already_loaded"
    )
    assert list_data_files(warehouse.root) == files_before


@pytest.mark.parametrize(
    ("pages", "failure"),
    [
        (make_run_pages("2024-06-25 09:01", [trade()]), "absent"),
        (PAGES[:1], "missing_sale"),
        ([*PAGES, page("buy", RUN_TIME, None)], "failed_page"),
        (
            make_run_pages(RUN_TIME, [trade(), trade("L" * 21), trade(cost=1234.5)]),
            "invalid",
        ),
    ],
)
def test_failed_run_writes_nothing(warehouse, pages, failure):
    assert run_day(warehouse, pages) == cycle.RunResult(
        day("2024-06-24"), False, failure
    )
    assert not list_data_files(warehouse.root)


@pytest.mark.parametrize("listed", [[], [trade(side="")]])
def test_incomplete_digest_is_written_and_reported_as_failure(warehouse, listed):
    assert (
        run_day(warehouse, make_run_pages(RUN_TIME, listed)).failure
        == "missing_messages"
    )
    assert (
        warehouse.outbox.read().count() == warehouse.log.read().count() == len(listed)
    )


@pytest.mark.parametrize("job", [run_day, backfill])
@pytest.mark.parametrize(("table", "step"), FAILURE_POINTS)
def test_restart_recovers_from_partial_failure(warehouse, job, table, step):
    with stopped_at(getattr(warehouse, table), step):
        job(warehouse)
    job(warehouse)
    assert to_sorted_tuples(warehouse.trades.read(), "ticker") == [
        ("AAA",),
        ("AAA",),
        ("BBB",),
    ]
    assert to_sorted_tuples(warehouse.log.read()) == [(1, day("2024-06-24"))]
    assert to_sorted_tuples(warehouse.outbox.read(), "seq") == [(1,), (2,), (3,)]


def test_backfill_loads_earliest_valid_run_and_is_idempotent(spark, warehouse, caplog):
    warehouse.initialise(day("2024-06-24") + timedelta(days=100))
    stored_trades = [trade("PARTIAL"), trade("OTHER", filed="2024-06-01 10:00")]
    warehouse.trades.append(make_trades_frame(spark, stored_trades))
    pages = [
        *make_run_pages("2024-06-25 08:00", [trade("L" * 21)]),
        *make_run_pages("2024-06-25 08:30"),
        *make_run_pages("2024-06-25 09:00", [trade("WINNER")]),
        *make_run_pages("2024-06-25 10:00", [trade("RERUN")]),
    ]
    assert backfill(warehouse, pages) == [day("2024-06-24")]
    assert backfill(warehouse, pages) == []
    assert to_sorted_tuples(warehouse.trades.read(), "ticker") == [
        ("OTHER",),
        ("WINNER",),
    ]
    assert "invalid" in caplog.text


def test_backfill_rerun_parses_only_new_or_changed_runs(warehouse):
    buy_page, sale_page = make_run_pages(
        "2024-06-26 09:00", [trade("NEXT", filed="2024-06-25 10:00")]
    )
    assert backfill(warehouse, [*PAGES, buy_page]) == [day("2024-06-24")]
    files_before = list_data_files(warehouse.root)
    with patch.object(ingest, "page_rows", wraps=ingest.page_rows) as parser_spy:
        assert backfill(warehouse, [*PAGES, buy_page]) == []
        assert not parser_spy.called
        assert list_data_files(warehouse.root) == files_before

        assert backfill(warehouse, [*PAGES, buy_page, sale_page]) == [day("2024-06-25")]
        assert parser_spy.call_args.args[0].count() == 2
        assert list_data_files(warehouse.root) > files_before

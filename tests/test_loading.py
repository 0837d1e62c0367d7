"""Tests for batch loads and history imports, including recovery from interrupted writes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from filingdesk.jobs.history import import_history
from filingdesk.jobs.loading import load_batches
from tests.support.compare import list_data_files, to_sorted_tuples
from tests.support.rows import (
    arrow_table,
    batch,
    day,
    make_frame,
    trade,
    make_trades_frame,
)
from tests.support.stops import stopped_at

TRADES_WITH_DUPLICATES = [
    trade("AAA"),
    trade("AAA"),
    trade("BBB", filed="2024-06-20 10:00"),
]


@pytest.fixture
def load(spark, warehouse):
    warehouse.initialise(day("2024-06-25"))

    def load_batch(batch_id, trades, submitted_at="2024-06-25 09:00"):
        batches = make_frame(spark, "staged_batches", [batch(batch_id, submitted_at)])
        staged = make_frame(
            spark, "staged_trades", [{**row, "batch_id": batch_id} for row in trades]
        )
        return load_batches(batches, staged, warehouse)[0].status

    return load_batch


def test_initial_load_writes_all_rows_and_advances_marker(load, warehouse):
    assert load(1, TRADES_WITH_DUPLICATES) == "loaded"
    assert to_sorted_tuples(warehouse.log.read()) == [
        (0, day("2024-03-17")),
        (1, day("2024-06-24")),
    ]
    assert len(set(to_sorted_tuples(warehouse.trades.read(), "id"))) == 3


@pytest.mark.parametrize(
    ("trades", "status"),
    [
        ([], "empty"),
        (
            [trade(filed="2024-06-25 10:00"), trade(filed="2024-06-24 00:00")],
            "already_loaded",
        ),
        ([trade(value=None)], "already_loaded"),
        (
            [
                trade(filed="2024-06-25 10:00"),
                trade("L" * 21, filed="2024-06-25 10:00"),
            ],
            "invalid",
        ),
        ([trade(notification_date=None)], "invalid"),
    ],
)
def test_skipped_batch_leaves_warehouse_unchanged(load, warehouse, trades, status):
    load(1, TRADES_WITH_DUPLICATES)
    files_before = list_data_files(warehouse.root)
    assert load(2, trades, "2024-06-26 09:00") == status
    assert list_data_files(warehouse.root) == files_before


def test_duplicate_load_check_covers_only_marker_date(load, warehouse):
    load(1, TRADES_WITH_DUPLICATES)
    assert load(2, TRADES_WITH_DUPLICATES[2:], "2024-06-26 09:00") == "loaded"
    assert warehouse.trades.read().count() == 4


@pytest.mark.parametrize("rows_stored", [1, 3])
def test_retry_after_failure_before_marker_loads_only_missing_rows(
    load, warehouse, rows_stored
):
    with stopped_at(warehouse.log, "record"):
        load(1, TRADES_WITH_DUPLICATES[:rows_stored])
    assert load(1, TRADES_WITH_DUPLICATES) == "loaded"
    assert to_sorted_tuples(warehouse.trades.read(), "ticker") == [
        ("AAA",),
        ("AAA",),
        ("BBB",),
    ]


def test_orphaned_files_from_killed_write_are_not_committed(load, warehouse):
    task_dir = Path(
        warehouse.trades.path, "_temporary/0/task_202406250900_0001_m_000000"
    )
    (task_dir / "notification_day=2024-06-24").mkdir(parents=True)
    orphaned_trades = arrow_table("insider_trades", TRADES_WITH_DUPLICATES[:2])
    pq.write_table(
        orphaned_trades, task_dir / "notification_day=2024-06-24/part-killed.parquet"
    )
    load(1, TRADES_WITH_DUPLICATES)
    assert warehouse.trades.read().count() == 3


def test_import_includes_initial_marker_date_and_preserves_ids(spark, warehouse):
    history = make_trades_frame(
        spark, [trade(filed="2024-03-17 10:00"), *TRADES_WITH_DUPLICATES]
    )
    warehouse.initialise(day("2024-06-25"))
    assert import_history(history, warehouse)[0] == day("2024-03-17")
    assert to_sorted_tuples(
        warehouse.trades.read(), *history.columns
    ) == to_sorted_tuples(history)


def test_initialise_and_import_are_idempotent(spark, warehouse):
    file_listings = []
    for run_date in ("2024-06-25", "2024-07-01"):
        warehouse.initialise(day(run_date))
        import_history(make_trades_frame(spark, TRADES_WITH_DUPLICATES), warehouse)
        file_listings.append(list_data_files(warehouse.root))
    assert file_listings[0] == file_listings[1]


def test_load_batches_is_idempotent(spark, warehouse):
    submission_times = {
        1: "2024-06-25 09:00",
        2: "2024-06-25 15:00",
        3: "2024-06-26 09:00",
    }
    batches = make_frame(
        spark, "staged_batches", [batch(*entry) for entry in submission_times.items()]
    )
    rows = [
        trade(batch_id=1),
        trade(batch_id=2),
        trade(filed="2024-06-25 10:00", batch_id=3),
    ]
    staged = make_frame(spark, "staged_trades", rows)
    first_outcomes = load_batches(batches, staged, warehouse)
    assert [outcome.status for outcome in first_outcomes] == [
        "loaded",
        "already_loaded",
        "loaded",
    ]

    files_before = list_data_files(warehouse.root)
    rerun_outcomes = load_batches(batches, staged, warehouse)
    assert {outcome.status for outcome in rerun_outcomes} == {"already_loaded"}
    assert list_data_files(warehouse.root) == files_before

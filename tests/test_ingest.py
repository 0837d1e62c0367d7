"""Tests for ingesting trades from page snapshots."""

import pytest

from filingdesk.jobs.ingest import ingest_last_day, ingest_runs, quarantine_rows
from filingdesk.plans.ingest.pages import extract_listing_rows, page_rows
from filingdesk.plans.ingest.records import IngestRules, accepted_rows, lenient_ingest
from filingdesk.sources.inputs import read_listing_rows, table_path
from tests.support import by_hand
from tests.support.compare import (
    assert_same_rows,
    read_records,
    to_records,
    to_sorted_tuples,
)
from tests.support.rows import (
    parse_time,
    to_cells,
    make_frame,
    listing_html,
    page,
    make_run_pages,
    trade,
    write_tables,
)


def test_extracted_rows_match_reference_parser(spark, data_dir):
    expected = [
        {key: snapshot[key] for key in ("snapshot_id", "feed", "fetched_at")}
        | {"row_index": index, "cells": cells, "href": href}
        for snapshot in read_records(data_dir, "page_snapshots")
        for index, (cells, href) in enumerate(
            by_hand.parse_listing_rows(snapshot["html"] or "")
        )
    ]
    assert_same_rows(to_records(extract_listing_rows(spark, data_dir)), expected)


def test_ingest_matches_reference_implementation(spark, data_dir):
    expected = by_hand.reference_ingest(read_records(data_dir, "page_snapshots"))
    assert expected
    assert_same_rows(to_records(ingest_last_day(spark, data_dir)), expected)


def test_first_data_row_is_skipped_when_header_is_in_thead(spark):
    html = listing_html(trade(f"T{number}") for number in range(200))
    html = html.replace("<tr>", "<thead><tr>", 1).replace("</tr>", "</tr></thead>", 1)
    listing_df = page_rows(
        make_frame(spark, "page_snapshots", [page("buy", "2024-06-25 09:00", html)])
    )
    assert accepted_rows(listing_df).count() == 199
    assert accepted_rows(listing_df, IngestRules(skip_rows=0)).count() == 200


def test_keeps_only_trades_filed_strictly_within_previous_day(spark):
    times = ["06-23 23:59", "06-24 00:00", "06-24 09:00", "06-24 23:59", "06-25 00:00"]
    trades = [trade(time, filed=f"2024-{time}") for time in times]
    pages = make_run_pages("2024-06-25 09:00", buys=trades, sales=trades[2:3])
    result = ingest_runs(make_frame(spark, "page_snapshots", pages))
    assert to_sorted_tuples(result.trades, "feed", "ticker", "transaction_type") == [
        ("buy", "06-24 09:00", "Buy"),
        ("buy", "06-24 23:59", "Buy"),
        ("sale", "06-24 09:00", "Buy"),
    ]


def test_incomplete_runs_and_rejected_rows_are_reported(spark, caplog):
    pages = [
        *make_run_pages(
            "2024-06-25 09:00", [trade("DEAR", cost=1234.5), trade("KEPT")]
        ),
        make_run_pages("2024-06-25 10:00", [trade("ALONE")])[0],
        *make_run_pages("2024-06-25 11:00", [trade("FAILED")]),
        page("sale", "2024-06-25 11:00", None),
    ]
    result = ingest_runs(make_frame(spark, "page_snapshots", pages))
    assert to_sorted_tuples(result.trades, "ticker") == [("KEPT",)]
    assert to_sorted_tuples(result.rejected, "reason", "bad_text") == [
        ("cost", "1,234.50")
    ]
    assert all(
        word in caplog.text for word in ("missing_sale", "failed_page", "{'cost': 1}")
    )


@pytest.mark.parametrize(
    ("option", "recovered"),
    [
        ({"skip_rows": 0}, "first_row"),
        ({"grouped_prices": True}, "grouped_price"),
        ({"roll_year": True}, "year_end"),
        ({"include_midnight": True}, "midnight"),
    ],
)
def test_each_lenient_option_works_independently(spark, tmp_path, option, recovered):
    fetched_trades = [
        ("2024-06-25", trade("first_row")),
        ("2024-06-25", trade("none")),
        ("2024-06-25", trade("grouped_price", cost=1234.5)),
        ("2025-01-01", trade("year_end", filed="2024-12-31 17:00")),
        ("2024-06-25", trade("midnight", filed="2024-06-24 00:00")),
    ]
    rows = [
        {
            "listing_id": 1,
            "feed": "buy",
            "fetched_at": parse_time(fetched_at),
            "row_index": index,
        }
        | {"cells": to_cells(record)}
        for index, (fetched_at, record) in enumerate(fetched_trades)
    ]
    accepted = lenient_ingest(
        spark, write_tables(tmp_path, listing_rows=rows), IngestRules(**option)
    )
    assert to_sorted_tuples(accepted, "ticker", "recovered_by") == sorted(
        [("none",) * 2, (recovered,) * 2]
    )


def test_quarantine_row_counts_reconcile_after_rerun(spark, awkward_dir, warehouse):
    listing_df = read_listing_rows(spark, awkward_dir)
    for _ in range(2):
        quarantine_rows(listing_df, warehouse)
    accepted = spark.read.parquet(table_path(warehouse.root, "accepted_rows"))
    rejected = warehouse.rejected_rows.read()
    assert (
        accepted.count() + rejected.count()
        == listing_df.filter("row_index > 0").count()
    )
    assert rejected.select(*listing_df.columns).exceptAll(listing_df).isEmpty()

"""Boundary tests for each query's business rules, with hand-calculated expected results."""

import math
from datetime import timedelta

import pytest

from filingdesk.catalog import find_queries
from tests.support.compare import to_records
from tests.support.rows import HEADER, parse_time, to_cells, day, trade, write_tables

QUERIES = find_queries()
MONDAY = parse_time("2024-01-01")
RUN_TIME = "2024-06-25 09:00"


def date_at_offset(offset):
    return (MONDAY + timedelta(days=offset)).date()


def make_trade(offset, side="Buy", delay=0, **overrides):
    """Build a trade dated ``offset`` days after Monday 2024-01-01, filed ``delay`` days later."""
    filed_at = f"{date_at_offset(offset + delay)} 18:00"
    return trade(
        side=side,
        filed=filed_at,
        transaction_date=parse_time(str(date_at_offset(offset))),
        **overrides,
    )


def make_listing_rows(trades, fetched_at=RUN_TIME, listing_id=1, feed="buy"):
    metadata = {
        "listing_id": listing_id,
        "feed": feed,
        "fetched_at": parse_time(fetched_at),
        "href": "/filing",
    }
    rows = [
        HEADER,
        *(row if isinstance(row, list) else to_cells(row) for row in trades),
    ]
    return [
        {**metadata, "row_index": index, "cells": cells}
        for index, cells in enumerate(rows)
    ]


def make_cells_with_override(position, text):
    cells = to_cells(trade())
    return [*cells[: position - 1], text, *cells[position:]]


@pytest.fixture
def expect(spark, tmp_path):
    """Run a query on the given tables and assert the selected columns match, ignoring row order."""

    def assert_query_result(query_name, columns, expected, insider_trades=(), **tables):
        data_dir = write_tables(tmp_path, insider_trades=insider_trades, **tables)
        rows = to_records(QUERIES[query_name](spark, data_dir).select(*columns.split()))
        assert sorted((tuple(row.values()) for row in rows), key=repr) == sorted(
            expected, key=repr
        )

    return assert_query_result


def test_sales_match_lots_fifo_and_leave_excess_shares_unmatched(expect):
    trade_specs = [
        ("Sale", 4, 9.0),
        ("Buy", 10, 1.0),
        ("Buy", 10, 2.0),
        ("Sale", 15, 5.0),
    ]
    trade_specs += [("Sale", 8, 6.0), ("Buy", 7, 3.0)]
    trades = [
        make_trade(n, side, shares=shares, cost=cost)
        for n, (side, shares, cost) in enumerate(trade_specs)
    ]
    trades += [
        make_trade(0, "Sale", owner="Same day", cost=4.0),
        make_trade(0, owner="Same day", cost=1.0),
    ]
    trades += [make_trade(0, owner="Never sold"), make_trade(1, "Sale", cost=math.nan)]
    columns = "owner sold_shares matched_shares open_shares proceeds cost_basis"
    expected = [("Owner", 27, 20, 7, 105.0, 30.0), ("Same day", 10, 10, 0, 40.0, 10.0)]
    expect("fifo_realized_gains", columns, expected, trades)


def test_holding_must_reconcile_with_another_report_on_or_before_its_date(expect):
    trades = [
        make_trade(0, id="opening", shares_total=100),
        make_trade(1, id="second of the day", shares_total=120),
        make_trade(1, id="first of the day", shares_total=110),
        make_trade(2, "Sale", id="explained too late", shares_total=490),
        make_trade(3, "", id="grant", shares_total=500),
        make_trade(4, id="explains only itself", shares=0, shares_total=7),
    ]
    expected = [("explained too late", 500), ("explains only itself", 7)]
    expect("holding_breaks", "id implied_before", expected, trades)


def test_short_swing_requires_cheaper_buy_within_182_days_before_or_after(expect):
    trades = [
        make_trade(offset, cost=cost)
        for offset, cost in [(17, 1.0), (18, 6.0), (382, 5.0)]
    ]
    trades += [
        make_trade(200, "Sale", id="gain", cost=5.5),
        make_trade(200, "Sale", id="even", cost=5.0),
    ]
    expect(
        "short_swing_sales",
        "id cheapest_buy_cost nearby_buys",
        [("gain", 5.0, 2)],
        trades,
    )


def test_holdings_history_adds_version_only_on_change(expect):
    reports = [(0, 0, 10), (1, 0, 10), (2, 0, 99), (2, 1, 30), (2, 1, 25)]
    trades = [
        make_trade(offset, delay=delay, shares_total=shares_total)
        for offset, delay, shares_total in reports
    ]
    expected = [
        (date_at_offset(0), date_at_offset(2), 10, None),
        (date_at_offset(2), None, 25, 15),
    ]
    expect(
        "holdings_history",
        "valid_from valid_to shares_total shares_change",
        expected,
        trades,
    )


def test_ownership_forward_fills_inactive_months_and_normalizes_owner_names(expect):
    trades = [
        make_trade(5, owner="Ann Lee", shares_total=100),
        make_trade(6, owner="Bo Chan", shares_total=50),
        make_trade(70, owner="ANN  LEE.", shares_total=120),
        make_trade(71, "Sale", owner="Bo Chan", shares_total=0),
        make_trade(100, ticker="BBB", shares_total=1),
    ]
    expected = [
        ("AAA", day("2024-01-31"), 2, 150, 150),
        ("AAA", day("2024-02-29"), 2, 150, 0),
        ("AAA", day("2024-03-31"), 1, 120, -30),
        ("AAA", day("2024-04-30"), 1, 120, 0),
        ("BBB", day("2024-04-30"), 1, 1, 1),
    ]
    expect("month_end_ownership", "*", expected, trades)


def test_amendments_match_rows_one_to_one(expect):
    duplicate_trade = trade(cost=math.nan)
    stored_rows = [duplicate_trade, duplicate_trade, trade(value=7), trade(url="")]
    staged_rows = [{**row, "batch_id": 1} for row in stored_rows[:3]]
    amended_rows = [
        duplicate_trade,
        trade(value=9),
        trade(value=None),
        trade(url="new"),
        trade(url="", value=1),
    ]
    staged_rows += [{**row, "batch_id": 2} for row in amended_rows]
    expected = [(2, duplicate_trade["url"], 2, 3, 1, 2, -98)]
    expect("amended_filings", "*", expected, stored_rows, staged_trades=staged_rows)


def test_constraints_count_code_points_and_report_multiple_violations_per_row(expect):
    rows = [
        trade("😀" * 20),
        trade("L" * 21, cost=None),
        trade("L" * 25),
        trade("", value=-1),
    ]
    staged_rows = [{**row, "batch_id": 1} for row in rows]
    expected = [(1, "ticker", "too_long", 2, 25), (1, "cost", "null", 1, None)]
    expect("constraint_violations", "*", expected, staged_trades=staged_rows)


def test_load_log_audit_assigns_first_matching_status_per_day(expect):
    entries = [(0, -50), (1, 0), (1, 1), (2, 6), (3, 1)]
    log_rows = [
        {"seq": seq, "updated_at": date_at_offset(offset)} for seq, offset in entries
    ]
    statuses = [
        "ok",
        "logged_twice",
        "unlogged",
        "missing",
        "missing",
        "weekend",
        "logged_empty",
    ]
    expected = [
        (date_at_offset(offset), status, offset == 1)
        for offset, status in enumerate(statuses)
    ]
    columns = "notification_day status is_marker"
    expect(
        "load_log_audit",
        columns,
        expected,
        [make_trade(0), make_trade(2)],
        load_log=log_rows,
    )


def test_value_audit_tolerance_is_one_dollar_plus_one_percent(expect):
    trades = [trade(id=str(value), value=value) for value in (102, 103)]
    trades += [
        trade(id="nan", cost=math.nan, url=""),
        make_trade(5, delay=-1, id="early"),
    ]
    expected = [("103", "value_mismatch"), ("early", "filed_before_trade")]
    expected += [("nan", "bad_cost"), ("nan", "empty_url")]
    expect("trade_value_audit", "id finding", expected, trades)


def test_size_outlier_requires_ten_peers_and_twenty_times_lower_median(expect):
    trades = [trade(value=value) for value in (1, 2, 3, 4, 5, 6, 7, 8, 99, 100, 0)]
    trades += [trade("FEW", value=value) for value in (*[1] * 8, 1000)]
    columns = "ticker value peer_count median_value times_median"
    expect("unusual_trade_sizes", columns, [("AAA", 100, 10, 5, 20.0)], trades)


def test_filing_delays_count_weekdays_only(expect):
    trades = [make_trade(4, delay=delay) for delay in (1, 4, 5, -1)] + [
        make_trade(4, delay=-1, ticker="BAD")
    ]
    expected = [("AAA", 4, 1, 1, 100, 2, 3, 3), ("BAD", 1, 1, 0, 0, None, None, None)]
    expect("filing_delay_report", "*", expected, trades)


def test_rolling_sums_span_calendar_days(expect):
    trades = [
        make_trade(0, value=1),
        make_trade(6, value=10),
        make_trade(7, "Sale"),
        make_trade(30, value=1000),
    ]
    expected = [(1, 1, 1), (11, 11, 11), (-90, -89, -89), (1000, 910, 911)]
    expect("rolling_net_flow", "net_7d net_30d net_to_date", expected, trades)


def test_only_report_days_break_streaks(expect):
    trades = [
        make_trade(0),
        make_trade(2, ""),
        make_trade(5),
        make_trade(6, ticker="BBB"),
        make_trade(7),
    ]
    expected = [
        (kind, "AAA", date_at_offset(0), date_at_offset(5), 2, 1, 200)
        for kind in ("top_buy", "top_sell")
    ]
    expect("top_list_streaks", "*", expected, trades)


def test_market_breadth_ratio_is_null_without_buys_in_thirty_days(expect):
    trades = [
        make_trade(0),
        make_trade(0, "Sale"),
        make_trade(0, ticker="BBB"),
        make_trade(29, "Sale"),
        make_trade(30, "Sale"),
    ]
    expected = [
        (date_at_offset(0), 1, 0, 1, 200, 100, 0.5),
        (date_at_offset(29), 0, 1, 0, 0, 100, 1.0),
    ]
    expect(
        "market_breadth",
        "*",
        [*expected, (date_at_offset(30), 0, 1, 0, 0, 100, None)],
        trades,
    )


def test_cluster_requires_three_distinct_buyers_within_seven_days(expect):
    trades = [
        make_trade(0, owner="A", delay=20),
        make_trade(3, owner="B"),
        make_trade(6, owner="C"),
    ]
    trades += [
        make_trade(7, owner="C"),
        make_trade(7, owner="C"),
        make_trade(7, "Sale", owner="D"),
    ]
    expect(
        "cluster_buys",
        "*",
        [("AAA", date_at_offset(6), 3, 3, 300, parse_time("2024-01-21 18:00"))],
        trades,
    )


def test_campaign_ends_when_gap_exceeds_seven_days(expect):
    trades = [
        make_trade(0),
        make_trade(0),
        make_trade(3, "Sale"),
        make_trade(7),
        make_trade(15),
    ]
    expected = [
        ("AAA", "Owner", "Buy", date_at_offset(0), date_at_offset(7), 2, 3, 30, 300)
    ]
    expect("trading_campaigns", "*", expected, trades)


def test_price_move_uses_first_price_30_to_60_days_after_trade(expect):
    trades = [
        make_trade(0, cost=1.0, shares=30),
        make_trade(0, "Sale", cost=5.0),
        make_trade(29, cost=9.0),
    ]
    trades += [make_trade(30, cost=3.0), make_trade(90, cost=6.0)]
    expected = [
        (date_at_offset(0), 2.0, 1.5),
        (date_at_offset(29), 9.0, None),
        (date_at_offset(30), 3.0, 2.0),
        (date_at_offset(90), 6.0, None),
    ]
    expect("price_move_after_trade", "trade_day price price_ratio", expected, trades)


def test_backtest_entry_uses_first_price_in_next_fourteen_days(expect):
    trades = [
        make_trade(0, cost=99.0),
        make_trade(14, cost=2.0),
        make_trade(29, cost=4.0),
        make_trade(44, cost=3.0),
    ]
    expected = [
        row
        for kind in ("top_buy", "top_sell", "all")
        for row in [
            (date_at_offset(0), kind, 3, 1, 1.5, 1.0),
            (date_at_offset(31), kind, 1, 0, None, None),
        ]
    ]
    columns = "filing_month kind picks priced_picks median_ratio versus_all"
    expect("top_list_backtest", columns, expected, trades)


def test_weeks_start_on_monday(expect):
    totals = [("week", 0, 100), ("week", 7, -30), ("month", 0, 70), ("quarter", 0, 70)]
    expected = [
        (period, date_at_offset(offset), net_value)
        for period, offset, net_value in totals
    ] * 2
    trades = [make_trade(6), make_trade(7, "Sale", value=30), make_trade(7, "")]
    expect("period_top_tickers", "period period_start net_value", expected, trades)


def test_rollup_normalizes_roles_and_counts_distinct_owners(expect):
    trades = [
        make_trade(0, relationship=" Chief  Officer"),
        make_trade(1, relationship="chief officer"),
    ]
    expected = [
        (month, role, side, 2, 200, 1, 1)
        for month in (date_at_offset(0), None)
        for role in ("chief officer", None)
        for side in ("Buy", None)
    ]
    expect("role_month_rollup", "*", expected, trades)


def test_filing_totals_use_ticker_from_earliest_row(expect):
    trades = [
        make_trade(1, id="b"),
        make_trade(1, "Sale", id="a", ticker="FIRST", shares=4),
        make_trade(3, ""),
    ]
    columns = "ticker first_trade_day last_trade_day buy_value sale_value other_value net_shares"
    expected = [("FIRST", date_at_offset(1), date_at_offset(3), 100, 100, 100, 6)]
    expect("filing_totals", columns, expected, [*trades, make_trade(0, url="")])


def test_digest_gaps_report_days_missing_rankings_or_all_messages(expect):
    expected = [(date_at_offset(1), seq, "no_trades") for seq in (1, 2, 3)]
    expected += [(date_at_offset(2), seq, "no_buy_or_sale") for seq in (2, 3)]
    expect(
        "digest_gaps",
        "notification_day seq reason",
        expected,
        [make_trade(0, "Sale"), make_trade(2, "")],
    )


def test_each_listing_row_has_exactly_one_ingest_outcome(expect):
    filing_times = (
        "2024-06-24 00:00",
        "2024-06-24 00:01",
        "2024-06-24 23:59",
        "2024-06-25 00:00",
    )
    rows = make_listing_rows(
        [
            make_cells_with_override(6, "$5"),
            *(trade(filed=time) for time in filing_times),
        ]
    )
    expected = [(parse_time(RUN_TIME), "buy", 1, 6, 1, 1, 1, 1, 2)]
    expect("ingest_row_accounting", "*", expected, listing_rows=rows)


def test_top_parse_failure_is_most_frequent_with_ties_broken_by_code_point(expect):
    rows = make_listing_rows(
        [
            make_cells_with_override(6, text)
            for text in ("n/a", " n/a ", "$5", "$5", "?")
        ]
    )
    expected = [
        (field, 0, 0, None) for field in "date secDate shares value sharesTotal".split()
    ]
    columns = "field failed_cells distinct_failures top_failure"
    expect(
        "unparsed_cell_profile",
        columns,
        [*expected, ("cost", 5, 3, "$5")],
        listing_rows=rows,
    )


def test_transaction_type_is_not_inferred_from_feed(expect):
    rows = make_listing_rows(
        [
            make_cells_with_override(5, text)
            for text in ("Buy", "\xa0Buy", "Sale", "buy")
        ]
    )
    expected = [
        ("Buy", "Buy", 0.5, False),
        ("Sale", "Sale", 0.25, True),
        ("buy", "", 0.25, False),
    ]
    columns = "raw_type transaction_type feed_share wrong_feed"
    expect("feed_type_crosscheck", columns, expected, listing_rows=rows)


def test_listing_depth_ignores_outlier_filing_times(expect):
    base_times = ["06-25 08:00", "06-24 23:00", "06-24 22:00"]
    times_by_feed = {
        "short": base_times,
        "late in the middle": [*base_times[:2], "06-21 10:00", base_times[2]],
        "late at the end": [*base_times, "06-12 10:00"],
        "future": [*base_times, "06-27 10:00"],
        "full": [*base_times, "06-24 06:00", "06-21 20:00"],
    }
    rows = [
        row
        for listing_id, (feed, times) in enumerate(times_by_feed.items())
        for row in make_listing_rows(
            [trade(filed=f"2024-{time}") for time in times], RUN_TIME, listing_id, feed
        )
    ]
    rows += make_listing_rows(
        [trade(filed="2024-06-21 20:00")], RUN_TIME, 8, "shuffled pages"
    )
    rows += make_listing_rows(
        [trade()], RUN_TIME, 9, "shuffled pages"
    ) + make_listing_rows([], RUN_TIME, 10, "empty")
    expected = [
        (feed, parse_time("2024-06-24 22:00"), False)
        for feed in times_by_feed
        if feed != "full"
    ]
    expected += [
        (feed, parse_time("2024-06-21 20:00"), True)
        for feed in ("full", "shuffled pages")
    ]
    columns = "feed oldest_filing covers_report_day"
    expect(
        "listing_depth_check",
        columns,
        [*expected, ("empty", None, False)],
        listing_rows=rows,
    )


def test_history_rebuild_counts_duplicates_only_within_same_page(expect):
    first_page_rows = make_listing_rows([trade(), trade()])
    rows = [
        *first_page_rows,
        *first_page_rows,
        *make_listing_rows([trade()], "2024-06-26 09:00", 2),
    ]
    expected = [(parse_time(RUN_TIME), parse_time("2024-06-26 09:00"), 2, 2)]
    columns = "first_seen last_seen runs_seen copies"
    expect("listing_history_rebuild", columns, expected, listing_rows=rows)


def test_each_missed_trade_has_one_cause(expect):
    rows = make_listing_rows(
        [trade(), trade(value=1, cost=1234.5), trade(filed="2024-06-21 10:00")]
    )
    rows += make_listing_rows([trade(value=20)], "2024-06-27 09:00", 2)
    expected = [
        (day("2024-06-24"), 3, 1, 1, 0, 1, 21),
        (day("2024-06-21"), 1, 0, 0, 1, 0, 100),
    ]
    expect("missed_filings", "*", expected, listing_rows=rows)


def test_quarantine_replay_recovers_only_rows_that_pass_lenient_parsing(expect):
    high_cost_trade = trade("DEAR", cost=1234.5)
    rows = make_listing_rows(
        [
            trade(),
            high_cost_trade,
            high_cost_trade,
            make_cells_with_override(6, "$5"),
            make_cells_with_override(7, "12.0"),
        ]
    )
    expected = [(2, "DEAR", 1234.5), (3, "DEAR", 1234.5)]
    expect("quarantine_replay", "row_index ticker cost", expected, listing_rows=rows)

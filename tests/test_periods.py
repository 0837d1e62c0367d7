"""Tests for subtotals by month, role and transaction type, and for their physical plan."""

import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from filingdesk.plans.reports.periods import build_role_cube, role_month_rollup
from tests.support.plans import plan_text
from tests.support.rows import parse_time, trade, make_trades_frame


def reference_subtotals(rows):
    """Compute expected subtotals; a null dimension's group is added to its subtotal row."""
    groups = defaultdict(list)
    totals = defaultdict(Counter)
    for row, grouping_set in product(rows, product([True, False], repeat=3)):
        filed_at = row["notification_date"]
        role = row["relationship"]
        values = (
            filed_at and filed_at.date().replace(day=1),
            role and role.lower().strip(),
        )
        values += (row["transaction_type"],)
        key = tuple(
            value if included else None
            for value, included in zip(values, grouping_set, strict=True)
        )
        groups[key, grouping_set].append(row)
    for (key, _), group in groups.items():
        totals[key].update(
            trades=len(group),
            value=sum(row["value"] or 0 for row in group),
            owners=len({row["owner"] for row in group}),
            tickers=len({row["ticker"] for row in group}),
        )
    return [(*key, *metrics.values()) for key, metrics in totals.items()]


@pytest.mark.usefixtures("spread_out")
def test_subtotals_handle_nulls_empty_strings_and_duplicates(spark):
    column_values = {
        "notification_date": [
            parse_time("2024-05-31 23:59"),
            parse_time("2024-06-01 00:00"),
            None,
        ],
        "relationship": ["CEO", " ceo", "", None],
        "transaction_type": ["Buy", "", None],
        "owner": ["AAA", "", None],
        "ticker": ["AAA", "BBB", None],
        "value": [7, None],
    }
    combinations = list(product(*column_values.values()))
    rows = [
        trade(**dict(zip(column_values, values, strict=True)))
        for values in combinations[::11]
    ]
    rows += rows[::3]
    result = build_role_cube(make_trades_frame(spark, rows)).collect()
    assert Counter(map(tuple, result)) == Counter(reference_subtotals(rows))


def test_subtotals_use_one_scan_and_one_member_shuffle_without_expand(
    spark, sample_dir
):
    cube = role_month_rollup(spark, sample_dir)
    cube.collect()
    plan = plan_text(cube, "simple").partition("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
    assert "Expand" not in plan
    assert len(re.findall(r"- Exchange hashpartitioning\(member#", plan)) == 1
